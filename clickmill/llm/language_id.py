"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1-, 2- and 3-grams. Each language
has several centroids fitted with spherical k-means, and the highest cosine similarity determines the prediction.
Short texts lie further from every centroid than long ones, so the rejection threshold is relative to the
expected similarity for the text's language and length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, expr, isnotnull, length, row_number
from pyspark.sql.types import ArrayType

from clickmill.llm import arrays, kernels, model_files, ranks
from clickmill.llm.texts import character_classes, to_code_points
from clickmill.schemas import BINARY, BOOLEAN, DOUBLE, LONG, STRING, record

UNDETERMINED = "und"
REJECTION_MARGIN = 0.35

_DENSE_ROWS = 64
_KMEANS_ITERATIONS = 10
_EXAMPLES_PER_CENTROID = 25
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_DOUBLE_ARRAY = ArrayType(DOUBLE)
_PROFILE_SCHEMA = record(
    language=STRING,
    centroids=_DOUBLE_ARRAY,
    log_lengths=_DOUBLE_ARRAY,
    usual_cosines=_DOUBLE_ARRAY,
)
PREDICTION_SCHEMA = record(lang_pred=STRING, score=DOUBLE, rejected=BOOLEAN)


@dataclass(frozen=True)
class LanguageIdConfig:
    """Hyperparameters for the language identification model.

    Vectors have ``2 ** feature_bits`` dimensions. Document frequencies are computed over all labelled texts, while
    each language's ``centroids`` are fitted on a seeded sample of at most ``examples_per_language`` texts.
    Having more than ``max_languages`` labels raises an error, which limits the size of the broadcast model.
    """

    feature_bits: int = 14
    centroids: int = 4
    examples_per_language: int = 1_000
    max_languages: int = 512
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """A fitted nearest-centroid model. Centroid ``i`` belongs to ``languages[owners[i]]``.

    ``usual`` holds each language's calibration curve: ascending log letter counts and the median cosine
    similarity of the training examples at each.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    owners: np.ndarray
    usual: list[tuple[list[float], list[float]]]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        metadata = {"languages": self.languages, "usual": self.usual}
        model_files.save(
            spark,
            folder,
            metadata,
            idf=self.idf,
            centroids=self.centroids,
            owners=self.owners,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Load a model written by ``save``."""
        return cls(**model_files.load(spark, folder))

    def predict(self, texts: pa.Array, margin: float) -> kernels.Columns:
        """Return the ``PREDICTION_SCHEMA`` columns for a batch of texts."""
        batch_results = [
            (vectors @ self.centroids.T, letter_counts)
            for vectors, letter_counts in vectorize(texts, self.idf)
        ]
        similarities, letter_counts = map(np.concatenate, zip(*batch_results))
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
                "rejected": letter_counts == 0,
            }
        predictions = self.owners[similarities.argmax(axis=1)]
        scores = similarities.max(axis=1).clip(0, 1).astype(float)
        expected_scores = np.zeros(len(texts))
        for language in np.unique(predictions):
            expected_scores[predictions == language] = np.interp(
                np.log1p(letter_counts[predictions == language]), *self.usual[language]
            )
        return {
            "lang_pred": pc.if_else(
                letter_counts > 0,
                pa.array(self.languages).take(predictions),
                UNDETERMINED,
            ),
            "score": scores.round(5),
            "rejected": (letter_counts == 0) | (scores < expected_scores - margin),
        }


def fit(
    labelled_docs: DataFrame,
    label_col: str = "lang",
    settings: LanguageIdConfig = LanguageIdConfig(),
) -> Classifier:
    """Fit a classifier on ``text`` and ``label_col``. ``doc_id`` is used only for sampling.

    Rows with a null label or no letters are skipped. If no rows remain, the model has no languages.
    """
    train_df = labelled_docs.select(
        "doc_id",
        col(label_col).cast("string").alias("language"),
        kernels.sanitize_text(),
    )
    train_df = train_df.filter(isnotnull("language") & col("text").rlike(r"\p{L}"))
    label_counts = (
        train_df.groupBy("language").count().limit(settings.max_languages + 1).toArrow()
    )
    if len(label_counts) > settings.max_languages:
        raise ValueError(f"{label_col} has more than {settings.max_languages} values")
    doc_frequencies = _compute_document_frequencies(
        kernels.repartition_if_small(train_df), settings.feature_bits
    )
    idf = (
        1 + np.log((1 + sum(label_counts["count"].to_pylist())) / (1 + doc_frequencies))
    ).astype(np.float32)

    examples = _sample_training_vectors(
        kernels.repartition_if_small(train_df),
        train_df.sparkSession.createDataFrame(label_counts),
        idf,
        settings,
    )
    profiles_df = examples.groupBy("language").applyInArrow(
        lambda group: _fit_language_profile(group, settings), _PROFILE_SCHEMA
    )
    profiles = profiles_df.toArrow().sort_by("language")
    return Classifier(
        idf,
        profiles["language"].to_pylist(),
        pc.list_flatten(profiles["centroids"])
        .to_numpy()
        .astype(np.float32)
        .reshape(-1, len(idf)),
        arrays.owners(
            arrays.sizes_to_offsets(
                pc.list_value_length(profiles["centroids"]).to_numpy() // len(idf)
            )
        ),
        list(
            zip(
                profiles["log_lengths"].to_pylist(),
                profiles["usual_cosines"].to_pylist(),
            )
        ),
    )


def predict_language(
    docs: DataFrame, classifier: Classifier, margin: float = REJECTION_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score`` and a ``rejected`` flag, based only on the full ``text``.

    A text is rejected if its score is more than ``margin`` below the expected score. ``lang_pred`` still holds the
    nearest language, with ties broken alphabetically. Null texts and texts without letters are labelled ``und``, score 0
    and are rejected. A classifier with no languages labels every text ``und`` but rejects no additional texts. Rows are
    processed independently. Existing columns with these three names are replaced, and all others are preserved.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)

    def predict_batch(texts: pa.Array) -> kernels.Columns:
        return broadcast_classifier.value.predict(texts, margin)

    return kernels.with_kernel_columns(
        kernels.repartition_if_small(docs),
        predict_batch,
        kernels.sanitize_text(),
        PREDICTION_SCHEMA,
    )


def vectorize(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield L2-normalized TF-IDF vectors and letter counts in small batches, using square-root term frequencies."""
    for ngram_counts, letter_counts in _count_ngrams(texts, len(idf).bit_length() - 1):
        yield _l2_normalize(
            np.sqrt(ngram_counts, dtype=np.float32) * idf
        ), letter_counts


def _count_ngrams(
    texts: pa.Array, feature_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed n-gram counts and letter counts in small batches.

    Each letter contributes a unigram, a bigram with the preceding character, and a trigram with both neighbours.
    Characters other than letters and combining marks all map to the same symbol.
    """
    for start in range(0, len(texts), _DENSE_ROWS):
        code_points, offsets = to_code_points(
            pc.utf8_lower(texts[start : start + _DENSE_ROWS])
        )
        char_classes = character_classes(r"\p{M}", r"\p{L}").take(code_points)
        symbols = np.insert(code_points * (char_classes > 0), offsets, 0)
        positions = np.flatnonzero(symbols != 0)
        row_starts = (
            arrays.owners(np.searchsorted(positions, offsets + np.arange(len(offsets))))
            << feature_bits
        )
        hashes = np.zeros(len(positions), np.uint32)
        flat_indices = np.empty((3, len(positions)), np.int64)
        for neighbour_offset, ngram_indices in zip((0, -1, 1), flat_indices):
            hashes = (
                (hashes ^ hashes >> 15) + symbols.take(positions + neighbour_offset)
            ) * _HASH_MULTIPLIER
            np.add(row_starts, hashes >> 32 - feature_bits, out=ngram_indices)
        ngram_counts = np.bincount(
            flat_indices.ravel(), minlength=len(offsets) - 1 << feature_bits
        ).reshape(-1, 1 << feature_bits)
        letter_counts = arrays.row_sums(char_classes == 2, offsets)
        ngram_counts[letter_counts == 0] = 0
        yield ngram_counts, letter_counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors * (1 / np.where(norms > 0, norms, 1))[:, None]


def _compute_document_frequencies(df: DataFrame, feature_bits: int) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[kernels.Columns]:
        doc_counts = np.zeros(1 << feature_bits, np.int64)
        for batch in kernels.rebatch_by_text_size(batches):
            for ngram_counts, _ in _count_ngrams(batch["text"], feature_bits):
                doc_counts += (ngram_counts > 0).sum(axis=0, dtype=np.uint16)
        yield {
            "feature": np.flatnonzero(doc_counts),
            "documents": doc_counts[doc_counts > 0],
        }

    partition_counts = kernels.map_arrow_partitions(
        df.select("text"), count_documents, record(feature=LONG, documents=LONG)
    )
    features, doc_counts = (
        partition_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    return np.bincount(features.to_numpy(), doc_counts.to_numpy(), 1 << feature_bits)


def _sample_training_vectors(
    df: DataFrame, label_counts: DataFrame, idf: np.ndarray, settings: LanguageIdConfig
) -> DataFrame:
    """Sample examples per language as fixed-size vectors. Downsampling runs first, so few extra rows are vectorized."""

    def vectorize_examples(texts: pa.Array) -> kernels.Columns:
        vectors, letter_counts = map(np.concatenate, zip(*vectorize(texts, idf)))
        return {
            "vector": arrays.to_binary_array(
                vectors.ravel(), np.arange(len(texts) + 1) * len(idf)
            ),
            "letters": letter_counts,
        }

    hashed_df = df.withColumn(
        "draw", ranks.hash_to_fraction(settings.seed, "doc_id", length("text"))
    )
    sampled_df = hashed_df.join(broadcast(label_counts), "language").filter(
        expr("draw * count") < settings.examples_per_language
    )
    schema = record(vector=BINARY, letters=LONG)
    examples = kernels.with_kernel_columns(
        sampled_df, vectorize_examples, col("text"), schema, max_rows=_DENSE_ROWS
    )
    sample_rank = row_number().over(
        Window.partitionBy("language").orderBy("draw", "vector")
    )
    capped_examples = examples.withColumn("place", sample_rank).filter(
        col("place") <= settings.examples_per_language
    )
    return capped_examples.select("language", "place", *schema.names)


def _fit_language_profile(examples: pa.Table, settings: LanguageIdConfig) -> pa.Table:
    """Fit one language's centroids on deduplicated examples and compute median leave-one-out similarity by length."""
    sorted_indices = np.argsort(examples["place"]).tolist()
    letter_counts_by_vector = {
        examples["vector"][row].as_py(): examples["letters"][row].as_py()
        for row in sorted_indices
    }
    vectors = np.array(
        [np.frombuffer(vector, np.float32) for vector in letter_counts_by_vector]
    )
    cluster_sums, assignments = _spherical_kmeans(
        vectors, min(settings.centroids, -(-len(vectors) // _EXAMPLES_PER_CENTROID))
    )

    own_cluster_dots = (vectors @ cluster_sums.T)[np.arange(len(vectors)), assignments]
    leave_one_out_sq_norms = (
        (cluster_sums**2).sum(axis=1)[assignments] - 2 * own_cluster_dots + 1
    )
    similarities = (own_cluster_dots - 1) / np.sqrt(
        np.maximum(leave_one_out_sq_norms, 1)
    )
    log_lengths = np.log1p(list(letter_counts_by_vector.values()))
    bucket_masks = [
        log_lengths.round() == bucket for bucket in np.unique(log_lengths.round())
    ]
    return pa.table(
        {
            "language": examples["language"][:1],
            "centroids": [_l2_normalize(cluster_sums).ravel().astype(float)],
            "log_lengths": [
                [0.0, *(float(np.median(log_lengths[mask])) for mask in bucket_masks)]
            ],
            "usual_cosines": [
                [
                    0.0,
                    *(
                        float(np.median(np.unique(similarities[mask].round(3))))
                        for mask in bucket_masks
                    ),
                ]
            ],
        }
    )


def _spherical_kmeans(
    vectors: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-cluster vector sums and the cluster assignments. The vectors must be in random order."""
    cluster_sums = vectors[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        non_empty_clusters, assignments = np.unique(
            (vectors @ _l2_normalize(cluster_sums).T).argmax(axis=1),
            return_inverse=True,
        )
        cluster_sums = (
            assignments == np.arange(len(non_empty_clusters))[:, None]
        ).astype(np.float32) @ vectors
    return cluster_sums, assignments
