"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

Each text is tokenized into ASCII-lowercased words followed by an end token. Every token maps to a
*cell*, which is a (class, slot) pair. The most frequent tokens get a dedicated cell, and the rest
are bucketed into shared cells by suffix hash:

    P(token | history) = P(class | history) * P(slot | class, history) * P(token | cell)

The first two factors are softmaxes. Each n-gram and skip-gram feature of the history is hashed to a row
of weights, and those rows are added to the unigram log probabilities. The last factor comes from exact
token counts, which are kept in a table, so probabilities sum to 1 over a vocabulary of any size.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from clickmill.llm import arrays, kernels, model_files
from clickmill.llm.texts import split_words
from clickmill.operators.keyed import lookup_join
from clickmill.runtime import materialize
from clickmill.schemas import BINARY, DOUBLE, INT, LONG, record

_END_TOKEN = 0
_SUFFIX_BYTES = 3
# Compute softmaxes in chunks small enough to fit in the CPU cache.
_TOKENS_PER_PASS = 4_096
# Each task emits a gradient. Capping tasks per core makes shuffle volume scale with cluster size, not corpus size.
_TASKS_PER_CORE = 3

_ROW_TOTALS_SCHEMA = record(row=LONG, totals=BINARY)
_PARTIAL_SCORES_SCHEMA = record(
    n_tokens=LONG,
    n_known=LONG,
    count_gain=DOUBLE,
    cell_score=DOUBLE,
    rare=ArrayType(record(token=LONG, times=LONG)),
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model and training hyperparameters.

    The model has ``width`` classes of ``width`` slots each, and ``rows`` weight rows. Each entry in ``contexts``
    defines a feature as offsets back from the token: (1, 2) is a trigram and (2,) is a skip-gram. Training
    splits the documents into ``steps`` mini-batches and updates the weights once per mini-batch. ``prior`` damps
    updates to weights with few observations. ``smoothing`` is added to each count. Tokens with a relative
    frequency of at least 1 / ``common_tokens`` are broadcast, which caps their number at ``common_tokens``.
    """

    width: int = 32
    rows: int = 1 << 15
    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    steps: int = 4
    learning_rate: float = 0.6
    prior: float = 3.0
    smoothing: float = 0.1
    common_tokens: int = 1 << 22

    def __post_init__(self) -> None:
        if self.width < 2 or self.width % 2:
            raise ValueError("The width must be a positive even number")

    @property
    def shared_cells(self) -> int:
        """Number of cells shared by suffix hash. Cells at or above this index are dedicated to one token each."""
        return self.width * (self.width // 2)


class TokenBatch(NamedTuple):
    """A batch of tokenized texts as a ragged array of token hashes, with each token's suffix bucket (shared cell)."""

    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray


def tokenize(texts: pa.Array, settings: LanguageModelConfig) -> TokenBatch:
    """Split each text into word tokens and append the end token."""
    words = split_words(pc.ascii_lower(texts))
    suffixes = np.zeros(len(words.ends), np.uint64)
    for offset in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8 | words.symbols[np.maximum(words.ends - offset, words.starts)]
        )
    return TokenBatch(
        np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN),
        np.insert(
            arrays.below(arrays.hash_integers(suffixes), settings.shared_cells),
            words.bounds[1:],
            0,
        ),
        words.bounds + np.arange(len(words.bounds)),
    )


@dataclass
class HierarchicalSoftmax:
    """Two-level softmax that predicts cells. Its size depends only on the settings."""

    settings: LanguageModelConfig
    own_tokens: pd.Index
    cell_mass: np.ndarray
    weights: np.ndarray

    def cells(self, tokens: TokenBatch) -> np.ndarray:
        """Return the cell index of each token."""
        dedicated_idx = self.own_tokens.get_indexer(tokens.hashes)
        return np.where(
            dedicated_idx < 0,
            tokens.endings,
            self.settings.shared_cells + dedicated_idx,
        )

    def log10_chances(self, cells: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return log10 P(cell | history) for each token."""
        probs = np.ones(len(cells))
        for chunk, _, scores, targets in self._predictions(cells, bounds):
            probs[chunk] *= scores[np.arange(len(scores)), targets] / np.einsum(
                "ij->i", scores
            )
        return np.log10(probs)

    def add_totals(
        self, totals: np.ndarray, cells: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Accumulate each weight's observed count into ``totals[0]`` and its expected count into ``totals[1]``.

        Their difference is the gradient of the log-likelihood.
        """
        width = self.settings.width
        # Viewing float pairs as complex numbers adds two values at a time, halving the scatter-add cost.
        observed = totals[0].ravel()
        expected = totals[1].ravel().view(np.complex64)
        flat_indices = np.arange(len(expected)).reshape(self.settings.rows, -1)
        for _, features, scores, targets in self._predictions(cells, bounds):
            scores *= 1 / np.einsum("ij->i", scores)[:, None]
            for rows in features:
                np.add.at(observed, rows * width + targets, np.float32(1))
                np.add.at(
                    expected,
                    flat_indices.take(rows, axis=0).ravel(),
                    scores.ravel().view(np.complex64),
                )

    @cached_property
    def _factors(self) -> np.ndarray:
        return np.exp(self.weights)

    def _predictions(self, cells: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield (slice, feature rows, unnormalized probabilities, targets) for each softmax level and token chunk."""
        width = self.settings.width
        classes, slots = np.divmod(cells, width)
        cell_probs = (
            (self.cell_mass / self.cell_mass.sum())
            .astype(np.float32)
            .reshape(width, width)
        )
        # Row c holds the unigram probabilities of the slots in class c. The last row holds the class probabilities.
        unigram = np.vstack([cell_probs, cell_probs.sum(axis=1)])
        histories = self._histories(cells, bounds)
        for parents, targets in (
            (np.full(len(cells), width), classes),
            (classes, slots),
        ):
            for start in range(0, len(cells), _TOKENS_PER_PASS):
                chunk = slice(start, start + _TOKENS_PER_PASS)
                features = (histories[:, chunk] + parents[chunk]) % self.settings.rows
                scores = unigram.take(parents[chunk], axis=0)
                for rows in features:
                    scores *= self._factors.take(rows, axis=0)
                yield chunk, features, scores, targets[chunk]

    def _histories(self, cells: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Hash the preceding cells to a base weight row for each feature and token."""
        positions = np.arange(len(cells)) - np.repeat(bounds[:-1], np.diff(bounds))
        histories = []
        for feature, lags in enumerate(self.settings.contexts):
            history = np.full(len(cells), feature, np.uint64)
            for lag in lags:
                history = arrays.hash_integers(
                    history,
                    np.where(
                        positions >= lag, np.roll(cells, lag), len(self.cell_mass)
                    ),
                )
            histories.append(arrays.below(history, self.settings.rows))
        return np.array(histories)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is a materialized table with the ``count`` of each training ``token``."""

    softmaxes: HierarchicalSoftmax
    counts: DataFrame
    total_tokens: int
    distinct_tokens: int

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. Token counts are stored as Parquet, which executors write and read."""
        softmaxes = self.softmaxes
        self.counts.write.parquet(f"{folder}/counts")
        metadata = {
            "settings": asdict(softmaxes.settings),
            "tokens": [self.total_tokens, self.distinct_tokens],
        }
        params = {
            "own_tokens": softmaxes.own_tokens.to_numpy(),
            "cell_mass": softmaxes.cell_mass,
            "weights": softmaxes.weights,
        }
        model_files.save(spark, folder, metadata, **params)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        saved = model_files.load(spark, folder)
        settings = LanguageModelConfig(
            **saved["settings"]
            | {"contexts": tuple(map(tuple, saved["settings"]["contexts"]))}
        )
        softmaxes = HierarchicalSoftmax(
            settings,
            pd.Index(saved["own_tokens"]),
            saved["cell_mass"],
            saved["weights"],
        )
        return cls(softmaxes, spark.read.parquet(f"{folder}/counts"), *saved["tokens"])


def train(
    docs: DataFrame, settings: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train a model on all tokens in ``docs``. Null text is treated as empty, and rows are not deduplicated.

    Each step broadcasts the weights, sums the mini-batch gradient across all tasks, and divides it by the
    accumulated curvature. Empty input produces a model that is uniform over the suffix buckets.
    """
    docs = docs.select("doc_id", kernels.sanitize_text())
    counts = materialize(_count_tokens(kernels.repartition_if_small(docs), settings))
    suffix_stats = (
        counts.groupBy("ending")
        .agg(F.sum("count").alias("total"), count("*").alias("distinct"))
        .toArrow()
    )
    softmaxes = _initialize_softmax(counts, suffix_stats, settings)
    curvature = np.full_like(softmaxes.weights, settings.prior)
    for step in range(settings.steps):
        minibatch = docs.where(pmod(xxhash64("doc_id"), lit(settings.steps)) == step)
        observed, expected = _aggregate_gradients(
            kernels.repartition_if_small(minibatch), softmaxes
        )
        curvature += (observed + expected) / 2
        softmaxes.weights += settings.learning_rate * (observed - expected) / curvature
    return LanguageModel(
        softmaxes,
        counts,
        *(sum(suffix_stats[name].to_pylist()) for name in ("total", "distinct")),
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``score`` and ``base_score`` for each row.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the smoothed unigram
    baseline. Null or empty text is scored as a single end token. Rows with null or duplicate IDs are scored
    independently, other columns are ignored, and empty input returns an empty DataFrame.
    """
    settings = model.softmaxes.settings
    is_common = col("count") >= model.total_tokens / settings.common_tokens
    partial_scores = _score_common_tokens(
        kernels.repartition_if_small(docs.select("doc_id", "text")),
        model,
        model.counts.where(is_common),
    )
    partial_scores = materialize(
        partial_scores.drop("text").withColumn("row", monotonically_increasing_id())
    )

    rare_tokens = partial_scores.select("row", inline("rare"))
    rare_tokens = lookup_join(
        rare_tokens,
        model.counts.where(~is_common).select("token", "count"),
        ["token"],
        "row",
        "inner",
    )
    gain = col("times") * log10(1 + col("count") / settings.smoothing)
    rare_tokens = rare_tokens.groupBy("row").agg(
        F.sum("times").alias("rare_known"), F.sum(gain).alias("rare_gain")
    )

    log_counts = (
        col("n_tokens") * np.log10(settings.smoothing)
        + col("count_gain")
        + zeroifnull("rare_gain")
    )
    unigram_mass = model.total_tokens + settings.smoothing * (model.distinct_tokens + 1)
    return partial_scores.join(rare_tokens, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (log_counts - col("n_tokens") * np.log10(unigram_mass)).alias("base_score"),
        (log_counts + col("cell_score")).alias("score"),
    )


def _count_tokens(docs: DataFrame, settings: LanguageModelConfig) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[kernels.Columns]:
        for batch in kernels.rebatch_by_text_size(batches, 2 * kernels.BATCH_BYTES):
            tokens = tokenize(batch["text"], settings)
            codes, uniques = pd.factorize(tokens.hashes)
            suffix_buckets = np.empty(len(uniques), np.int32)
            suffix_buckets[codes] = tokens.endings
            yield {
                "token": uniques,
                "ending": suffix_buckets,
                "count": np.bincount(codes),
            }

    partial_counts = kernels.map_arrow_partitions(
        docs.select("text"), count_tokens, record(token=LONG, ending=INT, count=LONG)
    )
    return partial_counts.groupBy("token").agg(
        F.min("ending").alias("ending"), F.sum("count").alias("count")
    )


def _initialize_softmax(
    counts: DataFrame, suffix_stats: pa.Table, settings: LanguageModelConfig
) -> HierarchicalSoftmax:
    """Initialize with zero weights, giving the unigram model. Each shared cell reserves mass for one unknown token."""
    n_shared = settings.shared_cells
    smoothing = settings.smoothing
    top_tokens = (
        counts.orderBy(desc("count"), "token")
        .limit(settings.width**2 - n_shared)
        .toArrow()
    )
    top_token_mass = top_tokens["count"].to_numpy() + smoothing
    mass = np.zeros(settings.width**2)
    mass[suffix_stats["ending"].to_numpy()] = (
        suffix_stats["total"].to_numpy()
        + smoothing * suffix_stats["distinct"].to_numpy()
    )
    np.subtract.at(mass, top_tokens["ending"].to_numpy(), top_token_mass)
    mass[:n_shared] += smoothing
    mass[n_shared : n_shared + len(top_tokens)] = top_token_mass
    weights = np.zeros((settings.rows, settings.width), np.float32)
    return HierarchicalSoftmax(
        settings, pd.Index(top_tokens["token"].to_numpy()), mass, weights
    )


def _aggregate_gradients(docs: DataFrame, softmaxes: HierarchicalSoftmax) -> np.ndarray:
    """Sum the ``HierarchicalSoftmax.add_totals`` counts over all documents. Tasks emit only the rows they updated."""
    softmaxes_bc = docs.sparkSession.sparkContext.broadcast(softmaxes)
    shape = (2, *softmaxes.weights.shape)

    def compute_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[kernels.Columns]:
        totals = np.zeros(shape)
        for batch in kernels.rebatch_by_text_size(batches):
            tokens = tokenize(batch["text"], softmaxes_bc.value.settings)
            batch_totals = np.zeros(shape, np.float32)
            softmaxes_bc.value.add_totals(
                batch_totals, softmaxes_bc.value.cells(tokens), tokens.bounds
            )
            totals += batch_totals
        yield _serialize_updated_rows(totals)

    def merge_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[kernels.Columns]:
        yield _serialize_updated_rows(_sum_gradient_rows(batches, shape))

    n_partitions = _TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    partial_totals = kernels.map_arrow_partitions(
        docs.select("text").coalesce(n_partitions),
        compute_gradients,
        _ROW_TOTALS_SCHEMA,
    )
    merged_totals = kernels.map_arrow_partitions(
        partial_totals.repartition("row"), merge_gradients, _ROW_TOTALS_SCHEMA
    ).toArrow()
    softmaxes_bc.destroy()
    return _sum_gradient_rows(merged_totals.to_batches(), shape)


def _serialize_updated_rows(totals: np.ndarray) -> kernels.Columns:
    rows = np.flatnonzero(totals[0].any(axis=1))
    values = np.hstack(totals[:, rows]).astype(np.float32)
    return {
        "row": rows,
        "totals": arrays.to_binary_array(
            values.ravel(), np.arange(len(rows) + 1) * values.shape[1]
        ),
    }


def _sum_gradient_rows(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, ...]
) -> np.ndarray:
    totals = np.zeros((shape[1], shape[0], shape[2]))
    for batch in batches:
        flat_indices = batch["row"].to_numpy()[:, None] * totals[0].size + np.arange(
            totals[0].size
        )
        np.add.at(
            totals.ravel(),
            flat_indices.ravel(),
            arrays.from_binary_array(batch["totals"])[0].view(np.float32).astype(float),
        )
    return totals.swapaxes(0, 1)


def _score_common_tokens(
    docs: DataFrame, model: LanguageModel, common_counts: DataFrame
) -> DataFrame:
    """Compute partial scores from the broadcast counts, and list each text's ``rare`` tokens for a later join."""
    table = common_counts.select("token", "count").toArrow()
    gains = np.log10(1 + table["count"].to_numpy() / model.softmaxes.settings.smoothing)
    lookup = (model.softmaxes, pd.Index(table["token"].to_numpy()), np.append(gains, 0))
    lookup_bc = docs.sparkSession.sparkContext.broadcast(lookup)

    def score_texts(texts: pa.Array) -> kernels.Columns:
        softmaxes, common_tokens, common_gains = lookup_bc.value
        tokens = tokenize(texts, softmaxes.settings)
        cells = softmaxes.cells(tokens)
        common_idx = common_tokens.get_indexer(tokens.hashes)
        cell_scores = softmaxes.log10_chances(cells, tokens.bounds) - np.log10(
            softmaxes.cell_mass[cells]
        )
        return {
            "n_tokens": np.diff(tokens.bounds),
            "n_known": arrays.row_sums(common_idx >= 0, tokens.bounds),
            "count_gain": arrays.row_sums(common_gains[common_idx], tokens.bounds),
            "cell_score": arrays.row_sums(cell_scores, tokens.bounds),
            "rare": _count_tokens_per_text(tokens, common_idx < 0),
        }

    return kernels.with_kernel_columns(
        docs, score_texts, kernels.sanitize_text(), _PARTIAL_SCORES_SCHEMA
    )


def _count_tokens_per_text(tokens: TokenBatch, mask: np.ndarray) -> pa.ListArray:
    text_indices = arrays.owners(tokens.bounds)[mask]
    hashes = tokens.hashes[mask]
    codes, uniques = pd.factorize(arrays.hash_integers(hashes, text_indices))
    unique_idx = np.empty(len(uniques), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    token_counts = pa.StructArray.from_arrays(
        [hashes[unique_idx], np.bincount(codes)], ["token", "times"]
    )
    return arrays.to_list_array(
        token_counts,
        np.searchsorted(text_indices[unique_idx], np.arange(len(tokens.bounds))),
    )
