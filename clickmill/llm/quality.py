"""Quality filtering by tokenizer fertility: reject text that public vocabularies tokenize abnormally.

``compute_quality_metrics`` computes per-document metrics, and ``apply_quality_rules`` checks them against
tolerance bands for the document's language, falling back to its script. Bands are derived from the whole corpus.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    percentile,
    struct,
    when,
)

from clickmill.llm import arrays, kernels
from clickmill.llm.texts import (
    WordSpans,
    character_classes,
    to_code_points,
    split_words,
)
from clickmill.llm.vocabularies import Vocabulary
from clickmill.operators.keyed import lookup_join
from clickmill.runtime import materialize
from clickmill.schemas import DOUBLE, LONG, STRING, record

SYMBOLS = b"#*$%&|<>"
SCRIPTS = (
    *(
        "Latin",
        "Greek",
        "Cyrillic",
        "Armenian",
        "Hebrew",
        "Arabic",
        "Devanagari",
        "Bengali",
        "Tamil",
        "Telugu",
    ),
    *("Thai", "Georgian", "Hangul", "Ethiopic", "Hiragana", "Katakana", "Han"),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_REPEAT_WINDOW = 3
# Entropy increases with text length but plateaus at about this many words.
_LONG_TEXT_WORDS = 1_024
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

QUALITY_METRICS_SCHEMA = record(
    n_words=LONG,
    word_chars=LONG,
    n_symbols=LONG,
    n_dup_lines=LONG,
    n_repeat_words=LONG,
    script=STRING,
    chars_per_piece=DOUBLE,
    chars_per_token=DOUBLE,
    fallback_share=DOUBLE,
    token_entropy=DOUBLE,
)


@dataclass(frozen=True)
class ToleranceBand:
    """The allowed deviation of a metric from its median, enforced ``below`` it, ``above`` it, or both.

    The width is the maximum of ``deviations`` robust standard deviations, a ``share`` of the median, and the
    absolute floor ``least``. This stops a large number of duplicates with no variance from collapsing the band.
    """

    share: float = 0.0
    least: float = 0.0
    deviations: float = 5.0
    below: bool = True
    above: bool = True

    def excludes(self, value: Column, quartiles: Column) -> Column:
        """Return whether ``value`` falls outside the band."""
        median = quartiles[1]
        robust_stddev = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        width = greatest(
            robust_stddev * self.deviations, median * self.share, lit(self.least)
        )
        return (value < median - width) & lit(self.below) | (
            value > median + width
        ) & lit(self.above)


TOLERANCE_BANDS = {
    "chars_per_piece": ToleranceBand(share=0.2),
    "chars_per_token": ToleranceBand(share=0.18),
    "fallback_share": ToleranceBand(least=0.1, below=False),
    "token_entropy": ToleranceBand(share=0.1, above=False),
}


def compute_quality_metrics(
    docs: DataFrame, piece_vocab_path: str, byte_vocab_path: str
) -> DataFrame:
    """Add the ``QUALITY_METRICS_SCHEMA`` columns for each full ``text``, overwriting any with the same names.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by trigrams that occur more than once in the text. Words are encoded with both vocabularies. The
    first, a SentencePiece model, gives ``chars_per_piece``, ``fallback_share`` (the fraction of byte-fallback
    tokens) and ``token_entropy`` in bits; the second gives ``chars_per_token``. A null or blank text gets 0 for
    every numeric metric, and a text without letters gets a null ``script``. Rows are processed independently.
    """
    piece_vocab = Vocabulary(piece_vocab_path)
    byte_vocab = Vocabulary(byte_vocab_path)

    def compute_batch_metrics(texts: pa.Array) -> kernels.Columns:
        words = split_words(texts)
        piece_ids, piece_offsets = piece_vocab.encode_words(words)
        n_pieces, n_tokens = (
            np.maximum(np.diff(offsets), 1)
            for offsets in (piece_offsets, byte_vocab.encode_words(words)[1])
        )
        whitespace_chars = np.diff(words.text_bounds) - arrays.row_sums(
            words.ends - words.starts, words.bounds
        )
        word_chars = pc.utf8_length(texts).to_numpy() - whitespace_chars
        return {
            "n_words": np.diff(words.bounds),
            "word_chars": word_chars,
            "n_symbols": _count_matching_values(
                words.symbols, words.text_bounds, np.frombuffer(SYMBOLS, np.uint8)
            ),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_words(words),
            "script": _detect_dominant_script(texts),
            "chars_per_piece": word_chars / n_pieces,
            "chars_per_token": word_chars / n_tokens,
            "fallback_share": _count_matching_values(
                piece_ids, piece_offsets, piece_vocab.fallback_ids
            )
            / n_pieces,
            "token_entropy": _entropy(piece_ids, piece_offsets),
        }

    return kernels.with_kernel_columns(
        kernels.repartition_if_small(docs),
        compute_batch_metrics,
        kernels.sanitize_text(),
        QUALITY_METRICS_SCHEMA,
    )


def apply_quality_rules(
    metrics: DataFrame,
    language_col: str = "lang",
    bands: Mapping[str, ToleranceBand] = TOLERANCE_BANDS,
    min_documents: int = 20,
) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (``base``, or the first metric outside its band) and ``kept``.

    The base rules reject texts with fewer than ``MIN_WORDS`` words, including null texts, or with more than
    ``MAX_REPEAT_PERCENT`` percent repeated words. Every other text is compared with its peer group: texts of
    the same language and script whose length is within a factor of two. If that group has fewer than
    ``min_documents`` texts or the language is null, it is widened to all languages in the script; if it is still
    too small, the text is kept. Limits are inclusive. Duplicates count once towards a band and get identical
    results. Other columns pass through, and empty input produces empty output.
    """
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    length_bucket = floor(log2(F.least("n_words", lit(_LONG_TEXT_WORDS)))).alias("size")

    def build_peer_key(language: Column) -> Column:
        return struct(
            "script", length_bucket, language.cast("string").alias("language")
        )

    keyed_metrics = metrics.select(
        struct("*").alias("row"),
        *bands,
        ((col("n_words") < MIN_WORDS) | is_repetitive).alias("base_failed"),
        build_peer_key(col(language_col)).alias("peers"),
        build_peer_key(lit(None)).alias("script_peers"),
        monotonically_increasing_id().alias("number"),
    )
    keyed_metrics = materialize(keyed_metrics, bulky=True)
    peer_quartiles = materialize(
        _compute_peer_quartiles(
            keyed_metrics.where(~col("base_failed")), list(bands), min_documents
        )
    )
    violations = (
        when(band.excludes(col(name), col("quartiles")[name]), name)
        for name, band in bands.items()
    )
    rejected_by = coalesce(when(col("base_failed"), "base"), *violations)
    output_row = (
        col("row")
        .withField("base_failed", col("base_failed"))
        .withField("rejected_by", rejected_by)
    )
    joined = lookup_join(keyed_metrics, peer_quartiles, ["peers"], spread_by="number")
    return joined.select(
        output_row.withField("kept", rejected_by.isNull()).alias("row")
    ).select("row.*")


def _compute_peer_quartiles(
    keyed_metrics: DataFrame, metric_cols: Sequence[str], min_documents: int
) -> DataFrame:
    """Compute ``quartiles`` for each ``peers`` group. Rounding limits the distinct values ``percentile`` must track."""
    distinct_metrics = keyed_metrics.select(
        "peers", "script_peers", *metric_cols
    ).distinct()
    quartiles = struct(
        *(
            percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
            for name in metric_cols
        )
    )
    quartiles_or_null = when(count("*") >= min_documents, quartiles)
    by_language = distinct_metrics.groupBy("script_peers", "peers").agg(
        quartiles_or_null.alias("of_language")
    )
    by_script = distinct_metrics.groupBy("script_peers").agg(
        quartiles_or_null.alias("of_script")
    )
    resolved_quartiles = coalesce(
        when(isnotnull("peers.language"), col("of_language")), "of_script"
    )
    return by_language.join(by_script, "script_peers").select(
        "peers", resolved_quartiles.alias("quartiles")
    )


def _count_matching_values(
    values: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    is_target = np.bincount(targets, minlength=int(values.max(initial=0)) + 1) > 0
    return np.diff(np.searchsorted(np.flatnonzero(is_target.take(values)), offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    doc_offsets = arrays.sizes_to_offsets(pc.list_value_length(lines).to_numpy())
    data, line_offsets = arrays.from_binary_array(lines.flatten())
    hashes = arrays.hash_integers(
        arrays.hash_spans(data, line_offsets[:-1], line_offsets[1:]),
        arrays.owners(doc_offsets),
    )
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    return arrays.row_sums(pd.Index(hashes).duplicated() & has_word, doc_offsets)


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    ngram_hashes = arrays.hash_integers(
        words.window_hashes(_REPEAT_WINDOW), arrays.owners(words.bounds)
    )
    is_repeat_start = pd.Series(ngram_hashes).duplicated(keep=False).to_numpy() & (
        words.left >= _REPEAT_WINDOW
    )
    is_repeated = is_repeat_start.copy()
    for shift in range(1, _REPEAT_WINDOW):
        is_repeated[shift:] |= is_repeat_start[:-shift]
    return arrays.row_sums(is_repeated, words.bounds)


def _detect_dominant_script(texts: pa.Array) -> pa.Array:
    code_points, offsets = to_code_points(texts)
    script_names = pa.array([None, "Other", *SCRIPTS])
    script_ids = character_classes(
        r"\p{L}", *(rf"\p{{Script={name}}}" for name in SCRIPTS)
    ).take(code_points)
    letter_counts = np.bincount(
        arrays.owners(offsets) * len(script_names) + script_ids,
        minlength=len(texts) * len(script_names),
    )
    letter_counts = letter_counts.reshape(len(texts), len(script_names))
    letter_counts[:, 0] = 0
    return script_names.take(letter_counts.argmax(axis=1))


def _entropy(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    keys, counts = np.unique(
        arrays.owners(offsets) << 32 | token_ids, return_counts=True
    )
    probabilities = counts / np.diff(offsets)[keys >> 32]
    return np.bincount(
        keys >> 32, probabilities * np.log2(1 / probabilities), len(offsets) - 1
    )
