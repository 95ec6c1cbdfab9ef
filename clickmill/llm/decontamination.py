"""Detect benchmark items in documents, allowing for word insertions, deletions and substitutions.

Items are grouped by window size and indexed by their ``edit_hashing`` LSH keys. For each size, a window
slides over every document one word at a time. A window that shares a key with an item is a candidate,
which is then verified using the exact edit distance to the full item.

Embedding is expensive, so windows that cannot match any item are pruned first: one edit changes at most two
word bigrams, which bounds how many of a matching window's bigrams can be missing from the benchmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    length,
    lit,
    pmod,
    sha1,
    sort_array,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from clickmill.llm import arrays, edit_hashing, kernels, ranks
from clickmill.llm.alignment import find_best_match
from clickmill.llm.texts import WordSpans, split_terms
from clickmill.operators.keyed import lookup_join
from clickmill.runtime import materialize
from clickmill.schemas import LONG, record

# Longer items are indexed in equal parts. At least one part has no more than its proportional share of the edits.
MAX_WINDOW = 64

_WINDOWS_PER_PASS = 1_024


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and search settings for benchmark leak detection.

    A passage leaks an item if their word edit distance is at most ``max_edit_share`` of the item's length. A passage
    with that many randomly placed edits is found with probability ``recall``; exact matches are always found.
    Items shorter than ``min_words`` are ignored because they would match by chance. The benchmark is broadcast in
    blocks of about ``block_chars`` characters, and each block requires one pass over the documents.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    block_chars: int = 2_000_000


class _WindowIndex(NamedTuple):
    """LSH index of item parts for windows of ``size`` words. Key ``k`` maps to ``parts[bounds[k]:bounds[k + 1]]``."""

    size: int
    edits: int
    groups: int
    keys: pd.Index
    bounds: np.ndarray
    parts: np.ndarray

    def matches(self, windows: np.ndarray) -> pd.DataFrame:
        """Return the distinct (window, part) index pairs that share an LSH key."""
        encoded_pairs = []
        for group in range(self.groups):
            key_indices = self.keys.get_indexer(
                edit_hashing.keys(windows, group).ravel()
            )
            hits = np.flatnonzero(key_indices >= 0)
            starts = self.bounds[key_indices[hits]]
            counts = self.bounds[key_indices[hits] + 1] - starts
            parts = self.parts[arrays.concat_ranges(starts, counts)]
            encoded_pairs.append(
                pd.unique(parts * len(windows) + np.repeat(hits % len(windows), counts))
            )
        part_indices, window_indices = np.divmod(
            pd.unique(np.concatenate(encoded_pairs)), len(windows)
        )
        return pd.DataFrame({"window": window_indices, "part": part_indices})


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, settings: DecontaminationConfig):
        words = split_terms(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        self.words = words.hashes
        self.bounds = words.bounds
        self.lengths = np.diff(words.bounds)
        self.edits = (self.lengths * settings.max_edit_share + 1e-9).astype(np.int64)
        self.word_pairs = pd.Index(pd.unique(words.window_hashes(2)[words.left > 1]))

        part_counts = np.where(
            self.lengths >= settings.min_words, -(-self.lengths // MAX_WINDOW), 0
        )
        self.part_item = item_indices = np.repeat(
            np.arange(len(part_counts)), part_counts
        )
        part_lengths = self.lengths[item_indices] // part_counts[item_indices]
        self.part_offset = (
            arrays.concat_ranges(np.zeros_like(part_counts), part_counts) * part_lengths
        )
        # Round down to three significant bits, so there are few window sizes and each covers over 4/5 of its part.
        dropped_bits = np.maximum(np.frexp(part_lengths)[1] - 3, 0)
        window_sizes = part_lengths >> dropped_bits << dropped_bits
        self.classes = []
        for size in np.unique(window_sizes).tolist():
            part_indices = np.flatnonzero(window_sizes == size)
            max_edits = int(
                (
                    self.edits[item_indices[part_indices]]
                    // part_counts[item_indices[part_indices]]
                ).max()
            )
            num_groups = edit_hashing.groups_for_recall(
                size, max_edits, settings.recall
            )
            windows = _extract_windows(
                words,
                self.bounds[item_indices[part_indices]]
                + self.part_offset[part_indices],
                size,
            )
            codes, keys = pd.factorize(
                np.ravel(
                    [edit_hashing.keys(windows, group) for group in range(num_groups)]
                )
            )
            postings = (
                arrays.sizes_to_offsets(np.bincount(codes)),
                part_indices[np.argsort(codes) % len(part_indices)],
            )
            self.classes.append(
                _WindowIndex(size, max_edits, num_groups, pd.Index(keys), *postings)
            )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return the best-matching passage for every leaked item."""
        words = split_terms(texts)
        best_matches = [{} for _ in texts]
        for text_idx, item_idx, region_start, region_end in self._regions(words):
            item_words = self.words[
                self.bounds[item_idx] : self.bounds[item_idx + 1]
            ].tolist()
            edits, start, end = find_best_match(
                item_words, words.hashes[region_start:region_end].tolist()
            )
            if edits <= self.edits[item_idx]:
                span = (
                    np.array(
                        [
                            words.starts[region_start + start],
                            words.ends[region_start + end - 1],
                        ]
                    )
                    - words.text_bounds[text_idx]
                )
                leak = (edits, *span.tolist(), self.item_ids[item_idx])
                best_matches[text_idx][item_idx] = min(
                    leak,
                    best_matches[text_idx].get(item_idx, leak),
                    key=lambda match: match[:3],
                )
        return [list(matches.values()) for matches in best_matches]

    def _regions(self, words: WordSpans) -> list[list[int]]:
        """Return the regions to verify as [text index, item index, start word, end word], merging overlaps."""
        candidates = list(self._candidates(words))
        if not candidates:
            return []
        window_starts, part_indices = np.concatenate(candidates).T
        text_indices = np.searchsorted(words.bounds, window_starts, "right") - 1
        item_indices = self.part_item[part_indices]
        item_starts = window_starts - self.part_offset[part_indices]
        starts = np.maximum(
            item_starts - self.edits[item_indices], words.bounds[text_indices]
        )
        ends = np.minimum(
            item_starts + self.lengths[item_indices] + self.edits[item_indices],
            words.bounds[text_indices + 1],
        )
        regions = []
        for region in np.column_stack([text_indices, item_indices, starts, ends])[
            np.lexsort([starts, item_indices])
        ].tolist():
            if (
                regions
                and regions[-1][:2] == region[:2]
                and region[2] <= regions[-1][3]
            ):
                regions[-1][3] = max(regions[-1][3], region[3])
            else:
                regions.append(region)
        return regions

    def _candidates(self, words: WordSpans) -> Iterator[np.ndarray]:
        """Yield arrays of (window start, part index) pairs that share an LSH key."""
        is_known_bigram = (self.word_pairs.get_indexer(words.window_hashes(2)) >= 0) & (
            words.left > 1
        )
        # Prefix sums wrap modulo 256, which is safe because no window has that many bigrams.
        prefix_sums = np.cumsum(
            np.pad(is_known_bigram, (1, MAX_WINDOW)), dtype=np.uint8
        )
        for lsh_index in self.classes:
            known_counts = (
                prefix_sums[lsh_index.size - 1 :][: len(is_known_bigram)]
                - prefix_sums[: len(is_known_bigram)]
            )
            candidate_starts = np.flatnonzero(
                known_counts >= max(0, lsh_index.size - 1 - 2 * lsh_index.edits)
            )
            for offset in range(0, len(candidate_starts), _WINDOWS_PER_PASS):
                starts = candidate_starts[offset : offset + _WINDOWS_PER_PASS]
                windows = _extract_windows(words, starts, lsh_index.size)
                hashes = windows @ arrays.hash_integers(np.arange(lsh_index.size))
                _, unique_indices, inverse_indices = np.unique(
                    hashes, return_index=True, return_inverse=True
                )
                matches = lsh_index.matches(windows[unique_indices])
                if len(matches):
                    yield pd.DataFrame(
                        {"window": inverse_indices, "start": starts}
                    ).merge(matches)[["start", "part"]].to_numpy()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add a ``leaks`` column with the best match for each benchmark item (``item_id``, ``text``) found in ``text``.

    Each leak has ``edits``, ``start`` and ``end`` (in code points), and ``item_id``. Leaks are sorted by those fields,
    and the earliest passage is reported on a tie. Words are case-insensitive runs of letters and digits. Null or empty
    documents have no leaks, and null or empty items match nothing. Duplicate items count once, and an empty benchmark
    produces no leaks. Each document is searched independently and in full; a single-block benchmark needs no shuffle.
    An existing ``leaks`` column is replaced, and all other columns are preserved.
    """
    items = benchmark.select("item_id", kernels.sanitize_text())
    num_blocks = (
        1 + (items.agg(F.sum(length("text"))).first()[0] or 0) // settings.block_chars
    )
    leaks_type = ArrayType(
        record(
            edits=LONG, start=LONG, end=LONG, item_id=items.schema["item_id"].dataType
        )
    )

    def broadcast_index(block: int) -> Broadcast:
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).distinct()
        return docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(block_items.toArrow(), settings)
        )

    if num_blocks == 1:
        return _search_index(docs, broadcast_index(0), leaks_type)
    return _search_indexes_sequentially(
        docs, map(broadcast_index, range(num_blocks)), leaks_type
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a leak, leaving the remaining rows unchanged."""
    annotated_docs = find_leaks(
        docs.select("text", struct("*").alias("row")), benchmark, settings
    )
    return annotated_docs.where(F.size("leaks") == 0).select("row.*")


def _search_index(docs: DataFrame, index: Broadcast, leaks: DataType) -> DataFrame:
    def search_texts(texts: pa.Array) -> kernels.Columns:
        return {"leaks": index.value.leaks(texts)}

    annotated_docs = kernels.with_kernel_columns(
        kernels.repartition_if_small(docs),
        search_texts,
        kernels.sanitize_text(),
        record(leaks=leaks),
        2 * kernels.BATCH_BYTES,
    )
    return annotated_docs.withColumn("leaks", sort_array("leaks"))


def _search_indexes_sequentially(
    docs: DataFrame, indexes: Iterator[Broadcast], leaks: DataType
) -> DataFrame:
    """Search one index at a time. Each pass materializes only its leaks, keyed by text digest, not the documents."""
    digest = unhex(sha1(kernels.sanitize_text())).alias("digest")
    block_results = []
    for index in indexes:
        contaminated_docs = _search_index(docs.select("text"), index, leaks).where(
            F.size("leaks") > 0
        )
        block_results.append(
            materialize(contaminated_docs.select(digest, "leaks").distinct())
        )
        index.destroy()
    merged_leaks = sort_array(flatten(collect_list("leaks"))).alias("leaks")
    leaks_by_digest = materialize(
        reduce(DataFrame.union, block_results).groupBy("digest").agg(merged_leaks)
    )

    keyed_docs = docs.select(struct("*").alias("row"), digest)
    salted_docs = keyed_docs.withColumn(
        "salt", xxhash64("digest", *ranks.tie_breakers(docs, "row"))
    )
    row_with_leaks = col("row").withField(
        "leaks", coalesce("leaks", array().cast(leaks))
    )
    return (
        lookup_join(salted_docs, leaks_by_digest, ["digest"], spread_by="salt")
        .select(row_with_leaks.alias("row"))
        .select("row.*")
    )


def _extract_windows(words: WordSpans, starts: np.ndarray, size: int) -> np.ndarray:
    """Return a row of ``size`` word hashes for each start position, padded past the end of the text."""
    hashes = words.hashes.take(starts[:, None] + np.arange(size), mode="clip")
    return np.where(
        np.arange(size) < words.left[starts, None], hashes, edit_hashing.PADDING
    )
