"""Word shingle sets, MinHash sketches, Chosen Path trees and exact Jaccard clustering."""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm import arrays
from clickmill.llm.texts import split_words

SKETCH_SIZE = 128

_ROWS_PER_PRODUCT = 512
_CELLS_PER_PRODUCT = 1 << 22


class ShingleSets(NamedTuple):
    """A ragged array with the distinct shingle hashes of each text."""

    hashes: np.ndarray
    bounds: np.ndarray


def build_shingle_sets(texts: pa.Array, size: int) -> ShingleSets:
    """Build each text's set of ``size``-word shingles after ASCII lowercasing.

    A text with fewer than ``size`` words has a single shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = np.diff(words.bounds)
    counts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    hashes = words.window_hashes(size)[arrays.concat_ranges(words.bounds[:-1], counts)]
    offsets = arrays.sizes_to_offsets(counts)
    is_first = (
        ~pd.Series(arrays.hash_integers(hashes, arrays.owners(offsets)))
        .duplicated()
        .to_numpy()
    )
    return ShingleSets(
        hashes[is_first], arrays.sizes_to_offsets(arrays.row_sums(is_first, offsets))
    )


def sketch(sets: ShingleSets) -> np.ndarray:
    """Compute SKETCH_SIZE 16-bit MinHash values per set. Each collides with probability equal to the Jaccard index.

    Uses fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017): each round hashes all shingles into
    bins and keeps the minimum per bin. Only sets that still have an empty bin continue to the next round.
    """
    empty_bin = np.iinfo(np.uint64).max
    min_hashes = np.full((len(sets.bounds) - 1, SKETCH_SIZE), empty_bin, np.uint64)
    hashes = sets.hashes
    set_ids = arrays.owners(sets.bounds)
    for round_idx in range(2 * SKETCH_SIZE):
        if not len(hashes):
            break
        rehashed = arrays.hash_integers(hashes, round_idx)
        bins = (
            arrays.below(rehashed, SKETCH_SIZE)
            if round_idx < SKETCH_SIZE
            else round_idx - SKETCH_SIZE
        )
        np.minimum.at(
            min_hashes.ravel(),
            set_ids * SKETCH_SIZE + bins,
            rehashed << 16 >> 16 | np.uint64(round_idx << 48),
        )
        has_empty_bin = (min_hashes == empty_bin).any(axis=1)[set_ids]
        hashes = hashes[has_empty_bin]
        set_ids = set_ids[has_empty_bin]
    return min_hashes.astype(np.uint16)


def find_descendant_nodes(
    nodes: np.ndarray,
    offsets: np.ndarray,
    sketches: np.ndarray,
    levels: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Descend ``levels`` levels from each set's current nodes. Input and output nodes are ragged arrays.

    Each node uses its hash to sample 1 / ``threshold`` sketch positions on average. It routes a set to one child per
    position, keyed by the set's MinHash value there, so a pair at the threshold shares one child in expectation.
    """
    set_ids = arrays.owners(offsets)
    nodes = nodes.view(np.uint64)
    for _ in range(levels):
        fanout = (1 / threshold + arrays.hash_integers(nodes) / 2.0**64).astype(
            np.int64
        )
        branch_hashes = arrays.hash_integers(
            np.repeat(nodes, fanout), arrays.concat_ranges(np.ones_like(fanout), fanout)
        )
        set_ids = np.repeat(set_ids, fanout)
        nodes = arrays.hash_integers(
            branch_hashes, sketches[set_ids, arrays.below(branch_hashes, SKETCH_SIZE)]
        )
    return nodes.view(np.int64), np.searchsorted(set_ids, np.arange(len(offsets)))


def num_trees_for_recall(threshold: float, depth: int, recall: float) -> int:
    """Return how many trees a pair at the threshold needs to share a node at ``depth`` with probability ``recall``."""
    match_counts = np.arange(SKETCH_SIZE + 1)
    binomial_coeffs = np.array(
        [math.comb(SKETCH_SIZE, count) for count in match_counts], float
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (SKETCH_SIZE - match_counts)
    )
    min_fanout, extra_branch_prob = divmod(1 / threshold, 1)
    survival_prob = np.ones(len(match_counts))
    for _ in range(depth):
        miss_prob = 1 - survival_prob * match_counts / SKETCH_SIZE
        survival_prob = 1 - miss_prob**min_fanout * (
            1 - extra_branch_prob + extra_branch_prob * miss_prob
        )
    num_trees = 1
    while match_pmf @ (1 - survival_prob) ** num_trees > 1 - recall:
        num_trees += 1
    return num_trees


def cluster_by_jaccard(sets: ShingleSets, threshold: float) -> np.ndarray:
    """Label each set with the lowest index in its connected component, linking pairs with Jaccard >= ``threshold``."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    sizes = np.diff(sets.bounds)
    labels = np.arange(len(sets.bounds) - 1)
    codes, _ = pd.factorize(sets.hashes)
    is_shared = np.bincount(codes) > 1
    is_candidate = denominator * arrays.row_sums(
        is_shared[codes], sets.bounds
    ) >= numerator * np.maximum(sizes, 1)
    # Restrict the incidence matrix to shared shingles, and to sets with enough of them to reach the threshold.
    mask = is_shared[codes] & np.repeat(is_candidate, sizes)
    rows = np.repeat(np.cumsum(is_candidate) - 1, sizes)[mask]
    columns = (np.cumsum(is_shared) - 1)[codes[mask]]
    sizes = sizes[is_candidate]
    candidate_labels = labels[is_candidate]
    for start in range(0, len(sizes), _ROWS_PER_PRODUCT):
        row_slice = slice(start, start + _ROWS_PER_PRODUCT)
        overlaps = _count_intersections(rows, columns, len(sizes), row_slice)
        for is_match in denominator * overlaps >= numerator * (
            sizes[row_slice, None] + sizes - overlaps
        ):
            matched_labels = candidate_labels[is_match]
            if matched_labels.min() < matched_labels.max():
                candidate_labels[np.isin(candidate_labels, matched_labels)] = (
                    matched_labels.min()
                )
    labels[is_candidate] = candidate_labels
    return labels


def _count_intersections(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, row_slice: slice
) -> np.ndarray:
    """Count the columns each row in ``row_slice`` shares with every row. Self-pairs are set to the int32 maximum."""
    row_ids = np.arange(num_rows)[row_slice]
    overlaps = np.zeros((len(row_ids), num_rows), np.int64)
    width = min(columns.max() + 1, _CELLS_PER_PRODUCT // num_rows + 1)
    for start_col in range(0, columns.max() + 1, width):
        in_block = (columns >= start_col) & (columns < start_col + width)
        incidence = np.zeros((num_rows, width), np.float32)
        incidence[rows[in_block], columns[in_block] - start_col] = 1
        overlaps += (incidence[row_slice] @ incidence.T).astype(np.int64)
    overlaps[row_ids - row_slice.start, row_ids] = np.iinfo(np.int32).max
    return overlaps
