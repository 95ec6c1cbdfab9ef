"""Locality-sensitive hashing (LSH) for edit distance via the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016).

A random walk copies the symbol at its pointer to the output, then advances by 0 or 1 according to a random
function of the step and that symbol. Two sequences misaligned by an edit soon realign, so a small edit distance
gives embeddings with a small Hamming distance. Each LSH key samples a few positions of the embedding.
"""

from functools import cache

import numpy as np

PADDING = np.uint64(0)
KEYS_PER_WALK = 8
POSITIONS_PER_KEY = 4
WALKS_PER_GROUP = 8

_MAX_GROUPS = 64
_TRIALS = 1_000


def embed(windows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Embed rows of hashed symbols into a (walk, step, window) array, using odd ``multipliers`` of shape (walk, step)."""
    num_windows, size = windows.shape
    symbols = np.column_stack([windows, np.full(num_windows, PADDING)]).ravel()
    pointers = np.tile(np.arange(num_windows) * (size + 1), (len(multipliers), 1))
    embeddings = np.empty((*multipliers.shape, num_windows), np.uint64)
    for step in range(multipliers.shape[1]):
        embeddings[:, step] = current_symbols = symbols.take(pointers)
        # Advance by the top bit of the product. It is 0 for padding, so a finished walk stops there.
        pointers += (current_symbols * multipliers[:, step, None] >> 63).view(np.int64)
    return embeddings


def keys(windows: np.ndarray, group: int) -> np.ndarray:
    """Compute the LSH keys for one group of walks, with one row per key and one column per window."""
    multipliers, positions, weights = _generate_hash_parameters(windows.shape[1], group)
    embeddings = embed(windows, multipliers)
    walks = np.repeat(np.arange(WALKS_PER_GROUP), KEYS_PER_WALK)
    return sum(
        (embeddings[walks, position] + np.uint64(1)) * weight[:, None]
        for position, weight in zip(positions, weights)
    )


@cache
def groups_for_recall(size: int, edits: int, recall: float) -> int:
    """Estimate by simulation how many walk groups are needed to reach ``recall`` with ``edits`` random edits."""
    rng = np.random.default_rng([size, edits])
    originals = _random_odd_integers(rng, _TRIALS, size + edits)
    edited = originals
    columns = np.arange(size + edits)
    for _ in range(edits):
        # A shift of -1 inserts a symbol, 0 substitutes one, and 1 deletes one.
        position = rng.integers(size, size=(_TRIALS, 1))
        shift = rng.integers(-1, 2, (_TRIALS, 1))
        edited = np.take_along_axis(
            edited, (columns + shift * (columns >= position)) % len(columns), axis=1
        )
        edited = np.where(
            (columns == position) & (shift < 1),
            _random_odd_integers(rng, _TRIALS, 1),
            edited,
        )
    unmatched = np.arange(_TRIALS)
    for group in range(_MAX_GROUPS):
        unmatched = unmatched[
            (
                keys(originals[unmatched, :size], group)
                != keys(edited[unmatched, :size], group)
            ).all(axis=0)
        ]
        if len(unmatched) <= (1 - recall) * _TRIALS:
            return group + 1
    raise ValueError(
        f"A recall of {recall} is out of reach for {edits} edits in {size} words"
    )


@cache
def _generate_hash_parameters(
    size: int, group: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the walk multipliers, sample positions and key weights for one group.

    A walk needs two steps per symbol on average. Later steps would mostly be padding, so they are omitted.
    """
    rng = np.random.default_rng([group, size])
    shape = (POSITIONS_PER_KEY, WALKS_PER_GROUP * KEYS_PER_WALK)
    multipliers = _random_odd_integers(rng, WALKS_PER_GROUP, 2 * size)
    return (
        multipliers,
        rng.integers(2 * size, size=shape),
        _random_odd_integers(rng, *shape),
    )


def _random_odd_integers(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | np.uint64(1)
