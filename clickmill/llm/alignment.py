"""Exact edit distance between a pattern and its best-matching span in a longer sequence."""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple


class SpanMatch(NamedTuple):
    """A matched span ``sequence[start:end]``, where ``edits`` is its Levenshtein distance to the pattern."""

    edits: int
    start: int
    end: int


def find_best_match(
    pattern: Sequence[Hashable], sequence: Sequence[Hashable]
) -> SpanMatch:
    """Return the span with the lowest edit distance, breaking ties by earliest end, then shortest length."""
    if not pattern:
        return SpanMatch(0, 0, 0)
    distances = list(_edit_distances_by_end(pattern, sequence))
    edits = min(distances)
    end = distances.index(edits)
    reversed_window = sequence[max(0, end - len(pattern) - edits) : end][::-1]
    return SpanMatch(
        edits,
        end - list(_edit_distances_by_end(pattern[::-1], reversed_window)).index(edits),
        end,
    )


def _edit_distances_by_end(
    pattern: Sequence[Hashable], sequence: Sequence[Hashable]
) -> Iterator[int]:
    """Yield the minimum edit distance of any span ending at each position from 0 to ``len(sequence)``.

    Uses the bit-parallel algorithm of Myers (1999), which encodes each column of the distance matrix
    as two bit vectors marking the +1 and -1 vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    column_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    vert_pos = column_mask
    vert_neg = 0
    distance = len(pattern)
    yield distance
    for symbol in sequence:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & column_mask
        vert_neg = horiz_pos << 1 & diag_zero & column_mask
        yield distance
