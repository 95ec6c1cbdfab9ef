"""Represent batches of texts as flat arrays of characters or words. Null texts are treated as empty."""

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from clickmill.llm import arrays

# Scripts that are written without spaces. Each of their characters counts as a term.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class WordSpans:
    """Word offsets for a batch of texts.

    Word ``i`` is ``symbols[starts[i]:ends[i]]``, and text ``t`` begins at ``symbols[text_bounds[t]]``.
    """

    symbols: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """Offsets into the word arrays: text ``t`` contains words ``bounds[t]:bounds[t + 1]``."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, used for equality comparisons."""
        return arrays.hash_spans(self.symbols, self.starts, self.ends)

    @cached_property
    def left(self) -> np.ndarray:
        """The number of words remaining in the text at each word, including that word."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the window of ``size`` words starting at each word, truncated at the end of its text."""
        windows = self.hashes.copy()
        for shift in range(1, size):
            windows *= arrays.GOLDEN_RATIO_64
            windows[:-shift] += self.hashes[shift:] * (self.left[:-shift] > shift)
        return arrays.hash_integers(windows)


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace (space, tab, LF, VT, FF and CR). Offsets are in UTF-8 bytes."""
    data, offsets = arrays.from_binary_array(texts)
    return _runs(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), cuts=offsets
    )


def split_terms(texts: pa.Array) -> WordSpans:
    """Split texts into lowercased runs of letters, marks and digits. Offsets are in code points."""
    code_points, offsets = to_code_points(pc.utf8_lower(texts))
    classes = character_classes(r"[\p{L}\p{M}\p{N}]", _UNSPACED_SCRIPT_PATTERN).take(
        code_points
    )
    unspaced_idx = np.flatnonzero(classes == 2)
    return _runs(
        code_points,
        offsets,
        classes > 0,
        cuts=np.concatenate([offsets, unspaced_idx, unspaced_idx + 1]),
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of each text."""
    data, _ = arrays.from_binary_array(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, arrays.sizes_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


@cache
def character_classes(*patterns: str) -> np.ndarray:
    """Build a lookup table from code point to the 1-based index of the last matching pattern, or 0 if none match."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"{pattern}+", all_chars):
            classes[match.start() : match.end()] = class_id
    return classes


def _runs(
    symbols: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, cuts: np.ndarray
) -> WordSpans:
    continues_word = np.zeros(len(symbols) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[cuts] = False
    return WordSpans(
        symbols,
        offsets,
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )
