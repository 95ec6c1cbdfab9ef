"""License detection using conditional compression.

Text that contains a license compresses much better when that license's template is the compression
dictionary. The window around each license keyword is compressed with every template as a raw Zstandard
dictionary, and templates are ranked by bytes saved. Candidates are then aligned with the window word by
word, and a match is confirmed only if the differences are few and none of them is significant.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from clickmill.llm import kernels
from clickmill.llm.alignment import find_best_match
from clickmill.llm.license_texts import (
    LICENSE_KEYWORD_PATTERN,
    DISTINGUISHING_WORDS,
    TEMPLATES,
    LicenseTemplate,
)
from clickmill.schemas import LONG, STRING, record

NOTICE_SCHEMA = record(
    license=STRING,
    start=LONG,
    end=LONG,
    saved_bytes=LONG,
    differences=ArrayType(STRING),
)

_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)*")
# Disable entropy coding of literals, since the code table overhead would distort the savings on short notices.
_COMPRESSION_PARAMS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_FAST,
    target_length=1,
    min_match=4,
    hash_log=14,
    window_log=18,
)


@dataclass(frozen=True)
class LicenseScanConfig:
    """Templates, keywords and match thresholds for a license scan.

    A template is a candidate if it saves at least ``min_saving`` bytes per template byte. It is confirmed if the
    fraction of differing words is at most ``max_difference``, and none is in ``decisive_words`` or a version number.
    """

    templates: tuple[LicenseTemplate, ...] = TEMPLATES
    cues: str = LICENSE_KEYWORD_PATTERN
    decisive_words: frozenset[str] = DISTINGUISHING_WORDS
    min_saving: float = 0.35
    max_difference: float = 0.2


class LicenseNotice(NamedTuple):
    """A license match at ``text[start:end]``, with its ``differences`` from the template as ``expected -> found``."""

    license: str
    start: int
    end: int
    saved_bytes: int
    differences: list[str]


def scan(
    docs: DataFrame, settings: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Add a ``notices`` column listing every license found in ``text``, in order, as ``NOTICE_SCHEMA`` structs.

    Matching ignores case, punctuation and line breaks. Offsets are zero-based and count code points. Overlapping
    templates are resolved by word alignment score, with ties broken by bytes saved and then by template order.
    Null or empty text has no notices. Rows are scanned independently, so the scan itself needs no shuffle. Other
    columns pass through, except that an existing ``notices`` column is replaced.
    """

    def find_notices(texts: pa.Array) -> kernels.Columns:
        notices = [[]] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, settings.cues, ignore_case=True)
        ):
            notices[row] = list(_get_scanner(settings).notices(texts[row].as_py()))
        return {"notices": notices}

    schema = record(notices=ArrayType(NOTICE_SCHEMA))
    return kernels.with_kernel_columns(
        kernels.repartition_if_small(docs),
        find_notices,
        kernels.sanitize_text(),
        schema,
    )


class _TokenizedPassage:
    """A text span tokenized into lowercase words with their offsets. Versions such as 3.0 are normalized to 3."""

    def __init__(self, text: str, start: int, end: int):
        self.matches = list(_WORD_PATTERN.finditer(text, start, end))
        self.words = [match[0].lower().removesuffix(".0") for match in self.matches]
        self.content = f" {' '.join(self.words)} ".encode()

    def word_at(self, offset: int) -> int:
        return bisect_right(self.matches, offset, key=re.Match.start) - 1


class _CompiledTemplate(_TokenizedPassage):
    """A tokenized template with a compressor that uses it as a dictionary."""

    def __init__(self, template: LicenseTemplate, keyword_pattern: re.Pattern):
        super().__init__(template.text, 0, len(template.text))
        self.license = template.license
        self.cue_words = [
            self.word_at(keyword.start())
            for keyword in keyword_pattern.finditer(template.text)
        ]
        if not self.cue_words:
            raise ValueError(f"A template of {template.license} holds no cue")
        # Round up to a power of two so that templates of similar length share a cached window and its baseline size.
        self.reach = 1 << (len(template.text) * 3 // 2).bit_length()
        dictionary = zstandard.ZstdCompressionDict(
            self.content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=_COMPRESSION_PARAMS)
        self.compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=_COMPRESSION_PARAMS
        )


class _LicenseScanner:
    def __init__(self, settings: LicenseScanConfig):
        self.settings = settings
        self.cues = re.compile(settings.cues, re.IGNORECASE)
        self.wordings = [
            _CompiledTemplate(template, self.cues) for template in settings.templates
        ]
        self.plain = zstandard.ZstdCompressor(compression_params=_COMPRESSION_PARAMS)

    def notices(self, text: str) -> Iterator[LicenseNotice]:
        last_notice_end = 0
        for keyword in self.cues.finditer(text):
            if keyword.start() >= last_notice_end:
                confirmed = [
                    self._confirm(*candidate, keyword.start())
                    for candidate in self._rank(text, keyword, last_notice_end)
                ]
                if any(confirmed):
                    _, notice = max(
                        filter(None, confirmed),
                        key=lambda scored_notice: scored_notice[0],
                    )
                    last_notice_end = notice.end
                    yield notice

    def _rank(
        self, text: str, keyword: re.Match, last_notice_end: int
    ) -> list[tuple[_CompiledTemplate, _TokenizedPassage, int]]:
        """Return (template, window, bytes saved) for each candidate, sorted by bytes saved in descending order."""

        @cache
        def get_window(radius: int) -> tuple[_TokenizedPassage, int]:
            window = _TokenizedPassage(
                text,
                max(last_notice_end, keyword.start() - radius),
                keyword.end() + radius,
            )
            return window, _compressed_size(self.plain, window)

        candidates = []
        for template in self.wordings:
            window, baseline_size = get_window(template.reach)
            saved_bytes = baseline_size - _compressed_size(template.compressor, window)
            if saved_bytes >= self.settings.min_saving * len(template.content):
                candidates.append((template, window, saved_bytes))
        return sorted(candidates, key=lambda candidate: -candidate[2])

    def _confirm(
        self,
        template: _CompiledTemplate,
        window: _TokenizedPassage,
        saved_bytes: int,
        keyword_offset: int,
    ) -> tuple[int, LicenseNotice] | None:
        """Return the alignment score and notice if the template matches a span covering the keyword, else None."""
        max_edits = int(self.settings.max_difference * len(template.words))
        keyword_idx = window.word_at(keyword_offset)
        search_start = max(0, keyword_idx - template.cue_words[-1] - max_edits)
        search_end = (
            keyword_idx - template.cue_words[0] + len(template.words) + max_edits
        )
        edits, start_idx, end_idx = find_best_match(
            template.words, window.words[search_start:search_end]
        )
        if edits > max_edits:
            return None
        start_idx = search_start + start_idx
        end_idx = search_start + end_idx
        start = window.matches[start_idx].start()
        end = window.matches[end_idx - 1].end()
        changes = _diff_words(template.words, window.words[start_idx:end_idx])
        if not start <= keyword_offset < end or any(
            self._matters(*change) for change in changes
        ):
            return None
        differences = [
            f"{' '.join(expected)} -> {' '.join(found)}".strip()
            for expected, found in changes
        ]
        return len(template.words) - 2 * edits, LicenseNotice(
            template.license, start, end, saved_bytes, differences
        )

    def _matters(self, expected: Sequence[str], found: Sequence[str]) -> bool:
        version_changed = any(word[0].isdigit() for word in expected)
        return version_changed or not self.settings.decisive_words.isdisjoint(
            [*expected, *found]
        )


def _compressed_size(
    compressor: zstandard.ZstdCompressor, window: _TokenizedPassage
) -> int:
    """Return the compressed size. Padding stops Zstandard from storing tiny inputs raw, which would hide savings."""
    return len(compressor.compress(window.content + bytes(64)))


def _diff_words(
    expected: list[str], found: list[str]
) -> list[tuple[list[str], list[str]]]:
    opcodes = SequenceMatcher(None, expected, found, autojunk=False).get_opcodes()
    return [
        (expected[i1:i2], found[j1:j2])
        for tag, i1, i2, j1, j2 in opcodes
        if tag != "equal"
    ]


@lru_cache(maxsize=1)
def _get_scanner(settings: LicenseScanConfig) -> _LicenseScanner:
    return _LicenseScanner(settings)
