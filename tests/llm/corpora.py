"""Test corpora and helpers. All languages, texts and pages are synthetic."""

import re
import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCS_SCHEMA = "doc_id long, text string"
LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"
PAGES_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es".split(),
    "de": "sch ung keit ein ü ä ver ge tz pf ach ie".split(),
    "ru": "ко ва ни ст про ть ны ра же ли до бы".split(),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\n\x0b\x0c\r",
        "x",
        "12 34 !?",
        "Ab aB AB ab ÄB äb",
        "a\u00a0b\u2003c\u0085d \x00 e\x1ff",
    ),
    *(
        "\U0001f6d2 größe İstanbul ΟΔΟΣ e\u0301 \u0301e",
        "日本語のテキスト",
        "a\n\na\n a\na\r\n \n \n",
        "it's <|endoftext|>'ll",
    ),
    *("x" * 5_000, "one two three " * 4_000),
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    """Generate deterministic text from independently sampled words. Short words repeat more often."""
    rng = Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWER) if lower else text or "",
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    return " ".join(
        f"new{position}x{mark}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def add_passthrough_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add string columns whose names collide with operator internals, an unorderable map column, and ``extra_columns``."""
    default_columns = (
        "row",
        "count",
        "rank",
        "fraction",
        "computed",
        "key_hash",
        "_piece",
        "label",
        "size",
        "a.b c",
    )
    extended_df = df.withColumns(
        dict.fromkeys((*default_columns, *extra_columns), lit("clutter"))
    )
    return extended_df.withColumn("tags", create_map(lit(1), lit(2)))


def preserves_passthrough_columns(df: DataFrame) -> bool:
    first_row = df.first()
    values = {
        first_row[name] for name in ("row", "count", "computed", "key_hash", "a.b c")
    }
    return values == {"clutter"} and first_row.tags == {1: 2}


def substring_edit_distance(pattern: list, sequence: list) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``sequence``, computing every DP cell."""
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in sequence:
        prev_column, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_symbol != symbol),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance
