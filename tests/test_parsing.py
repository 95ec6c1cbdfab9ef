"""Test strict JSON, timestamp and CSV parsing against the standard library. Malformed input is randomly generated."""

import csv
import io
import json
from datetime import datetime
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from clickmill.functions import documents, times
from clickmill.operators import exports
from clickmill.schemas import VARIANT, record
from tests.builders import make_df
from tests.comparison import collect_sorted_rows

FIELD_TEXT = st.text(' ,"\\#\t\x00\x85aé', max_size=5)

TIMES = {
    "2025-01-20 09:30:00": datetime(2025, 1, 20, 9, 30),
    "2025-01-20 09:30:00 UTC": datetime(2025, 1, 20, 9, 30),
    "2024-02-29T23:59:59.5Z": datetime(2024, 2, 29, 23, 59, 59, 500_000),
    "2025-01-01 05:00:00+0530": datetime(2024, 12, 31, 23, 30),
    "2025-01-01 06:00:00-18:00": datetime(2025, 1, 2),
    "2025-01-01 06:00:00-18:01": None,
    "2025-01-20T09:30:00": None,
    "2025-01-20 09:30:00.5": None,
    "2025-02-29 09:30:00": None,
    "2025-01-20 09:30:00\n": None,
    "2025": None,
}


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_both_json_parsers_accept_same_objects_as_stdlib(spark):
    rng = Random(0)
    valid_json = '{"a": [1, -2.5e3, {"b": null}], "cd": "x\\"y", "efg": {"h": true}}'

    def mutate_json():
        start = rng.randrange(len(valid_json) + 1)
        return (
            valid_json[:start]
            + rng.choice(["", *"{}[]\"',:\\ 0.e/\t\x00"])
            + valid_json[start + rng.randrange(3) :]
        )

    df = make_df(spark, "text string", {(mutate_json(),) for _ in range(5_000)})
    is_parsed = documents.try_parse_strict(col("text"), record(a=VARIANT)).isNotNull()
    for text, *results in collect_sorted_rows(
        df.select("text", documents.is_json_object(col("text")), is_parsed)
    ):
        assert results == [is_object(text)] * 2, text


def test_parse_timestamp_accepts_only_supported_formats(spark):
    df = make_df(spark, "text string", ((text,) for text in TIMES))
    assert (
        dict(collect_sorted_rows(df.select("text", times.parse_timestamp(col("text")))))
        == TIMES
    )


def test_pre_epoch_timestamp_parts_are_floored(spark):
    timestamp = times.parse_zoned_timestamp(lit("1969-12-31T23:59:59.5Z"))
    parts_df = spark.range(1).select(
        times.floor_timestamp(timestamp, 4),
        times.utc_hour(timestamp),
        times.utc_weekday(timestamp),
    )
    assert collect_sorted_rows(parts_df) == [
        (datetime(1969, 12, 31, 23, 59, 56), 23, 3)
    ]


@given(
    st.lists(st.tuples(FIELD_TEXT, FIELD_TEXT, FIELD_TEXT), min_size=100, max_size=200)
)
def test_csv_text_fields_round_trip(spark, texts):
    def to_csv_line(event_time, brand, user_session):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            [event_time, "view", 1, 2, "a.b", brand, 1.5, 3, user_session]
        )
        return buffer.getvalue()

    lines_df = make_df(
        spark,
        "line_id long, line_text string",
        enumerate(to_csv_line(*fields) for fields in texts),
    )
    parsed_df = exports.parse_event_lines(lines_df).select(
        "line_id", "event_time", "brand", "user_session"
    )
    assert [row[1:] for row in collect_sorted_rows(parsed_df)] == [
        tuple(text or None for text in fields) for fields in texts
    ]


def test_normalize_lines_nulls_only_invalid_fields(spark):
    lines_df = make_df(
        spark,
        "line_id long, line_text string",
        [(1, "1000001, View , 7 ,1.0,,x, -3e2 ,+9,")],
    )
    assert collect_sorted_rows(exports.normalize_lines(lines_df)) == [
        (
            1,
            datetime(1970, 1, 1, 0, 0, 1, 1),
            " View ",
            7,
            None,
            None,
            "x",
            0.0,
            9,
            None,
        )
    ]
