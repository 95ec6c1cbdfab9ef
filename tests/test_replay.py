"""Test replaying stored traffic into streams, using synthetic messages."""

import json

from pyspark.sql.functions import col

from clickmill.functions.documents import merge_json_objects
from clickmill.queries import end_to_end
from clickmill.sources.datasets import read_table
from clickmill.streaming import replay
from tests.builders import at, body, make_df, make_message, make_request, write_tables
from tests.comparison import collect_sorted_rows


def test_messages_from_one_file_are_validated_on_all_cores(
    spark, tmp_path, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    messages = [
        make_message(i, body(user_id=1, product_id=1)) for i in range(50 * cores)
    ]
    input_dir = write_tables(
        tmp_path,
        raw_messages=messages,
        feature_history=[],
        live_requests=[make_request(1, at(hours=10))],
    )
    monkeypatch.setattr(end_to_end, "work_folder", lambda *_: str(tmp_path / "work"))
    assert collect_sorted_rows(
        end_to_end.live_predictions(spark, input_dir).select("feature_seq")
    ) == [(len(messages) - 1,)]
    assert len(list((tmp_path / "work" / "topics").rglob("*.parquet"))) == cores


def test_arrival_time_filters_are_disjoint_and_pushed_down(spark, tmp_path, capsys):
    request_times = [
        None,
        at(microseconds=-1),
        at(),
        at(seconds=60, microseconds=-1),
        at(seconds=60),
    ]
    input_dir = write_tables(
        tmp_path,
        live_requests=[make_request(i, ts) for i, ts in enumerate(request_times)],
    )
    requests_df = read_table(spark, input_dir, "live_requests")
    start = int(at().timestamp())
    batches = [
        replay.filter_by_arrival_time(requests_df, "requested_at", *interval)
        for interval in ((None, start), (start, start + 60))
    ]
    assert [
        collect_sorted_rows(batch_df.select("request_id")) for batch_df in batches
    ] == [[(0,), (1,)], [(2,), (3,)]]
    batches[1].explain("formatted")
    assert "GreaterThanOrEqual(requested_at" in capsys.readouterr().out


def test_merge_json_objects_preserves_multibyte_characters(spark):
    df = make_df(
        spark, "first string, second string", [('{"é": "}🛒"} \n', '{"ü": "語"}')]
    )
    (merged_json,) = df.select(merge_json_objects(col("first"), col("second"))).first()
    assert json.loads(merged_json) == {"é": "}🛒", "ü": "語"}
