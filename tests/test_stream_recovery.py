"""Test stream recovery from a failure after a batch is written but before Spark commits it to the checkpoint.

The restart replays that batch, and the result must match an uninterrupted run.
"""

import pytest
from pyspark.errors import StreamingQueryException
from clickmill.queries import features, features_sql, model
from clickmill.schemas import MESSAGE_SCHEMA
from clickmill.sources.datasets import SCHEMAS
from clickmill.sources.tables import AppendTable
from clickmill.stores.features import FeatureHistory, OnlineStore
from clickmill.streaming import sessions
from clickmill.streaming.features import store_features
from clickmill.streaming.job import StreamJob
from clickmill.streaming.serving import LOOKUP_RESPONSE_SCHEMA, serve_feature_lookups
from tests import test_queries_with_open_values as open_values
from tests.builders import (
    at,
    body,
    event,
    feature,
    make_df,
    make_message,
    make_request,
    write_tables,
)
from tests.comparison import assert_matches_sql, open_tables, collect_sorted_rows


@pytest.fixture
def every_batch_repeated(monkeypatch):
    original_drain = StreamJob.drain

    def fail_and_restart(job, checkpoint):
        def write_then_fail(batch_df, batch_id):
            job.handle(batch_df, batch_id)
            raise OSError("stopped by the test")

        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            original_drain(StreamJob(job.source, write_then_fail), checkpoint)
        return original_drain(job, checkpoint)

    monkeypatch.setattr(StreamJob, "drain", fail_and_restart)


@pytest.mark.parametrize("query", open_values.ONLINE_STORES)
def test_online_store_is_idempotent_on_batch_replay(
    spark, odd_dir, every_batch_repeated, query
):
    open_values.test_online_store_holds_each_pairs_newest_row(spark, odd_dir, query)


def test_predictions_are_idempotent_on_batch_replay(
    spark, odd_dir, every_batch_repeated
):
    expected_sql = (
        f"SELECT request_id, feature_seq FROM ({features_sql.FEATURES_AS_SERVED})"
    )
    assert_matches_sql(
        model.stream_predict_requests(spark, odd_dir).drop("probability"),
        open_tables(odd_dir),
        expected_sql,
    )


def test_dedup_state_recovers_on_batch_replay_and_evicts_expired_events(
    spark, tmp_path, every_batch_repeated
):
    source = AppendTable(spark, str(tmp_path / "inbox"), SCHEMAS["shop_events"])
    sink = AppendTable(
        spark, str(tmp_path / "distinct"), sessions.DISTINCT_EVENT_SCHEMA
    )
    job = sessions.drop_repeats(source.stream(), sink)
    runs = []
    for batch_times in (
        ["09:00:00", "09:00:00"],
        ["09:00:00", "09:10:00"],
        ["09:09:01"],
        ["09:00:00", "09:10:00"],
    ):
        source.append(
            make_df(
                spark,
                "shop_events",
                (event(1, event_time=f"2025-01-20 {time}") for time in batch_times),
            )
        )
        runs.append(job.drain(str(tmp_path / "checkpoint")))
    stored_times = [
        event_time[-8:]
        for (event_time,) in collect_sorted_rows(sink.read().select("event_time"))
    ]
    assert stored_times == ["09:00:00", "09:09:01", "09:10:00"]
    assert (
        sum(
            sessions.report_late_rows(progress)
            for run in runs
            for progress in run.recentProgress
        )
        == 1
    )
    assert runs[-1].lastProgress.stateOperators[0].numRowsTotal == 2


def test_dedup_keeps_on_time_events_before_unix_epoch(spark, tmp_path):
    events = [
        event(seq, event_time=f"{1968 + seq // 10}-01-01 00:00:00") for seq in range(30)
    ]
    assert (
        features.stream_late_dedup(
            spark, write_tables(tmp_path, shop_events=events)
        ).count()
        == 3
    )


def test_online_write_error_fails_batch_and_retry_succeeds(
    spark, tmp_path, monkeypatch
):
    source = AppendTable(spark, str(tmp_path / "inbox"), MESSAGE_SCHEMA)
    history = FeatureHistory(spark, str(tmp_path / "history"))
    online = OnlineStore(spark, str(tmp_path / "online"))
    source.append(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            [make_message(1, body(extra={"valid": "VALID"})), make_message(2, None)],
        )
    )
    job = store_features(source.stream(), history, online)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(online, "upsert", lambda *_, **__: 1 / 0)
        job.drain(str(tmp_path / "checkpoint"))
    job.drain(str(tmp_path / "checkpoint"))
    history_df = history.read().drop("event_date")
    assert history_df.count() == 1 and collect_sorted_rows(
        online.read().select(history_df.columns)
    ) == collect_sorted_rows(history_df)


def test_late_request_gets_point_in_time_features(spark, tmp_path):
    feature_source = AppendTable(
        spark, str(tmp_path / "rows"), SCHEMAS["feature_history"]
    )
    requests = AppendTable(
        spark, str(tmp_path / "requests"), SCHEMAS["prediction_requests"]
    )
    responses = AppendTable(spark, str(tmp_path / "answers"), LOOKUP_RESPONSE_SCHEMA)
    history = FeatureHistory(spark, str(tmp_path / "history"))
    online = OnlineStore(spark, str(tmp_path / "online"))
    job = serve_feature_lookups(
        feature_source.stream(), requests.stream(), history, online, responses.append
    )
    feature_source.append(
        make_df(
            spark, "feature_history", [feature(1, at(hours=1)), feature(2, at(hours=3))]
        )
    )
    job.drain(str(tmp_path / "checkpoint"))
    requests.append(
        make_df(
            spark,
            "prediction_requests",
            (make_request(hour, at(hours=hour)) for hour in range(4)),
        )
    )
    job.drain(str(tmp_path / "checkpoint"))
    assert collect_sorted_rows(
        responses.read().select("request_id", "feature_seq")
    ) == [(0, None), (1, 1), (2, 1), (3, 2)]


def test_running_stream_processes_new_rows_and_new_checkpoint_reprocesses_all(
    spark, tmp_path
):
    source, sink = (
        AppendTable(spark, str(tmp_path / name), MESSAGE_SCHEMA)
        for name in ("inbox", "copies")
    )
    job = StreamJob(source.stream(), sink.append)
    query = job.start(str(tmp_path / "first"), interval="100 milliseconds")
    try:
        for seq in (1, 2):
            source.append(make_df(spark, MESSAGE_SCHEMA, [make_message(seq, "x")]))
            while sink.read().count() < seq:
                query.processAllAvailable()
    finally:
        query.stop()
    job.drain(str(tmp_path / "second"))
    assert collect_sorted_rows(sink.read().select("message_id")) == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]
