"""Queries for feature engineering, offline and online feature store updates, and feature lookups."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clickmill.operators import drift, features, lookups
from clickmill.runtime import run_concurrently, work_folder
from clickmill.schemas import (
    EVENT_DEDUP_KEYS,
    FEATURE_ROW_SCHEMA,
    FEATURE_VALUES_SCHEMA,
    ENTITY_KEYS,
)
from clickmill.sources.datasets import read_table, stream_table
from clickmill.sources.tables import AppendTable
from clickmill.sources.topics import VALID_TOPIC
from clickmill.stores.features import (
    FeatureHistory,
    OnlineStore,
    get_materialization_range,
)
from clickmill.streaming import sessions
from clickmill.streaming.changes import REJECTED_ROW_SCHEMA, build_cdc_feature_job
from clickmill.streaming.features import store_features
from clickmill.streaming.outcomes import OutcomeStore, track_outcomes
from clickmill.streaming.replay import replay, split_into_aligned_chunks
from clickmill.streaming.serving import LOOKUP_RESPONSE_SCHEMA, replay_lookups

STORED_VALUE_COLUMNS = ("event_timestamp", "user_session", *FEATURE_VALUES_SCHEMA.names)


def _read_history_rows(history: FeatureHistory, id_column: str) -> DataFrame:
    return history.read().select(
        col("feature_seq").alias(id_column), *FEATURE_ROW_SCHEMA.names
    )


def _read_requests_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prediction_requests"), read_table(
        spark, data_dir, "feature_history"
    )


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill feature history with features and labels for the entire event table in one batch."""
    history = FeatureHistory(spark, work_folder(spark, "history"))
    history.backfill(read_table(spark, data_dir, "shop_events"))
    return _read_history_rows(history, "ingest_seq")


def feature_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute features with both the micro-batch activity counts used in serving and full-session counts."""
    return features.replay_features(read_table(spark, data_dir, "shop_events"))


def stream_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features from the stream of valid messages and append them to feature history."""
    work_dir = work_folder(spark, "history")
    history = FeatureHistory(spark, f"{work_dir}/history")
    messages = stream_table(spark, data_dir, "routed_messages").filter(
        col("topic") == VALID_TOPIC
    )
    store_features(messages, history).drain(f"{work_dir}/checkpoint")
    return _read_history_rows(history, "message_id")


def cdc_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap and validate CDC records, then write their features to feature history in one batch."""
    work_dir = work_folder(spark, "history")
    history = FeatureHistory(spark, f"{work_dir}/history")
    quarantine = AppendTable(spark, f"{work_dir}/refused", REJECTED_ROW_SCHEMA)
    cdc_records = stream_table(spark, data_dir, "change_records")
    build_cdc_feature_job(cdc_records, history, quarantine).drain(
        f"{work_dir}/checkpoint"
    )
    return _read_history_rows(history, "change_seq")


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the online store from history, keeping the latest feature row per user-product pair."""
    online_store = OnlineStore(spark, work_folder(spark, "online"))
    online_store.upsert(read_table(spark, data_dir, "feature_history"))
    return online_store.read().select(
        *ENTITY_KEYS, "feature_seq", *STORED_VALUE_COLUMNS
    )


def materialize_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize history into the online store in hourly increments, splitting pending runs across two calls."""
    online_store = OnlineStore(spark, work_folder(spark, "online"))
    history = read_table(spark, data_dir, "feature_history")
    if run_range := get_materialization_range(history):
        first_run, last_run = run_range
        online_store.materialize(history, until=first_run + (last_run - first_run) / 2)
        online_store.materialize(history, until=last_run)
    return online_store.read().select(
        *ENTITY_KEYS, "feature_seq", *STORED_VALUE_COLUMNS, "materialized_at"
    )


def stream_online_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the online store from history, then upsert features from the stream of valid messages."""
    work_dir = work_folder(spark, "online")
    online_store = OnlineStore(spark, f"{work_dir}/online")
    online_store.upsert(read_table(spark, data_dir, "feature_history"))
    messages = read_table(spark, data_dir, "routed_messages").filter(
        col("topic") == VALID_TOPIC
    )
    replay(
        messages,
        "message_id",
        work_dir,
        lambda stream: store_features(stream, online=online_store),
    )
    message_id = when(col("streamed"), col("feature_seq")).alias("message_id")
    return online_store.read().select(*ENTITY_KEYS, message_id, *STORED_VALUE_COLUMNS)


def online_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest feature values for each requested user-product pair."""
    request_features = lookups.newest_in_history(
        *_read_requests_and_history(spark, data_dir)
    )
    return request_features.select(
        "request_id", *ENTITY_KEYS, *FEATURE_VALUES_SCHEMA.names
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up features as of each request's timestamp, with a one-day TTL."""
    joined = lookups.point_in_time_lookup(*_read_requests_and_history(spark, data_dir))
    return joined.select(
        "request_id",
        *ENTITY_KEYS,
        "feature_seq",
        "event_timestamp",
        *FEATURE_VALUES_SCHEMA.names,
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day with fresh, expired or missing features in the online store."""
    return lookups.feature_coverage(*_read_requests_and_history(spark, data_dir))


def stream_live_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of lookup requests from the online store while a feature stream updates it."""
    work_dir = work_folder(spark, "lookups")
    requests, history = _read_requests_and_history(spark, data_dir)
    responses = AppendTable(spark, f"{work_dir}/answers", LOOKUP_RESPONSE_SCHEMA)
    replay_lookups(history, requests, work_dir, responses.append)
    return responses.read()


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the request and event streams to label whether the user bought the product within a day of each request."""
    work_dir = work_folder(spark, "outcomes")
    requests = read_table(spark, data_dir, "live_requests")
    messages = read_table(spark, data_dir, "raw_messages")
    request_source = AppendTable(spark, f"{work_dir}/requests", requests.schema)
    message_source = AppendTable(spark, f"{work_dir}/messages", messages.schema)
    store = OutcomeStore(spark, f"{work_dir}/store")
    job = track_outcomes(request_source.stream(), message_source.stream(), store)
    for request_chunk, message_chunk in split_into_aligned_chunks(
        (requests, "requested_at"), (messages, "received_at")
    ):
        run_concurrently(
            spark,
            partial(request_source.append, request_chunk),
            partial(message_source.append, message_chunk),
        )
        job.drain(f"{work_dir}/checkpoint")
    return store.outcomes.read().select(
        "request_id", "is_purchased", "message_id", "purchased_at"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift for each feature, using the history stored before that week as the baseline."""
    return drift.compute_feature_drift(read_table(spark, data_dir, "feature_history"))


def stream_late_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, bounding state with a one-minute watermark."""
    work_dir = work_folder(spark, "distinct-events")
    sink = AppendTable(spark, f"{work_dir}/events", sessions.DISTINCT_EVENT_SCHEMA)
    events = read_table(spark, data_dir, "shop_events").select(
        "ingest_seq", *EVENT_DEDUP_KEYS
    )
    for query in replay(
        events,
        "ingest_seq",
        work_dir,
        lambda stream: sessions.drop_repeats(stream, sink),
    ):
        for progress in query.recentProgress:
            sessions.report_late_rows(progress)
    return sink.read()


def stream_session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each session's events across micro-batches, in session windows with a 24-hour inactivity gap."""
    work_dir = work_folder(spark, "activity")
    activity_table = sessions.get_activity_table(spark, f"{work_dir}/stretches")
    events = read_table(spark, data_dir, "shop_events").select(
        "ingest_seq", "event_time", "user_session"
    )
    replay(
        events,
        "ingest_seq",
        work_dir,
        lambda stream: sessions.track_activity(stream, activity_table),
    )
    return activity_table.read()
