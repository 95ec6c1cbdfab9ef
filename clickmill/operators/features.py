"""Feature engineering and label generation for the purchase model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from clickmill.functions import events as rules
from clickmill.functions import times
from clickmill.operators import refine
from clickmill.operators.envelopes import decode_messages
from clickmill.operators.keyed import lookup_join
from clickmill.operators.validation import VALID
from clickmill.runtime import materialize
from clickmill.schemas import EVENT_FIELDS, FEATURE_ROW_SCHEMA

# Micro-batch interval of the feature stream.
BATCH_SECONDS = 4


def valid_events(messages: DataFrame) -> DataFrame:
    """Decode messages and return ``message_id``, ``received_at`` and the event fields of those marked valid."""
    return (
        decode_messages(messages)
        .filter(col("valid") == VALID)
        .select("message_id", "received_at", *EVENT_FIELDS)
    )


def with_event_features(events: DataFrame) -> DataFrame:
    """Add row-level features and the label to timestamped events. Missing prices default to 0."""
    return events.withColumns(
        {
            "price": coalesce(rules.nan_to_null("price"), lit(0.0)),
            **rules.split_category_features("category_code"),
            "event_weekday": times.utc_weekday("event_timestamp"),
            "is_purchased": rules.purchase_label(col("event_type")),
        }
    )


def is_complete() -> Column:
    """Return a predicate for rows whose event features are valid for training and serving."""
    return (
        (col("user_id") > 0)
        & (col("product_id") > 0)
        & (col("price") >= 0)
        & rules.is_not_blank("user_session")
        & rules.is_not_blank("brand")
        & rules.is_not_blank("category_code_level1")
        & rules.is_not_blank("category_code_level2")
    )


def activity_counts(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count the events in each session, including incomplete events."""
    session_events = events.filter(rules.is_not_blank("user_session"))
    return session_events.groupBy("user_session", *per).agg(
        count("*").alias("activity_count")
    )


def derive_features(
    events: DataFrame, id_column: str, spread_by: str | None = None
) -> DataFrame:
    """Return ``id_column`` and the feature columns for each complete event.

    ``activity_count`` covers only the input events: one micro-batch when streaming, or whole
    sessions in a backfill. If IDs can repeat, set ``spread_by`` to a unique column to salt the join on.
    """
    timestamped = refine.filter_valid_timestamps(events)
    features = with_event_features(timestamped).filter(is_complete())
    counts = activity_counts(timestamped)
    joined = lookup_join(
        features,
        counts,
        ["user_session"],
        spread_by or id_column,
        row_count="activity_count",
    )
    return joined.select(id_column, *FEATURE_ROW_SCHEMA.names)


def derive_features_by_batch(
    events: DataFrame, id_column: str, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Derive features from stored events, batched by arrival time. ``batch_end`` is each row's creation time."""
    batch_end = times.add_seconds(
        times.floor_timestamp("received_at", batch_seconds), batch_seconds
    )
    timestamped = refine.filter_valid_timestamps(
        events.withColumn("batch_end", batch_end)
    )
    features = with_event_features(timestamped).filter(is_complete())
    counts = activity_counts(timestamped, ["batch_end"])
    joined = lookup_join(
        features,
        counts,
        ["user_session", "batch_end"],
        id_column,
        row_count="activity_count",
    )
    return joined.select(id_column, *FEATURE_ROW_SCHEMA.names, "batch_end")


def replay_features(events: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Return feature rows with the stream's per-micro-batch counts, plus the total ``session_count``.

    Training on the same kind of count that is served avoids training-serving skew.
    """
    events = events.withColumn(
        "slot", times.floor_timestamp("received_at", batch_seconds)
    )
    timestamped = refine.filter_valid_timestamps(events)
    # Materialize so the events are scanned only twice, regardless of hot key detection in the joins.
    batch_counts = materialize(activity_counts(timestamped, per=["slot"]))
    session_aggs = (
        F.sum("activity_count").alias("session_count"),
        count("*").alias("slots"),
    )
    session_counts = batch_counts.groupBy("user_session").agg(*session_aggs)
    counts = lookup_join(
        batch_counts, session_counts, ["user_session"], "slot", row_count="slots"
    )
    features = with_event_features(timestamped).filter(is_complete())
    joined = lookup_join(
        features,
        materialize(counts),
        ["user_session", "slot"],
        "ingest_seq",
        row_count="activity_count",
    )
    return joined.select("ingest_seq", *FEATURE_ROW_SCHEMA.names, "session_count")


def warehouse_features(wide_facts: DataFrame) -> DataFrame:
    """Build feature rows from ``star_join`` output, which is deduplicated and uses dimension attributes."""
    events = wide_facts.withColumns(
        {
            "price": col("price").cast("double"),
            "activity_count": col("events_in_session"),
        }
    )
    return (
        with_event_features(events)
        .filter(is_complete())
        .select("ingest_seq", *FEATURE_ROW_SCHEMA.names)
    )
