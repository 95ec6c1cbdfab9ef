"""Transformations from raw to silver events: validation, lineage, deduplication and derived columns.

``ingest_seq`` is the arrival order and determines which duplicate is kept. ``per`` lists extra
grouping columns, such as ``load_hour``, whose groups are processed as independent loads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    isnotnull,
    lit,
    when,
)

from clickmill.functions import events as rules
from clickmill.functions import times
from clickmill.operators.keyed import first_per_key, lookup_join, with_expensive_column
from clickmill.schemas import EVENT_DEDUP_KEYS

UNREADABLE_TIME = "Unreadable event_time"

# The lineage labels of bronze rows, which downstream readers filter on.
PIPELINE_LABEL = "minio_etl"
VALID_LABEL = "TRUE"


def with_load_hour(events: DataFrame) -> DataFrame:
    """Add ``load_hour``, which assigns each row to an hourly load by arrival time."""
    return events.withColumn(
        "load_hour", times.floor_timestamp("received_at", times.HOUR)
    )


def with_lineage(events: DataFrame, now: Column | None = None) -> DataFrame:
    """Add the record hash, processing timestamp, pipeline label and validity flag."""
    return events.withColumns(
        {
            "record_hash": rules.record_hash(),
            "processed_date": current_timestamp() if now is None else now,
            "processing_pipeline": lit(PIPELINE_LABEL),
            "valid": lit(VALID_LABEL),
        }
    )


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Parse the event time into ``event_timestamp`` and drop rows where parsing fails."""
    timestamped = with_expensive_column(
        events, "event_timestamp", times.event_timestamp()
    )
    return timestamped.filter(isnotnull("event_timestamp"))


def filter_accepted_events(events: DataFrame) -> DataFrame:
    """Return the events the warehouse accepts: those with all required fields and a parseable timestamp."""
    return filter_valid_timestamps(events.filter(rules.has_required_fields()))


def rejected(events: DataFrame, check_time: bool = True) -> DataFrame:
    """Return the events that fail validation, with the first failing rule as ``reject_reason``.

    The bronze layer does not parse timestamps, so it disables ``check_time``.
    """
    reason = concat(lit("Missing "), rules.first_missing_field())
    if check_time:
        reason = coalesce(
            reason, when(times.event_timestamp().isNull(), UNREADABLE_TIME)
        )
    return events.withColumn("reject_reason", reason).filter(isnotnull("reject_reason"))


def deduplicate_events(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the accepted events, keeping the first to arrive."""
    return first_per_key(
        filter_accepted_events(events), [*EVENT_DEDUP_KEYS, *per], "ingest_seq"
    )


def with_attributes(events: DataFrame) -> DataFrame:
    """Add date, hour, day name, price tier and category levels to timestamped events."""
    date = times.utc_date("event_timestamp")
    return events.withColumns(
        {
            "event_date": date,
            "event_hour": times.utc_hour("event_timestamp"),
            "day_of_week": times.day_name(date),
            "price_tier": rules.price_tier(col("price")),
            **rules.split_category_levels("category_code"),
        }
    )


def session_metrics(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate event count, time range and price statistics per session, across users. Missing prices are ignored."""
    price = rules.nan_to_null("price")
    return (
        events.filter(isnotnull("user_session"))
        .groupBy("user_session", *per)
        .agg(
            count("*").alias("events_in_session"),
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            avg(price).alias("avg_price"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
        )
    )


def build_silver_events(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Enrich deduplicated events with derived attributes and session metrics. Scans ``events`` multiple times."""
    joined = lookup_join(
        events,
        session_metrics(events, per),
        ["user_session", *per],
        spread_by="ingest_seq",
    )
    return with_attributes(joined)
