"""Audits of the events lost to deduplication and late-arrival rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    unix_seconds,
    when,
)

from clickmill.functions import events as rules
from clickmill.functions import times
from clickmill.operators import refine
from clickmill.operators.running import running_max
from clickmill.schemas import EVENT_DEDUP_KEYS


def audit_duplicate_events(events: DataFrame) -> DataFrame:
    """Report the retained record and the number of dropped duplicates for each duplicated event.

    The deduplication key excludes the event type, so a purchase can be dropped in favour of a view in the same second.
    """
    accepted_events = refine.with_load_hour(refine.filter_accepted_events(events))
    # Pre-aggregate by event type and by load hour to keep the shuffle small even for heavily duplicated keys.
    grouping_sets = [
        [*EVENT_DEDUP_KEYS, "event_type"],
        [*EVENT_DEDUP_KEYS, "load_hour"],
    ]
    partial_stats = accepted_events.groupingSets(
        grouping_sets, *EVENT_DEDUP_KEYS, "event_type", "load_hour"
    ).agg(count("*").alias("copies"), F.min("ingest_seq").alias("first_seq"))
    is_type_group = isnotnull("event_type")
    type_first_seq = when(is_type_group, col("first_seq"))
    key_stats = partial_stats.groupBy(*EVENT_DEDUP_KEYS).agg(
        F.min("first_seq").alias("kept_seq"),
        min_by("event_type", type_first_seq).alias("kept_type"),
        min_by("copies", type_first_seq).alias("kept_type_copies"),
        F.sum(when(is_type_group, col("copies"))).alias("all_copies"),
        bool_or(col("event_type") == "purchase").alias("has_purchase"),
        count("load_hour").alias("loads"),
    )
    return key_stats.filter(col("all_copies") > 1).select(
        rules.record_hash().alias("record_hash"),
        "kept_seq",
        "kept_type",
        (col("all_copies") - 1).alias("dropped"),
        (col("all_copies") - col("kept_type_copies")).alias("dropped_other_type"),
        (col("has_purchase") & (col("kept_type") != "purchase")).alias("purchase_lost"),
        "loads",
    )


def audit_late_arrivals(
    events: DataFrame, threshold_seconds: int = times.MINUTE
) -> DataFrame:
    """Count events per load hour that lag the running maximum event time by at least ``threshold_seconds``."""
    arrivals = refine.with_load_hour(refine.filter_valid_timestamps(events)).select(
        "ingest_seq",
        "load_hour",
        unix_seconds("event_timestamp").alias("second"),
        (col("event_type") == "purchase").alias("is_purchase"),
    )
    lag_seconds = col("newest") - col("second")
    return (
        running_max(arrivals, "newest", col("second"), order=["ingest_seq"])
        .groupBy("load_hour")
        .agg(
            count("*").alias("event_count"),
            count_if(lag_seconds >= threshold_seconds).alias("late_events"),
            count_if((lag_seconds >= threshold_seconds) & col("is_purchase")).alias(
                "late_purchases"
            ),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
    )
