"""Approximate distinct user and session counts using HyperLogLog sketches, which merge losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

from clickmill.functions import times
from clickmill.schemas import BINARY, DATE, LONG, record

# 2**14 registers give a standard error of 0.8% using at most 16 KB per sketch.
SKETCH_BITS = 14

DAILY_SKETCHES_SCHEMA = record(
    load_date=DATE, row_count=LONG, users=BINARY, sessions=BINARY
)


def sketches(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate each group into ``row_count`` and HLL sketches of ``users`` and non-null ``sessions``."""
    # HLL sketches ignore empty strings, so hash the session ID to make sure an empty ID is still counted.
    session_hash = when(isnotnull("user_session"), xxhash64("user_session"))
    return events.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        hll_sketch_agg(session_hash, SKETCH_BITS).alias("sessions"),
    )


def approx_distinct_counts(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the exact row count and approximate distinct user and session counts for each group."""
    return sketches(events, group_cols).select(
        *group_cols,
        "row_count",
        hll_sketch_estimate("users").alias("approx_users"),
        hll_sketch_estimate("sessions").alias("approx_sessions"),
    )


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build sketches for each UTC arrival date."""
    return sketches(
        events.withColumn("load_date", times.utc_date("received_at")), ["load_date"]
    )


def merge_daily_sketches(days: DataFrame) -> DataFrame:
    """Merge sketches from multiple loads into one row per date."""
    return days.groupBy("load_date").agg(
        F.sum("row_count").alias("row_count"),
        hll_union_agg("users").alias("users"),
        hll_union_agg("sessions").alias("sessions"),
    )


def cumulative_distinct_counts(days: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct users and sessions using only the daily sketches."""
    # An unpartitioned window is safe here: there is one row per day regardless of event volume.
    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return days.select(
        "load_date",
        "row_count",
        hll_sketch_estimate("users").alias("day_users"),
        hll_sketch_estimate("sessions").alias("day_sessions"),
        hll_sketch_estimate(hll_union_agg("users").over(cumulative_window)).alias(
            "users_to_date"
        ),
        hll_sketch_estimate(hll_union_agg("sessions").over(cumulative_window)).alias(
            "sessions_to_date"
        ),
    )
