"""Session windows: groups of a session's events with no inactivity gap longer than the timeout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit

from clickmill.functions import times
from clickmill.operators import refine
from clickmill.schemas import LONG, STRING, TIMESTAMP, record

SESSION_TIMEOUT_SECONDS = times.DAY

SESSION_WINDOW_SCHEMA = record(
    user_session=STRING, first_seen=TIMESTAMP, last_seen=TIMESTAMP, activity_count=LONG
)


def to_single_event_windows(events: DataFrame) -> DataFrame:
    """Convert each event with a session and a valid timestamp into its own session window for ``merge_stretches``."""
    return refine.filter_valid_timestamps(
        events.filter(isnotnull("user_session"))
    ).select(
        "user_session",
        col("event_timestamp").alias("first_seen"),
        col("event_timestamp").alias("last_seen"),
        lit(1).alias("activity_count"),
    )


def merge_stretches(
    stretches: DataFrame, timeout_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Merge windows of the same session that are no more than the timeout apart.

    Windows that start in the same timeout-sized time bucket always merge. Pre-aggregating them leaves
    the window function one row per session and bucket, regardless of the session's event count.
    """

    def merge_groups(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_session", "part").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("activity_count").alias("activity_count"),
        )

    buckets = merge_groups(
        stretches.withColumn(
            "part", times.floor_timestamp("first_seen", timeout_seconds)
        )
    )
    window_spec = Window.partitionBy("user_session").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "resumes", times.seconds_between(previous_end, "first_seen") > timeout_seconds
    )
    numbered = flagged.withColumn("part", count_if("resumes").over(window_spec))
    return merge_groups(numbered).drop("part")
