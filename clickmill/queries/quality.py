"""Data quality and volume reports for the event table and its hourly loads."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.events import split_category_levels
from clickmill.operators import audits, quality, refine, uniques
from clickmill.runtime import work_folder
from clickmill.schemas import CATEGORY_LEVELS_SCHEMA, EVENT_FIELDS
from clickmill.sources.datasets import read_table
from clickmill.sources.tables import MergeTable

_HOURLY_LOAD_KEYS = ["load_hour"]


def _read_hourly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine.with_load_hour(read_table(spark, data_dir, "shop_events"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event columns: row count, null count, and min/max for numeric columns."""
    return quality.profile_columns(
        read_table(spark, data_dir, "shop_events").select(*EVENT_FIELDS)
    )


def bronze_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid and invalid records per hourly load, with invalid records broken down by reason."""
    return quality.bronze_metrics(
        _read_hourly_loads(spark, data_dir), _HOURLY_LOAD_KEYS
    )


def silver_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, duplicate, user, session and price tier counts and average session size per hourly load."""
    return quality.silver_metrics(
        _read_hourly_loads(spark, data_dir), _HOURLY_LOAD_KEYS
    )


def row_count_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each hourly load's row counts against the raw and gold layer expectations."""
    return quality.check_row_counts(
        quality.load_counts(_read_hourly_loads(spark, data_dir), _HOURLY_LOAD_KEYS),
        _HOURLY_LOAD_KEYS,
    )


def load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for invalid rows, duplicates and abnormal volume in each hourly load."""
    return quality.load_alerts(
        quality.load_counts(_read_hourly_loads(spark, data_dir), _HOURLY_LOAD_KEYS),
        _HOURLY_LOAD_KEYS,
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events dropped by deduplication, including distinct events with the same user, product and time."""
    return audits.audit_duplicate_events(read_table(spark, data_dir, "shop_events"))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events per hour that a strict one-minute watermark would drop."""
    return audits.audit_late_arrivals(read_table(spark, data_dir, "shop_events"))


def approx_category_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and session counts per category in one pass, for dashboards."""
    events = refine.filter_accepted_events(read_table(spark, data_dir, "shop_events"))
    return uniques.approx_distinct_counts(
        events.withColumns(split_category_levels("category_code")),
        CATEGORY_LEVELS_SCHEMA.names,
    )


def approx_running_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct user and session counts from stored daily sketches."""
    work_dir = work_folder(spark, "sketches")
    sketch_table = MergeTable(
        spark,
        work_dir,
        uniques.DAILY_SKETCHES_SCHEMA,
        ["load_date"],
        uniques.merge_daily_sketches,
    )
    sketch_table.upsert(
        uniques.daily_sketches(
            refine.filter_accepted_events(read_table(spark, data_dir, "shop_events"))
        )
    )
    return uniques.cumulative_distinct_counts(sketch_table.read())
