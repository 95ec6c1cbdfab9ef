"""Call counts and latencies from trace spans. Spans are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    zip_with,
)
from pyspark.sql.types import ArrayType, DecimalType

from clickmill.functions import times
from clickmill.functions.histograms import bucket, bucket_quantile
from clickmill.schemas import LONG, STRING, TIMESTAMP, record

# Upper bounds of the latency histogram, in milliseconds. A final +Inf bucket counts all calls.
LATENCY_BOUNDS_MS = (
    0.1,
    1,
    2,
    6,
    10,
    50,
    100,
    250,
    500,
    1000,
    1400,
    2000,
    5000,
    10000,
    20000,
    40000,
    60000,
)
PERCENTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

OPERATION_KEYS = ("service_name", "span_name")
# Resource attributes that identify a deployment, mapped to their default values.
DEPLOYMENT_DEFAULTS = {
    "service_namespace": "default",
    "deployment_environment": "default",
    "service_version": None,
    "host_name": None,
}
_LABELS = (*OPERATION_KEYS, "span_kind", "status_code", *DEPLOYMENT_DEFAULTS)
_NANOS_PER_MS = 1_000_000

MINUTE_TOTALS_SCHEMA = record(
    minute_start=TIMESTAMP,
    **dict.fromkeys(_LABELS, STRING),
    calls=LONG,
    total_ns=DecimalType(38, 0),
    bucket_counts=ArrayType(LONG),
)


def _duration_ns() -> Column:
    """Return the span duration, treating null and negative values as 0."""
    return greatest("duration_ns", lit(0))


def _cumulative_counts() -> Column:
    counts = (
        count_if(_duration_ns() <= round(bound * _NANOS_PER_MS))
        for bound in LATENCY_BOUNDS_MS
    )
    return array(*counts, count("*")).alias("bucket_counts")


def minute_totals(spans: DataFrame) -> DataFrame:
    """Aggregate call count, exact total duration and a cumulative histogram per minute, operation and deployment."""
    deployment = {
        name: coalesce(f"resource_attrs.{name}", lit(default))
        for name, default in DEPLOYMENT_DEFAULTS.items()
    }
    return (
        spans.withColumns(deployment)
        .groupBy(
            times.floor_timestamp("started_at", times.MINUTE).alias("minute_start"),
            *_LABELS,
        )
        .agg(
            count("*").alias("calls"),
            F.sum(_duration_ns().cast("decimal(19,0)")).alias("total_ns"),
            _cumulative_counts(),
        )
    )


def merge_minute_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``minute_totals``."""
    counts = (
        F.sum(col("bucket_counts")[index])
        for index in range(len(LATENCY_BOUNDS_MS) + 1)
    )
    return totals.groupBy("minute_start", *_LABELS).agg(
        F.sum("calls").alias("calls"),
        F.sum("total_ns").alias("total_ns"),
        array(*counts).alias("bucket_counts"),
    )


def convert_totals_to_ms(totals: DataFrame) -> DataFrame:
    """Convert ``total_ns`` to milliseconds and rename it to ``total_ms``."""
    scaled = totals.withColumn(
        "total_ns", col("total_ns").cast("double") / _NANOS_PER_MS
    )
    return scaled.withColumnRenamed("total_ns", "total_ms")


def hourly_latency(spans: DataFrame) -> DataFrame:
    """Compute call count, error rate and fixed-bucket histogram percentiles per hour and operation."""
    bounds = lit([float(bound) for bound in (*LATENCY_BOUNDS_MS, "inf")])
    stats = spans.groupBy(
        times.floor_timestamp("started_at", times.HOUR).alias("hour_start"),
        *OPERATION_KEYS,
    ).agg(
        count("*").alias("calls"),
        (count_if(col("status_code") == "ERROR") / count("*")).alias("error_rate"),
        _cumulative_counts(),
    )
    return (
        stats.withColumn("buckets", zip_with(bounds, "bucket_counts", bucket))
        .withColumns(
            {
                name: bucket_quantile(col("buckets"), q)
                for name, q in PERCENTILES.items()
            }
        )
        .drop("bucket_counts", "buckets")
    )


def approximate_latency(spans: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute call count and latency percentiles per operation, using a mergeable sketch with bounded rank error."""
    percentiles_ns = percentile_approx(
        _duration_ns(), list(PERCENTILES.values()), round(1 / rank_error)
    )
    stats = spans.groupBy(*OPERATION_KEYS).agg(
        count("*").alias("calls"), percentiles_ns.alias("nanos")
    )
    estimates = {
        name: col("nanos")[index] / _NANOS_PER_MS
        for index, name in enumerate(PERCENTILES)
    }
    return stats.withColumns(estimates).drop("nanos")
