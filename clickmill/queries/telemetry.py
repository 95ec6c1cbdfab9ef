"""Metric, alert and log queries for the serving layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickmill.operators import host_metrics, logs, spans, traces
from clickmill.runtime import work_folder
from clickmill.sources.datasets import read_table, stream_table
from clickmill.sources.tables import AppendTable
from clickmill.streaming import telemetry as jobs


def span_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the span stream into per-minute call counts and latency histograms by operation and deployment."""
    work_dir = work_folder(spark, "span-metrics")
    metrics_table = jobs.get_span_metrics_table(spark, f"{work_dir}/metrics")
    jobs.measure_spans(
        stream_table(spark, data_dir, "trace_spans"), metrics_table
    ).drain(f"{work_dir}/checkpoint")
    return spans.convert_totals_to_ms(metrics_table.read())


def span_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly call counts, error rates and histogram-based latency percentiles per operation."""
    return spans.hourly_latency(read_table(spark, data_dir, "trace_spans"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per operation at a higher resolution than the fixed histogram buckets."""
    return spans.approximate_latency(read_table(spark, data_dir, "trace_spans"))


def trace_call_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's call depth and root span, flagging broken and cyclic parent chains."""
    return traces.call_depths(read_table(spark, data_dir, "trace_spans"))


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of each histogram sample after repairing its buckets."""
    estimates = host_metrics.histogram_quantiles(
        read_table(spark, data_dir, "metric_points")
    )
    percent_point = F.round(col("quantile") * 100).cast("int").alias("percent_point")
    return estimates.select(*host_metrics.SAMPLE_KEYS, percent_point, "quantile_value")


def cpu_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a warning for each streamed CPU load sample above the alert rule's threshold."""
    work_dir = work_folder(spark, "metric-alerts")
    alerts_table = jobs.get_metric_alerts_table(spark, f"{work_dir}/alerts")
    jobs.alert_on_metrics(
        stream_table(spark, data_dir, "metric_points"), alerts_table
    ).drain(f"{work_dir}/checkpoint")
    return alerts_table.read().drop("sample_date")


def cpu_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive high CPU load samples into alert episodes with fired and resolved timestamps."""
    return host_metrics.alert_episodes(read_table(spark, data_dir, "metric_points"))


def container_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the syslog stream into a log table, excluding the monitoring stack's own containers."""
    work_dir = work_folder(spark, "logs")
    log_table = AppendTable(spark, f"{work_dir}/entries", logs.LOG_ENTRY_SCHEMA)
    jobs.ingest_logs(stream_table(spark, data_dir, "container_lines"), log_table).drain(
        f"{work_dir}/checkpoint"
    )
    return log_table.read()
