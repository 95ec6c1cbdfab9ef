"""Streaming jobs for trace spans, container logs and host metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions import times
from clickmill.operators import host_metrics, logs, spans
from clickmill.runtime import materialize
from clickmill.schemas import DATE, DOUBLE, STRING, TIMESTAMP, record
from clickmill.sources.tables import AppendTable, MergeTable
from clickmill.streaming.job import StreamJob

METRIC_ALERT_SCHEMA = record(
    host_name=STRING,
    sampled_at=TIMESTAMP,
    alert_name=STRING,
    severity=STRING,
    gauge_value=DOUBLE,
    sample_date=DATE,
)


def get_span_metrics_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the metrics table maintained by ``measure_spans``, partitioned by day."""
    day = times.days_since_epoch("minute_start")
    return MergeTable(
        spark,
        path,
        spans.MINUTE_TOTALS_SCHEMA,
        ["minute_start"],
        spans.merge_minute_totals,
        partition=day,
    )


def measure_spans(trace_spans: DataFrame, metrics_table: MergeTable) -> StreamJob:
    """Maintain per-minute call counts and latency histograms. Late spans count toward their event-time minute."""
    return StreamJob(
        trace_spans.drop("trace_id", "span_id", "parent_span_id"),
        lambda batch_df, batch_id: metrics_table.upsert(
            spans.minute_totals(batch_df), batch_id
        ),
    )


def ingest_logs(
    lines: DataFrame,
    log_table: AppendTable,
    ignored_containers: Sequence[str] = logs.MONITORING_CONTAINERS,
) -> StreamJob:
    """Append the parsed syslog lines to a log table."""
    return StreamJob(logs.parse_syslog(lines, ignored_containers), log_table.append)


def get_metric_alerts_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the alerts table written by ``alert_on_metrics``."""
    return AppendTable(spark, path, METRIC_ALERT_SCHEMA, partition_by=["sample_date"])


def alert_on_metrics(
    samples: DataFrame,
    alerts_table: AppendTable,
    rules: Sequence[host_metrics.ThresholdRule] = (host_metrics.HIGH_CPU_LOAD,),
) -> StreamJob:
    """Append one alert per sample and violated rule, even for late or duplicate samples.

    Alerts are deduplicated against those already stored for the same dates, so the job is stateless.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        alerts = host_metrics.threshold_alerts(batch_df, rules)
        alerts = materialize(
            alerts.withColumn("sample_date", times.utc_date("sampled_at"))
        )
        alerts_table.append(
            alerts_table.absent(
                alerts, ["host_name", "sampled_at", "alert_name"], within=alerts
            ),
            batch_id,
        )

    return StreamJob(
        samples.select(*host_metrics.SAMPLE_KEYS, "gauge_value"), process_batch
    )
