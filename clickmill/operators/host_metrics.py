"""Alerts and quantiles from host metrics. Duplicate samples are counted once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from clickmill.functions.events import nan_to_null
from clickmill.functions.histograms import bucket_quantile, normalize_buckets
from clickmill.operators.keyed import with_expensive_column
from clickmill.operators.running import running_sum
from clickmill.runtime import materialize

SAMPLE_KEYS = ("host_name", "metric_name", "sampled_at")


@dataclass(frozen=True)
class ThresholdRule:
    """An alert rule that fires immediately on each sample of ``metric`` above ``threshold``."""

    name: str
    metric: str
    threshold: float
    severity: str

    def applies(self) -> Column:
        """Return a predicate for samples of this rule's metric whose value is neither null nor NaN."""
        return (col("metric_name") == self.metric) & nan_to_null(
            "gauge_value"
        ).isNotNull()

    def exceeded(self) -> Column:
        """Return a predicate for samples above the threshold, assuming the rule applies to them."""
        return col("gauge_value") > self.threshold


HIGH_CPU_LOAD = ThresholdRule(
    "HighCpuLoad", "system_cpu_load_average_1m", 0.1, "warning"
)


def threshold_alerts(
    points: DataFrame, rules: Sequence[ThresholdRule] = (HIGH_CPU_LOAD,)
) -> DataFrame:
    """Return one alert per sample and breached rule."""
    rule_checks = (
        struct(
            lit(rule.name).alias("alert_name"),
            lit(rule.severity).alias("severity"),
            (rule.applies() & rule.exceeded()).alias("fires"),
        )
        for rule in rules
    )
    monitored = points.filter(col("metric_name").isin([rule.metric for rule in rules]))
    evaluated = monitored.select(
        "host_name", "sampled_at", inline(array(*rule_checks)), "gauge_value"
    )
    return evaluated.filter("fires").drop("fires").distinct()


def alert_episodes(points: DataFrame, rule: ThresholdRule = HIGH_CPU_LOAD) -> DataFrame:
    """Group each host's consecutive threshold breaches into episodes, with their resolution time, if any."""
    samples = materialize(
        points.filter(rule.applies())
        .select("host_name", "sampled_at", "gauge_value")
        .distinct()
    )
    is_breach = rule.exceeded()
    normal_flag = (~is_breach).cast("long")
    # Gaps and islands: a run of breaches and its resolving sample share the same count of preceding normal samples.
    numbered = running_sum(
        samples, "calm_so_far", normal_flag, order=["sampled_at"], keys=["host_name"]
    )
    episodes = numbered.groupBy(
        "host_name", (col("calm_so_far") - normal_flag).alias("run")
    ).agg(
        F.min("sampled_at").alias("fired_at"),
        F.max(when(~is_breach, col("sampled_at"))).alias("resolved_at"),
        when(bool_and(is_breach), "firing").otherwise("resolved").alias("alert_status"),
        count_if(is_breach).alias("samples"),
        F.max("gauge_value").alias("peak_value"),
    )
    return episodes.filter(col("samples") > 0).drop("run")


def histogram_quantiles(
    points: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Return one row per histogram sample and ``quantile``, with the estimated ``quantile_value``."""
    histograms = points.filter(isnotnull("bucket_bounds")).select(
        *SAMPLE_KEYS, "bucket_bounds", "bucket_counts"
    )
    buckets = normalize_buckets(col("bucket_bounds"), col("bucket_counts"))
    estimates = (
        struct(
            lit(float(q)).alias("quantile"),
            bucket_quantile(col("buckets"), q).alias("quantile_value"),
        )
        for q in quantiles
    )
    normalized = with_expensive_column(
        histograms.dropDuplicates(list(SAMPLE_KEYS)), "buckets", buckets
    )
    return normalized.select(*SAMPLE_KEYS, inline(array(*estimates)))
