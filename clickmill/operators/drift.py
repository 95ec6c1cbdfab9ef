"""Weekly feature drift, measured against a baseline of all prior weeks."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from clickmill.functions import times
from clickmill.ml.encoding import CATEGORICAL_FEATURES, FEATURES
from clickmill.operators.keyed import lookup_join
from clickmill.operators.running import running_sum
from clickmill.runtime import materialize

_WEEK_GROUP_COLUMNS = ("week_start", "feature_name", "week_rows", "baseline_rows")


def compute_feature_drift(history: DataFrame) -> DataFrame:
    """Compute each feature's exact ``distance`` (0 to 1) from its baseline, for every week that has a baseline.

    Categorical features use total variation distance and also report ``unseen_rows``. Numeric features use
    Kolmogorov-Smirnov distance. All steps after the initial aggregation operate on distinct values.
    """
    features_df = history.select(
        times.week_start("created_timestamp").alias("week_start"), *FEATURES
    )
    # An unpartitioned window is safe here because there is only one row per week.
    week_window = Window.orderBy("week_start")
    weekly_totals = features_df.groupBy("week_start").agg(count("*").alias("week_rows"))
    weekly_totals = materialize(
        weekly_totals.withColumns(
            {
                "baseline_rows": F.sum("week_rows").over(week_window)
                - col("week_rows"),
                "week": row_number().over(week_window),
                "last_week": count("*").over(Window.partitionBy()).cast("int"),
            }
        )
    )
    categorical_df = features_df.select(
        "week_start", *(col(name).cast("string") for name in CATEGORICAL_FEATURES)
    )
    drift_dfs = [
        _total_variation_distance(
            categorical_df.unpivot(
                "week_start", list(CATEGORICAL_FEATURES), "feature_name", "value"
            ),
            weekly_totals,
        )
    ]
    for name in (name for name in FEATURES if name not in CATEGORICAL_FEATURES):
        values_df = features_df.select(
            "week_start", lit(name).alias("feature_name"), col(name).alias("value")
        )
        drift_dfs.append(_kolmogorov_smirnov_distance(values_df, weekly_totals))
    return reduce(DataFrame.unionByName, drift_dfs)


def _count_values_by_week(values_df: DataFrame, weekly_totals: DataFrame) -> DataFrame:
    """Compute the ``in_week`` and ``in_baseline`` row counts of each value, for every week in which it occurs."""
    counts = values_df.groupBy("feature_name", "value", "week_start").agg(
        count("*").alias("in_week")
    )
    value_window = Window.partitionBy("feature_name", "value").orderBy("week")
    joined_df = lookup_join(
        counts, weekly_totals, ["week_start"], "value", "inner", row_count="week_rows"
    )
    return joined_df.withColumns(
        {
            "in_baseline": F.sum("in_week").over(value_window) - col("in_week"),
            "next_week": lead("week").over(value_window),
        }
    )


def _with_proportion_difference(counts: DataFrame) -> DataFrame:
    """Add each value's weekly proportion minus its baseline proportion, as the integer ratio ``excess / scale``."""
    week_rows, baseline_rows = (
        col(name).cast("decimal(19, 0)") for name in ("week_rows", "baseline_rows")
    )
    scaled_diff = col("in_week") * baseline_rows - col("in_baseline") * week_rows
    return counts.filter("baseline_rows > 0").withColumns(
        {"excess": scaled_diff, "scale": week_rows * baseline_rows}
    )


def _total_variation_distance(
    values_df: DataFrame, weekly_totals: DataFrame
) -> DataFrame:
    """Compute total variation distance as the sum of positive proportion differences.

    This equals half the L1 distance and only needs the values present in the week, since no others can increase.
    """
    distance = F.sum(greatest("excess", lit(0))).cast("double") / F.max("scale").cast(
        "double"
    )
    unseen_count = when(
        isnotnull("value") & (col("in_baseline") == 0), col("in_week")
    ).otherwise(0)
    per_week = _with_proportion_difference(
        _count_values_by_week(values_df, weekly_totals)
    ).groupBy(*_WEEK_GROUP_COLUMNS)
    return per_week.agg(
        distance.alias("distance"), F.sum(unseen_count).alias("unseen_rows")
    )


def _kolmogorov_smirnov_distance(
    values_df: DataFrame, weekly_totals: DataFrame
) -> DataFrame:
    """Compute the maximum absolute difference between the weekly and baseline empirical CDFs.

    A value remains in the baseline for later weeks in which it is absent, so its cumulative count is forward-filled.
    """
    fill_end_week = coalesce(col("next_week") - 1, "last_week")
    fill_weeks = posexplode(sequence("week", fill_end_week)).alias("age", "week")
    filled_df = _count_values_by_week(values_df, weekly_totals).select(
        "feature_name", "value", "in_week", "in_baseline", fill_weeks
    )
    count_in_week = when(col("age") == 0, col("in_week")).otherwise(0)
    filled_df = filled_df.withColumns(
        {
            "in_week": count_in_week,
            "in_baseline": expr("in_baseline + in_week") - count_in_week,
        }
    )
    diffs_df = materialize(
        _with_proportion_difference(
            lookup_join(filled_df, weekly_totals, ["week"], "value", "inner")
        )
    )
    distance = F.max(F.abs("gap")).cast("double") / F.max("scale").cast("double")
    per_week = running_sum(
        diffs_df, "gap", col("excess"), order=["value"], keys=["week"]
    ).groupBy(*_WEEK_GROUP_COLUMNS)
    return per_week.agg(
        distance.alias("distance"), lit(None).cast("long").alias("unseen_rows")
    )
