"""Exact evaluation metrics for predicted purchase probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    ln,
    sqrt,
    try_divide,
)

from clickmill.ml.encoding import LABEL_COLUMN
from clickmill.operators.running import running_sum
from clickmill.runtime import materialize
from clickmill.schemas import DOUBLE, LONG, record

# Lower bound on probabilities in the log loss, to avoid log(0).
LOG_LOSS_EPSILON = 1e-15

METRICS_SCHEMA = record(
    row_count=LONG,
    logloss=DOUBLE,
    error_rate=DOUBLE,
    rmse=DOUBLE,
    mae=DOUBLE,
    auc=DOUBLE,
)

# Column names for metrics computed on the training set.
TRAINING_METRIC_NAMES = {
    "logloss": "train_logloss",
    "error_rate": "train_error",
    "rmse": "train_rmse",
    "mae": "train_mae",
    "auc": "train_auc",
}
TRAINING_METRICS_SCHEMA = record(
    **dict.fromkeys(TRAINING_METRIC_NAMES.values(), DOUBLE)
)


def count_by_score(scored_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count rows and purchases per distinct ``probability``. All metrics can be derived from these counts."""
    return scored_df.groupBy(*group_by, "probability").agg(
        count("*").alias("row_count"),
        count_if(col(LABEL_COLUMN) == 1).alias("purchases"),
    )


def compute_classification_metrics(
    scored_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute log loss, error rate at a 0.5 threshold, RMSE, MAE and ROC AUC for each group.

    AUC is exact: it is the fraction of (purchase, non-purchase) pairs in which the purchase scores
    higher, with ties counted as half. It is null unless both classes are present.
    """
    counts = materialize(
        count_by_score(scored_df.filter(isnotnull("probability")), group_by)
    )
    p = col("probability")
    positives = col("purchases").cast("double")
    negatives = (col("row_count") - col("purchases")).cast("double")

    def mean_loss(positive_loss: Column, negative_loss: Column) -> Column:
        return F.sum(positives * positive_loss + negatives * negative_loss) / F.sum(
            "row_count"
        )

    def log_loss(probability: Column) -> Column:
        return -ln(greatest(probability, lit(LOG_LOSS_EPSILON)))

    return (
        running_sum(
            counts, "no_so_far", negatives, order=["probability"], keys=group_by
        )
        .groupBy(*group_by)
        .agg(
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
            mean_loss(log_loss(p), log_loss(1 - p)).alias("logloss"),
            mean_loss((p <= 0.5).cast("int"), (p > 0.5).cast("int")).alias(
                "error_rate"
            ),
            sqrt(mean_loss((1 - p) * (1 - p), p * p)).alias("rmse"),
            mean_loss(F.abs(1 - p), F.abs(p)).alias("mae"),
            try_divide(
                F.sum(positives * (col("no_so_far") - negatives / 2)),
                F.sum(positives) * F.sum(negatives),
            ).alias("auc"),
        )
    )


def compute_training_metrics(
    scored_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Run ``compute_classification_metrics`` and rename the metrics to their ``train_*`` names."""
    return compute_classification_metrics(scored_df, group_by).withColumnsRenamed(
        TRAINING_METRIC_NAMES
    )


def compute_trial_rmse(predictions: DataFrame) -> DataFrame:
    """Compute ``train_rmse`` and ``row_count`` per ``trial_id``, avoiding the sort that AUC requires."""
    error = col("probability") - col(LABEL_COLUMN)
    return predictions.groupBy("trial_id").agg(
        sqrt(avg(error * error)).alias("train_rmse"), count("*").alias("row_count")
    )


def select_best_trial(trials: DataFrame) -> DataFrame:
    """Return the trial with the lowest ``train_rmse``, breaking ties by lowest ``trial_id``."""
    return trials.orderBy(asc_nulls_last("train_rmse"), "trial_id").limit(1)
