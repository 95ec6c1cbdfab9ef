"""Seeded random search over the classifier's hyperparameters."""

import math
import random
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct

from clickmill.ml import metrics
from clickmill.ml.classifier import BoostingParams, PurchaseModel, TrainingSet
from clickmill.ml.encoding import LABEL_COLUMN
from clickmill.runtime import run_concurrently, materialize
from clickmill.schemas import BOOLEAN, DOUBLE, INT, record

# Search space. The learning rate is sampled log-uniformly and all other parameters uniformly.
MAX_DEPTH_CHOICES = (3, 4)
LEARNING_RATE_RANGE = (1e-4, 1e-1)
MIN_CHILD_WEIGHT_CHOICES = (1, 2, 3, 4, 5)
SAMPLING_FRACTION_RANGE = (0.5, 1.0)
GAMMA_RANGE = (0.0, 1.0)

TUNED_PARAMS_SCHEMA = record(
    max_depth=INT,
    learning_rate=DOUBLE,
    min_child_weight=INT,
    subsample=DOUBLE,
    colsample=DOUBLE,
    gamma=DOUBLE,
)
TRIAL_SCHEMA = record(
    record(trial_id=INT),
    TUNED_PARAMS_SCHEMA,
    metrics.TRAINING_METRICS_SCHEMA,
    is_best=BOOLEAN,
)


@dataclass(frozen=True)
class TuningResult:
    """Search results: one row per trial, and the model with the lowest training RMSE."""

    trials: DataFrame
    best_model: PurchaseModel


def sample_hyperparameters(
    trials: int, rounds: int = 1, seed: int = 0
) -> list[BoostingParams]:
    """Sample one set of hyperparameters per trial. Deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        BoostingParams(
            rounds=rounds,
            max_depth=rng.choice(MAX_DEPTH_CHOICES),
            learning_rate=math.exp(rng.uniform(*map(math.log, LEARNING_RATE_RANGE))),
            min_child_weight=rng.choice(MIN_CHILD_WEIGHT_CHOICES),
            subsample=rng.uniform(*SAMPLING_FRACTION_RANGE),
            colsample=rng.uniform(*SAMPLING_FRACTION_RANGE),
            gamma=rng.uniform(*GAMMA_RANGE),
            seed=seed,
        )
        for _ in range(trials)
    ]


def _tuned_params_struct(boosting: BoostingParams) -> Column:
    return struct(
        *(
            lit(getattr(boosting, name)).alias(name)
            for name in TUNED_PARAMS_SCHEMA.names
        )
    )


def search(
    training_set: TrainingSet, trials: int = 4, rounds: int = 1, seed: int = 0
) -> TuningResult:
    """Fit all trials concurrently on the full training set, then evaluate them in a single pass."""
    if trials < 1:
        raise ValueError("A search needs at least one trial")
    candidates = sample_hyperparameters(trials, rounds, seed)
    fit_tasks = (
        partial(PurchaseModel.fit, training_set, boosting) for boosting in candidates
    )
    with training_set.examples():
        models = run_concurrently(training_set.rows.sparkSession, *fit_tasks)

    df = training_set.rows
    score_columns = [f"_trial{index}" for index in range(trials)]
    for model, name in zip(models, score_columns):
        df = model.score_encoded(df, name)
    predictions = df.select(
        LABEL_COLUMN, posexplode(array(*score_columns)).alias("index", "probability")
    )
    trial_params = array(*map(_tuned_params_struct, candidates))[col("index")]
    trial_metrics = materialize(
        metrics.compute_training_metrics(predictions, ["index"]).select(
            (col("index") + 1).alias("trial_id"),
            inline(array(trial_params)),
            *metrics.TRAINING_METRICS_SCHEMA.names,
        )
    )
    best_trial_id = metrics.select_best_trial(trial_metrics).first()["trial_id"]
    return TuningResult(
        trial_metrics.withColumn("is_best", col("trial_id") == best_trial_id),
        models[best_trial_id - 1],
    )
