"""Training jobs that tune, fit and publish models, and record each run."""

import logging
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from clickmill.functions import times
from clickmill.ml import tuning
from clickmill.ml.classifier import (
    BoostingParams,
    PurchaseModel,
    TrainingSet,
    InsufficientClassesError,
)
from clickmill.ml.metrics import TRAINING_METRICS_SCHEMA
from clickmill.ml.registry import ModelRegistry
from clickmill.runtime import scratch_scope
from clickmill.schemas import INT, STRING, TIMESTAMP, record
from clickmill.sources.tables import AppendTable

log = logging.getLogger(__name__)

# Hyperparameters used when fitting a model without tuning.
DEFAULT_BOOSTING_PARAMS = BoostingParams(rounds=5, max_depth=4, min_child_weight=10)

SUCCESS = "success"
FAILED = "failed"

TRAINING_RUN_SCHEMA = record(
    record(run_id=STRING, finished_at=TIMESTAMP, status=STRING, error=STRING),
    record(model_version=INT, model_path=STRING, trained_through=TIMESTAMP),
    tuning.TUNED_PARAMS_SCHEMA,
    TRAINING_METRICS_SCHEMA,
)


def fit_and_publish(
    history: DataFrame,
    registry: ModelRegistry,
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> int | None:
    """Fit and publish a model with the given hyperparameters. Return its version, or None if a class is missing."""
    with scratch_scope(history.sparkSession):
        try:
            training_set = TrainingSet.of(history)
        except InsufficientClassesError as error:
            log.warning("No model was fitted: %s", error)
            return None
        return registry.publish(PurchaseModel.fit(training_set, params))


class Training:
    """Weekly training job that maintains the model registry and the run and trial tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.registry = ModelRegistry(spark, root)
        self.runs = AppendTable(spark, f"{root}/runs", TRAINING_RUN_SCHEMA)
        self.trials = AppendTable(
            spark, f"{root}/trials", record(record(run_id=STRING), tuning.TRIAL_SCHEMA)
        )

    def run(
        self,
        training_df: DataFrame,
        trials: int = 4,
        rounds: int = 1,
        seed: int = 0,
        id_column: str = "feature_seq",
        now: datetime | None = None,
    ) -> DataFrame:
        """Tune hyperparameters, publish the best model and return the run record.

        Each trial is fitted on all rows, so the best model is published without a refit. On failure,
        the run is recorded as failed, the error is re-raised and the previous model stays active.
        When replaying, pass the simulated run time as ``now``.
        """
        trained_through = now or datetime.now(UTC)
        run_id = uuid4().hex
        with scratch_scope(self.spark):
            try:
                search_result = tuning.search(
                    TrainingSet.of(training_df, id_column), trials, rounds, seed
                )
                self.trials.append(
                    search_result.trials.withColumn("run_id", lit(run_id)), run_id
                )
                version = self.registry.publish(search_result.best_model)
            except Exception as error:
                self._record(
                    self.spark.range(1), run_id, status=FAILED, error=str(error)
                )
                raise
            self._record(
                search_result.trials.filter("is_best"),
                run_id,
                status=SUCCESS,
                model_version=version,
                model_path=self.registry.path(version),
                trained_through=trained_through,
            )
        return self.runs.read([run_id])

    def is_due(self, now: datetime | None = None) -> bool:
        """Return True if no run has succeeded in the current week. Client-supplied timestamps are not used."""
        week_start = times.week_start(lit(now or datetime.now(UTC)))
        return self.runs.read().filter(col("trained_through") >= week_start).isEmpty()

    def _record(self, run_df: DataFrame, run_id: str, **values: object) -> None:
        values = {"run_id": run_id, "finished_at": current_timestamp(), **values}
        missing_cols = {
            name: lit(values.get(name))
            for name in TRAINING_RUN_SCHEMA.names
            if name not in run_df.columns
        }
        self.runs.append(run_df.withColumns(missing_cols).coalesce(1), run_id)
