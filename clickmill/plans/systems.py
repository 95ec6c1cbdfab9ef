"""End-to-end pipelines, each of which stores its tables and checkpoints under one root directory.

``catch_up`` runs every stage on all available input. Each stage has its own checkpoint, so after
an interruption at any point the next call resumes without data loss or duplicates.
"""

import logging
from collections.abc import Callable
from concurrent.futures import Future
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickmill.ml.classifier import InsufficientClassesError
from clickmill.plans.lake_load import LakeLoad
from clickmill.plans.serving import PREDICTION_SCHEMA
from clickmill.plans.training import Training
from clickmill.runtime import alongside, run_concurrently
from clickmill.schemas import LONG, STRING, record
from clickmill.sources.lake import Lake
from clickmill.sources.tables import AppendTable
from clickmill.sources.topics import INVALID_TOPIC, VALID_TOPIC, FolderTopics
from clickmill.stores.features import FeatureHistory, OnlineStore
from clickmill.streaming.archive import BUCKETS, archive_bodies
from clickmill.streaming.features import store_features
from clickmill.streaming.serving import serve_predictions
from clickmill.streaming.validation import route_messages

log = logging.getLogger(__name__)


class AnalyticsPipeline:
    """Validates a stream of raw messages, archives them to the lake and loads the warehouse."""

    def __init__(self, messages: DataFrame, root: str):
        self.spark = messages.sparkSession
        self.checkpoints = f"{root}/checkpoints"
        self.topics = FolderTopics(self.spark, f"{root}/topics")
        self.lakes = {
            topic: Lake(self.spark, f"{root}/lake/{bucket}")
            for topic, bucket in BUCKETS.items()
        }
        self.loader = LakeLoad(
            self.spark, self.lakes[VALID_TOPIC], f"{root}/warehouse", by_message_id=True
        )
        self.outcome_counts = AppendTable(
            self.spark, f"{root}/warehouse/outcomes", record(outcome=STRING, count=LONG)
        )
        self._route = route_messages(messages, self.topics)
        self._archives = {
            topic: archive_bodies(self.topics.stream(topic), lake)
            for topic, lake in self.lakes.items()
        }

    def catch_up(self) -> None:
        """Process all available messages through every stage."""
        self._route.drain(f"{self.checkpoints}/route")
        archive_tasks = (
            partial(job.drain, f"{self.checkpoints}/{topic}")
            for topic, job in self._archives.items()
        )
        run_concurrently(self.spark, *archive_tasks)
        self.loader.run()

    def message_outcomes(self) -> DataFrame:
        """Classify every processed message as ``invalid``, ``rejected``, ``duplicate`` or ``fact``."""
        return self.loader.message_outcomes(self.topics.read(INVALID_TOPIC))

    def record_outcomes(self) -> None:
        """Append the message count for each outcome to ``outcome_counts``."""
        self.outcome_counts.append(self.message_outcomes().groupBy("outcome").count())


class FeaturePipeline:
    """Validates a stream of raw messages and writes derived features to the feature history and online store."""

    def __init__(self, messages: DataFrame, root: str, replayed: bool = False):
        self.spark = messages.sparkSession
        self.checkpoints = f"{root}/checkpoints"
        self.topics = FolderTopics(self.spark, f"{root}/topics")
        self.history = FeatureHistory(self.spark, f"{root}/history")
        self.online = OnlineStore(self.spark, f"{root}/online")
        self._route = route_messages(messages, self.topics)
        self._derive = store_features(
            self.topics.stream(VALID_TOPIC), self.history, self.online, replayed
        )

    def add_history(self, features: DataFrame, batch_id: str) -> None:
        """Write precomputed feature rows to both stores. Idempotent per ``batch_id``."""
        run_concurrently(
            self.spark,
            lambda: self.history.append(features, batch_id),
            lambda: self.online.upsert(features, batch_id),
        )

    def catch_up(self) -> None:
        """Process all available messages through every stage."""
        self._route.drain(f"{self.checkpoints}/route")
        self._derive.drain(f"{self.checkpoints}/features")


class PredictionPipeline:
    """Combines the feature pipeline with weekly retraining and scoring of a request stream.

    Feature lookups are point-in-time: a request uses the features stored as of its request time, even if it arrives late.
    """

    def __init__(
        self,
        messages: DataFrame,
        requests: DataFrame,
        root: str,
        trials: int = 1,
        rounds: int = 1,
        replayed: bool = False,
    ):
        spark = messages.sparkSession
        self.trials = trials
        self.rounds = rounds
        self.features = FeaturePipeline(messages, root, replayed)
        self.training = Training(spark, f"{root}/models")
        self.predictions = AppendTable(spark, f"{root}/predictions", PREDICTION_SCHEMA)
        self._retraining: Future[None] | None = None
        self._answer = serve_predictions(
            requests, self._look_up, self.training.registry, self.predictions
        )

    def catch_up(self) -> None:
        """Store features for all available messages, then score pending requests with the current model."""
        self.features.catch_up()
        self._answer.drain(f"{self.features.checkpoints}/predictions")

    def retrain_if_due(
        self, now: datetime | None = None, meanwhile: Callable[[], None] = lambda: None
    ) -> None:
        """Retrain and replace the model once a week, using the feature rows stored before ``now``.

        Training is a long chain of stages with few tasks, so ``meanwhile`` runs concurrently on the idle cores.
        Rows written by ``meanwhile`` are excluded from training, and any requests it scores wait for the new model.
        """
        now = now or datetime.now(UTC)
        if not self.training.is_due(now):
            return meanwhile()
        training_df = self.features.history.read().filter(
            col("created_timestamp") < now
        )
        try:
            with alongside(
                self.training.spark, partial(self._retrain, training_df, now)
            ) as self._retraining:
                meanwhile()
        finally:
            self._retraining = None

    def _retrain(self, training_df: DataFrame, now: datetime) -> None:
        try:
            self.training.run(training_df, self.trials, self.rounds, now=now)
        except InsufficientClassesError as error:
            log.warning("The model was not replaced: %s", error)

    def _look_up(self, requests: DataFrame) -> DataFrame:
        """Join features to the requests, blocking until any in-progress retraining has finished."""
        enriched_df = self.features.online.look_up_as_served(
            requests, self.features.history
        )
        if retraining := self._retraining:
            retraining.result()
        return enriched_df
