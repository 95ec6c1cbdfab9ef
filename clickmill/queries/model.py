"""Queries for purchase classifier training, evaluation and inference."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from clickmill.functions import times
from clickmill.ml import encoding, metrics, tuning
from clickmill.ml.classifier import (
    BoostingParams,
    PurchaseModel,
    TrainingSet,
    InsufficientClassesError,
)
from clickmill.ml.encoding import FEATURES, LABEL_COLUMN
from clickmill.ml.registry import ModelRegistry
from clickmill.operators import lookups
from clickmill.plans import serving
from clickmill.plans.training import DEFAULT_BOOSTING_PARAMS, Training, fit_and_publish
from clickmill.queries.warehouse import warehouse_training_view
from clickmill.runtime import materialize, work_folder
from clickmill.schemas import DOUBLE, INT, LONG, ENTITY_KEYS, STRING, record
from clickmill.sources.datasets import read_table
from clickmill.sources.tables import AppendTable, empty
from clickmill.streaming.serving import replay_lookups

CURVE_ROUNDS = 20


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_history")


def _build_trained_registry(
    history: DataFrame, params: BoostingParams = DEFAULT_BOOSTING_PARAMS
) -> ModelRegistry:
    registry = ModelRegistry(
        history.sparkSession, work_folder(history.sparkSession, "models")
    )
    fit_and_publish(history, registry, params)
    return registry


def category_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save ordinal encodings of the four categorical features for training and serving."""
    mappings = AppendTable(
        spark, work_folder(spark, "mappings"), encoding.CATEGORY_MAPPING_SCHEMA
    )
    mappings.append(encoding.build_category_mappings(_read_history(spark, data_dir)))
    return mappings.read()


def encoded_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode feature history as a numeric training set for the classifier."""
    encoded = encoding.encode(
        _read_history(spark, data_dir),
        category_mappings(spark, data_dir),
        "feature_seq",
    )
    return encoded.select("feature_seq", *FEATURES, LABEL_COLUMN)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare each request's model input: look up features, impute missing values and apply the training encodings."""
    request_features = lookups.newest_in_history(
        read_table(spark, data_dir, "prediction_requests"),
        _read_history(spark, data_dir),
    )
    return encoding.encode(
        request_features, category_mappings(spark, data_dir), "request_id"
    ).select("request_id", *FEATURES)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feature history to a deterministic 70/30 train/test split, grouped by session."""
    return _read_history(spark, data_dir).select(
        "feature_seq", "user_session", encoding.assign_train_test_split().alias("side")
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the classifier with its base parameters; score the training rows with the saved model."""
    history = _read_history(spark, data_dir)
    scored = _build_trained_registry(history, BoostingParams()).score(
        history, "feature_seq"
    )
    return scored.select("feature_seq", LABEL_COLUMN, "probability")


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four sampled hyperparameter sets and flag the trial with the lowest training RMSE."""
    trials = AppendTable(spark, work_folder(spark, "trials"), tuning.TRIAL_SCHEMA)
    try:
        trials.append(
            tuning.search(TrainingSet.of(_read_history(spark, data_dir))).trials
        )
    except InsufficientClassesError:
        return empty(spark, tuning.TRIAL_SCHEMA)
    return trials.read()


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training metrics per boosting round to help choose the number of trees."""
    try:
        training_set = TrainingSet.of(_read_history(spark, data_dir))
    except InsufficientClassesError:
        return empty(
            spark,
            record(
                record(boost_round=INT, row_count=LONG), metrics.TRAINING_METRICS_SCHEMA
            ),
        )
    return PurchaseModel.fit(
        training_set, BoostingParams(rounds=CURVE_ROUNDS)
    ).learning_curve(training_set.rows)


def training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly training job and return the saved model's score distribution and recorded metrics."""
    history = _read_history(spark, data_dir)
    training_job = Training(spark, work_folder(spark, "models"))
    try:
        run = training_job.run(history).first()
    except InsufficientClassesError:
        counts_schema = record(probability=DOUBLE, row_count=LONG, purchases=LONG)
        return empty(spark, record(counts_schema, metrics.TRAINING_METRICS_SCHEMA))
    metric_columns = {
        name: lit(run[name]) for name in metrics.TRAINING_METRICS_SCHEMA.names
    }
    return metrics.count_by_score(
        training_job.registry.score(history, "feature_seq")
    ).withColumns(metric_columns)


def warehouse_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and fit on the warehouse's training view; score the view's rows with the saved model."""
    training_view = materialize(warehouse_training_view(spark, data_dir))
    training_job = Training(spark, work_folder(spark, "models"))
    with suppress(InsufficientClassesError):
        training_job.run(training_view, id_column="ingest_seq")
    return training_job.registry.score(training_view, "ingest_seq").select(
        "ingest_seq", LABEL_COLUMN, "probability"
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on 70% of the sessions, score all rows, and save the train and test metrics with the model."""
    history = _read_history(spark, data_dir).withColumn(
        "side", encoding.assign_train_test_split()
    )
    registry = _build_trained_registry(history.filter(col("side") == "train"))
    scored = registry.score(history, "feature_seq")
    scored = materialize(
        scored.select(
            "feature_seq", "user_session", LABEL_COLUMN, "side", "probability"
        )
    )
    metrics_table = AppendTable(
        spark,
        f"{registry.root}/holdout",
        record(record(side=STRING), metrics.METRICS_SCHEMA),
    )
    metrics_table.append(metrics.compute_classification_metrics(scored, ["side"]))
    return scored


def score_new_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week of history with a model trained on earlier rows, and count unseen categorical values."""
    history = _read_history(spark, data_dir)
    event_micros = unix_micros("event_timestamp")
    cutoff = (
        history.agg(F.max(event_micros)).first()[0] or 0
    ) - times.WEEK * times.MICROS_PER_SECOND
    training_rows = history.filter(event_micros <= cutoff)
    recent_rows = history.filter(event_micros > cutoff)

    registry = _build_trained_registry(training_rows)
    scored = registry.score(recent_rows, "feature_seq")
    if registry.current_version() is None:
        scored = encoding.encode(
            scored,
            materialize(encoding.build_category_mappings(training_rows)),
            "feature_seq",
        )
    schema = record(
        feature_seq=LONG, is_purchased=INT, unknown_values=INT, probability=DOUBLE
    )
    scores_table = AppendTable(spark, work_folder(spark, "scores"), schema)
    scores_table.append(scored.withColumn("unknown_values", encoding.unknown_values()))
    return scores_table.read()


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's purchase probability using the saved model and the latest user-product features."""
    history = _read_history(spark, data_dir)
    predictions = AppendTable(
        spark, work_folder(spark, "predictions"), serving.PREDICTION_SCHEMA
    )
    lookup_features = partial(lookups.newest_in_history, history=history)
    requests = read_table(spark, data_dir, "prediction_requests")
    serving.predict(
        requests, lookup_features, _build_trained_registry(history), predictions
    )
    return predictions.read().select(
        "request_id", *ENTITY_KEYS, "feature_seq", "probability"
    )


def stream_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of requests with the saved model, using the features available at request time."""
    work_dir = work_folder(spark, "predictions")
    history = _read_history(spark, data_dir)
    registry = _build_trained_registry(history)
    predictions = AppendTable(
        spark, f"{work_dir}/predictions", serving.PREDICTION_SCHEMA
    )

    def score_batch(request_features: DataFrame, batch_id: str) -> None:
        predictions.append(registry.score(request_features, "request_id"), batch_id)

    replay_lookups(
        history,
        read_table(spark, data_dir, "prediction_requests"),
        work_dir,
        score_batch,
    )
    return predictions.read().select("request_id", "feature_seq", "probability")
