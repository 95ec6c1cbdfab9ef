"""Batch scoring of prediction requests with the current registered model."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickmill.ml.registry import ModelRegistry
from clickmill.schemas import DOUBLE, INT, LONG, record
from clickmill.sources.tables import AppendTable

PREDICTION_SCHEMA = record(
    request_id=LONG,
    user_id=LONG,
    product_id=LONG,
    feature_seq=LONG,
    model_version=INT,
    probability=DOUBLE,
)


def predict(
    requests: DataFrame,
    lookup_features: Callable[[DataFrame], DataFrame],
    registry: ModelRegistry,
    predictions: AppendTable,
) -> None:
    """Append a prediction for each unscored request, using the features added by ``lookup_features``."""
    unscored_df = predictions.absent(requests, ["request_id"])
    predictions.append(registry.score(lookup_features(unscored_df), "request_id"))
