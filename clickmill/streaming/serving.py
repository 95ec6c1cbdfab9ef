"""Streaming jobs that serve feature lookups and purchase probability predictions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from clickmill.ml.registry import ModelRegistry
from clickmill.runtime import run_concurrently, materialize
from clickmill.schemas import (
    FEATURE_HISTORY_SCHEMA,
    FEATURE_VALUES_SCHEMA,
    LONG,
    TIMESTAMP,
    record,
)
from clickmill.sources.tables import AppendTable
from clickmill.stores.features import FeatureHistory, OnlineStore
from clickmill.streaming.job import StreamJob
from clickmill.streaming.replay import split_into_aligned_chunks

LOOKUP_RESPONSE_SCHEMA = record(
    record(request_id=LONG, feature_seq=LONG, event_timestamp=TIMESTAMP),
    FEATURE_VALUES_SCHEMA,
)


def serve_feature_lookups(
    features: DataFrame,
    requests: DataFrame,
    history: FeatureHistory,
    online: OnlineStore,
    sink: Callable[[DataFrame, str], object],
) -> StreamJob:
    """Update both feature stores and send each request to ``sink`` with its features as of the request time.

    One query reads both streams, so each micro-batch contains all new data from both. Requests see the
    online store's state before the batch, plus any new features that precede them. Older history is read
    only when a request arrives so late that the online store already holds newer values.
    """
    spark = requests.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_requests, _ = run_concurrently(
            spark,
            lambda: materialize(
                batch_df.filter(isnotnull("request_id")).select(requests.columns)
            ),
            lambda: history.append(batch_df.filter(isnull("request_id")), batch_id),
        )
        new_features = history.read([batch_id]).select(FEATURE_HISTORY_SCHEMA.names)
        responses = online.look_up_as_served(new_requests, history, new_features)
        run_concurrently(
            spark,
            lambda: sink(responses, batch_id),
            lambda: online.upsert(new_features, batch_id),
        )

    return StreamJob(
        features.unionByName(requests, allowMissingColumns=True), process_batch
    )


def replay_lookups(
    features: DataFrame,
    requests: DataFrame,
    work_dir: str,
    sink: Callable[[DataFrame, str], object],
) -> None:
    """Run ``serve_feature_lookups`` over historical features and requests in time-aligned chunks."""
    spark = requests.sparkSession
    feature_source = AppendTable(spark, f"{work_dir}/features", features.schema)
    request_source = AppendTable(spark, f"{work_dir}/requests", requests.schema)
    stores = FeatureHistory(spark, f"{work_dir}/history"), OnlineStore(
        spark, f"{work_dir}/online"
    )
    job = serve_feature_lookups(
        feature_source.stream(), request_source.stream(), *stores, sink
    )
    for request_chunk, feature_chunk in split_into_aligned_chunks(
        (requests, "requested_at"), (features, "created_timestamp")
    ):
        run_concurrently(
            spark,
            partial(request_source.append, request_chunk),
            partial(feature_source.append, feature_chunk),
        )
        job.drain(f"{work_dir}/checkpoint")


def serve_predictions(
    requests: DataFrame,
    lookup_features: Callable[[DataFrame], DataFrame],
    registry: ModelRegistry,
    predictions: AppendTable,
) -> StreamJob:
    """Score each request using the features added by ``lookup_features``.

    Each batch uses the registry's current model, so new versions are picked up without a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        predictions.append(
            registry.score(lookup_features(materialize(batch_df)), "request_id"),
            batch_id,
        )

    return StreamJob(requests, process_batch)
