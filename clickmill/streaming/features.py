"""Update the feature history and online store from the stream of valid messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickmill.operators.features import (
    derive_features,
    derive_features_by_batch,
    valid_events,
)
from clickmill.runtime import materialize
from clickmill.sources.committed import Stream
from clickmill.stores.features import FeatureHistory, OnlineStore, to_history_rows
from clickmill.streaming.job import StreamJob


def store_features(
    messages: Stream,
    history: FeatureHistory | None = None,
    online: OnlineStore | None = None,
    replayed: bool = False,
) -> StreamJob:
    """Derive features for each micro-batch and write them to the feature history, the online store or both.

    When both are given, the online store is loaded from the persisted history, so they stay consistent across retries.
    If ``replayed`` is set, counts and timestamps use the original arrival times to match live processing.
    """
    if not (history or online):
        raise ValueError("Give a feature history, an online store or both")

    def process_batch(events: DataFrame, batch_id: str) -> None:
        if replayed:
            features = to_history_rows(
                derive_features_by_batch(materialize(events), "message_id"),
                "message_id",
                col("batch_end"),
            )
        else:
            features = to_history_rows(
                derive_features(materialize(events), "message_id"), "message_id"
            )
        if history:
            history.append(features, batch_id)
            features = history.read([batch_id])
        if online:
            online.upsert(features, batch_id, streamed=True)

    return StreamJob(messages.transform(valid_events), process_batch)
