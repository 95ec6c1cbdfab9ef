"""Label a stream of prediction requests with subsequent purchases from the message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull

from clickmill.operators import outcomes
from clickmill.operators.keyed import lookup_join
from clickmill.runtime import materialize
from clickmill.schemas import ENTITY_KEYS
from clickmill.sources.tables import MergeTable
from clickmill.streaming.job import StreamJob


class OutcomeStore:
    """Stores one outcome per request, plus the purchase history needed to label requests that arrive later."""

    def __init__(self, spark: SparkSession, path: str):
        self.purchases = MergeTable(
            spark,
            f"{path}/purchases",
            outcomes.PURCHASE,
            ENTITY_KEYS,
            outcomes.distinct_purchases,
        )
        self.outcomes = MergeTable(
            spark,
            f"{path}/outcomes",
            outcomes.OUTCOME_SCHEMA,
            ENTITY_KEYS,
            outcomes.earliest_outcomes,
        )


def track_outcomes(
    requests: DataFrame, messages: DataFrame, store: OutcomeStore
) -> StreamJob:
    """Label new requests from the purchase history, and relabel earlier requests affected by new purchases.

    A stream-stream join would require a watermark and therefore drop late-arriving purchases.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_df = materialize(batch_df)
        new_requests = batch_df.filter(isnotnull("request_id"))
        new_purchases = batch_df.filter(isnull("request_id"))
        store.purchases.upsert(new_purchases, batch_id)
        latest_purchases = new_purchases.groupBy(*ENTITY_KEYS).agg(
            F.max("purchased_at").alias("latest")
        )
        prior_outcomes = lookup_join(
            store.outcomes.read_for(new_purchases),
            latest_purchases,
            ENTITY_KEYS,
            spread_by="request_id",
            how="inner",
        )
        to_label_df = new_requests.unionByName(
            prior_outcomes.filter("requested_at < latest").select(new_requests.columns)
        )
        to_label_df = materialize(to_label_df)
        store.outcomes.upsert(
            outcomes.label_requests(to_label_df, store.purchases.read_for(to_label_df)),
            batch_id,
        )

    request_stream = requests.select("request_id", "requested_at", *ENTITY_KEYS)
    return StreamJob(
        request_stream.unionByName(
            outcomes.extract_purchases(messages), allowMissingColumns=True
        ),
        process_batch,
    )
