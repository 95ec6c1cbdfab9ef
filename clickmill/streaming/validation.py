"""Validate the message stream and monitor validation failures."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from clickmill.functions import times
from clickmill.operators import validation
from clickmill.runtime import run_concurrently, materialize
from clickmill.schemas import LONG, STRING, TIMESTAMP, record
from clickmill.sources.committed import Stream
from clickmill.sources.tables import MergeTable
from clickmill.sources.topics import INVALID_TOPIC, VALID_TOPIC, Topics
from clickmill.streaming.job import StreamJob

ALERT_SCHEMA = record(
    message_id=LONG,
    severity=STRING,
    error_type=STRING,
    error_message=STRING,
    raw_event=STRING,
    alerted_at=TIMESTAMP,
)
RATE_SCHEMA = record(second_start=TIMESTAMP, total=LONG, success=LONG, failure=LONG)


def route_messages(
    messages: Stream,
    topics: Topics,
    valid_topic: str = VALID_TOPIC,
    invalid_topic: str = INVALID_TOPIC,
    rates_table: MergeTable | None = None,
) -> StreamJob:
    """Annotate each message with its validation result and route it to the valid or invalid topic.

    If ``rates_table`` is given, also upsert per-second counts of the same results.
    """
    destination = when(col("valid") == validation.VALID, valid_topic).otherwise(
        invalid_topic
    )

    def process_batch(validated_df: DataFrame, batch_id: str) -> None:
        routed_df = validated_df.withColumn("topic", destination)
        if rates_table is None:
            return topics.publish(routed_df, batch_id)
        materialized_df = materialize(routed_df)
        run_concurrently(
            materialized_df.sparkSession,
            lambda: topics.publish(materialized_df, batch_id),
            lambda: rates_table.upsert(
                validation.validation_rates(materialized_df), batch_id
            ),
        )

    return StreamJob(messages.transform(validation.annotate_messages), process_batch)


def alert_on_invalid(
    messages: Stream, sink: Callable[[DataFrame, str], object]
) -> StreamJob:
    """Send an alert for each invalid message to ``sink``, such as a table's ``append`` method."""
    return StreamJob(messages.transform(validation.invalid_event_alerts), sink)


def get_rates_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the rates table maintained by ``route_messages`` or ``count_verdicts``, partitioned by day."""

    def sum_counts(rates: DataFrame) -> DataFrame:
        return rates.groupBy("second_start").agg(
            *(F.sum(name).alias(name) for name in RATE_SCHEMA.names[1:])
        )

    return MergeTable(
        spark,
        path,
        RATE_SCHEMA,
        ["second_start"],
        sum_counts,
        partition=times.days_since_epoch("second_start"),
    )


def count_verdicts(messages: Stream, rates_table: MergeTable) -> StreamJob:
    """Maintain per-second counts of valid and invalid messages for topics that are not routed.

    Each micro-batch merges its counts into the table. A windowed streaming aggregation would have to
    either drop late messages or keep unbounded state.
    """
    return StreamJob(
        messages.transform(
            lambda df: validation.validate_messages(df).select("received_at", "valid")
        ),
        lambda validated_df, batch_id: rates_table.upsert(
            validation.validation_rates(validated_df), batch_id
        ),
    )
