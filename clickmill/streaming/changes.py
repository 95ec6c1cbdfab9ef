"""Streaming jobs for the database's change data capture (CDC) feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from clickmill.operators import changes, validation
from clickmill.operators.features import derive_features
from clickmill.runtime import run_concurrently, materialize
from clickmill.schemas import EVENT_SCHEMA, LONG, STRING, record
from clickmill.sources.committed import Stream
from clickmill.sources.tables import AppendTable, MergeTable
from clickmill.sources.topics import CHANGE_TOPIC, Topics
from clickmill.stores.features import FeatureHistory, to_history_rows
from clickmill.streaming.job import StreamJob

REJECTED_ROW_SCHEMA = record(
    EVENT_SCHEMA, change_seq=LONG, error_type=STRING, error_message=STRING
)

# Callback that receives a batch of change records and its batch ID.
ChangeSink = Callable[[DataFrame, str], object]


def ingest_changes(
    messages: Stream, sink: ChangeSink, quarantine: AppendTable
) -> StreamJob:
    """Send change records and tombstones from a CDC topic to ``sink``, and quarantine all other messages."""

    def process_batch(parsed_df: DataFrame, batch_id: str) -> None:
        parsed_df, is_unreadable = (
            materialize(parsed_df),
            col("kind") == changes.UNREADABLE,
        )
        run_concurrently(
            parsed_df.sparkSession,
            lambda: sink(parsed_df.filter(~is_unreadable), batch_id),
            lambda: quarantine.append(parsed_df.filter(is_unreadable), batch_id),
        )

    return StreamJob(messages.transform(changes.from_messages), process_batch)


def make_unwrap_sink(
    topics: Topics, topic: str = CHANGE_TOPIC, table: str = changes.EVENTS_TABLE
) -> ChangeSink:
    """Create a sink that publishes the after image of each insert and update with an embedded schema."""
    return lambda records, batch_id: topics.publish(
        changes.encode_rows(changes.extract_upserts(records, table), topic), batch_id
    )


def get_replica_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table maintained by ``create_replica_sink``. Read it with ``operators.changes.get_current_rows``."""
    return MergeTable(
        spark,
        path,
        changes.ROW_VERSION_SCHEMA,
        [changes.PRIMARY_KEY],
        changes.newest_versions,
    )


def create_replica_sink(
    replica: MergeTable, table: str = changes.EVENTS_TABLE
) -> ChangeSink:
    """Create a sink that upserts changes into a replica of the source table. Changes may arrive out of order."""
    return lambda records, batch_id: replica.upsert(
        changes.build_row_versions(records, table), batch_id
    )


def build_cdc_feature_job(
    records: DataFrame,
    history: FeatureHistory,
    quarantine: AppendTable,
    table: str = changes.EVENTS_TABLE,
) -> StreamJob:
    """Validate upserted rows and append their features to the feature history, without an intermediate topic."""

    def process_batch(validated_df: DataFrame, batch_id: str) -> None:
        validated_df = materialize(
            validated_df.withColumn("delivery", monotonically_increasing_id())
        )
        is_valid = col("valid") == validation.VALID
        features = derive_features(
            validated_df.filter(is_valid), "change_seq", spread_by="delivery"
        )
        run_concurrently(
            validated_df.sparkSession,
            lambda: history.append(to_history_rows(features, "change_seq"), batch_id),
            lambda: quarantine.append(validated_df.filter(~is_valid), batch_id),
        )

    return StreamJob(
        validation.validate_captured_rows(changes.extract_upserts(records, table)),
        process_batch,
    )
