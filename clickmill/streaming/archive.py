"""Archive topics to the data lake, partitioned by arrival hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    from_json,
    inline,
    lit,
    struct,
    substring_index,
    to_json,
)

from clickmill.functions.documents import is_json_object, to_single_line_json
from clickmill.operators.records import folder_of, hour_folder
from clickmill.runtime import run_concurrently, materialize
from clickmill.schemas import LONG, MESSAGE_SCHEMA, STRING, record
from clickmill.sources.committed import CommittedTable, Stream
from clickmill.sources.lake import Lake
from clickmill.sources.topics import INVALID_TOPIC, VALID_TOPIC
from clickmill.streaming.job import StreamJob

# Destination bucket for each routed topic.
BUCKETS = {
    VALID_TOPIC: "validated-events-bucket",
    INVALID_TOPIC: "invalidated-events-bucket",
}

MESSAGES_PER_RAW_FILE = 1_000

_RAW_LINE_SCHEMA = record(message_id=LONG, body=STRING)


def open_quarantine_table(lake: Lake) -> CommittedTable:
    """Open the bucket's quarantine table for messages whose body is not a JSON object."""
    return CommittedTable(
        lake.spark, f"{lake.bucket}/set_aside", record(MESSAGE_SCHEMA, folder=STRING)
    )


def _archive(
    messages: Stream, lake: Lake, line_expr: Column, lines_per_file: int = 0
) -> StreamJob:
    quarantine = open_quarantine_table(lake)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_df = materialize(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: lake.append(
                batch_df.filter("readable").withColumn("line", line_expr),
                batch_id,
                lines_per_file,
            ),
            lambda: quarantine.append(batch_df.filter("NOT readable"), batch_id),
        )

    routing_cols = {
        "folder": hour_folder(col("topic"), "received_at"),
        "readable": is_json_object(col("body")),
    }
    return StreamJob(
        messages.transform(lambda df: df.withColumns(routing_cols)), process_batch
    )


def archive_bodies(messages: Stream, lake: Lake) -> StreamJob:
    """Archive message bodies as JSON Lines for loading into the warehouse."""
    return _archive(messages, lake, to_single_line_json(col("body")))


def archive_verbatim(
    messages: Stream, lake: Lake, messages_per_file: int = MESSAGES_PER_RAW_FILE
) -> StreamJob:
    """Archive each body unmodified with its message ID so the topic can be replayed."""
    return _archive(
        messages, lake, to_json(struct(_RAW_LINE_SCHEMA.names)), messages_per_file
    )


def read_verbatim(lake: Lake) -> DataFrame:
    """Read the messages written by ``archive_verbatim``, with their source folder and file name."""
    message = from_json("line", _RAW_LINE_SCHEMA)
    file_name = substring_index("object_key", "/", -1).alias("file_name")
    return lake.lines().select(
        inline(array(message)), folder_of("object_key"), file_name
    )


def archive_report(lake: Lake) -> DataFrame:
    """Scan storage and count the messages archived, marked valid and quarantined per hourly folder."""
    archived_df = lake.scan().select(
        folder_of("object_key"), "valid", lit(True).alias("archived")
    )
    quarantined_df = (
        open_quarantine_table(lake)
        .read()
        .select("folder", lit(False).alias("archived"))
    )
    return (
        archived_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            count_if("archived").alias("archived"),
            count_if(col("valid") == "VALID").alias("marked_valid"),
            count_if(~col("archived")).alias("set_aside"),
        )
    )
