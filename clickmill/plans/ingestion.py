"""Jobs for ingesting event tables and CSV exports, and for exporting events."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from clickmill.operators import envelopes, exports
from clickmill.operators.keyed import first_per_key, lookup_join, prune_to_keys
from clickmill.runtime import run_concurrently, materialize, scratch_scope
from clickmill.schemas import EVENT_SCHEMA, STRING, record
from clickmill.sources import csv_files
from clickmill.sources.database import DatabaseTable
from clickmill.sources.tables import AppendTable
from clickmill.sources.topics import RAW_TOPIC, Topics
from clickmill.streaming.job import StreamJob

log = logging.getLogger(__name__)

BAD_LINE_SCHEMA = record(file_path=STRING, line_text=STRING, reject_reason=STRING)
REJECTED_EVENT_SCHEMA = record(
    exports.SOURCE_ROW_SCHEMA, time_text=STRING, reject_reason=STRING
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def publish_events(events: DataFrame, topics: Topics, topic: str = RAW_TOPIC) -> None:
    """Publish every event, including invalid ones, as a message with an embedded schema."""
    topics.publish(envelopes.encode_events(events, topic))


def export_records(events: DataFrame, destination: str) -> DataFrame:
    """Write any event table as JSON with time columns formatted as strings, and return the records read back."""
    formatted_df = exports.with_formatted_time_columns(events)
    formatted_df.write.options(**_JSON_OPTIONS).json(destination)
    return (
        formatted_df.sparkSession.read.schema(formatted_df.schema)
        .options(**_JSON_OPTIONS)
        .json(destination)
    )


class LoadReport(NamedTuple):
    """Counts of a load's rows that are present in the source table and of those that were rejected."""

    stored: int
    refused: int


class SourceLoader:
    """Loads events into the CDC source table, which is keyed by ``event_timestamp``."""

    KEY = "event_timestamp"

    def __init__(self, table: AppendTable | DatabaseTable, quarantine: str):
        self.table = table
        self.refused = AppendTable(table.spark, quarantine, REJECTED_EVENT_SCHEMA)

    def load(self, events: DataFrame) -> LoadReport:
        """Insert the first valid row for each new timestamp and quarantine the rest. The load is idempotent."""
        with scratch_scope(self.table.spark):
            normalized_df = exports.normalize_events(
                events.withColumn("time_text", col("event_time"))
            )
            normalized_df = materialize(
                normalized_df.withColumn(
                    "reject_reason", exports.source_reject_reason()
                )
            )
            valid_df = normalized_df.filter(isnull("reject_reason"))
            self.table.insert_absent(
                first_per_key(valid_df, [self.KEY], "ingest_seq"), [self.KEY]
            )

            stored_keys = self.table.read().select(
                self.KEY, col("ingest_seq").alias("holder")
            )
            matched_df = lookup_join(
                valid_df,
                prune_to_keys(stored_keys, valid_df, [self.KEY]),
                [self.KEY],
                "ingest_seq",
                "inner",
            )
            duplicates_df = matched_df.filter("holder <> ingest_seq").withColumn(
                "reject_reason", lit("Repeated event_time")
            )
            rejected_df = materialize(
                normalized_df.filter(isnotnull("reject_reason")).unionByName(
                    duplicates_df.drop("holder")
                )
            )
            self.refused.insert_absent(rejected_df, ["ingest_seq"])
            total_count, rejected_count = run_concurrently(
                self.table.spark, normalized_df.count, rejected_df.count
            )
        log.info(
            "Stored %d rows and refused %d",
            total_count - rejected_count,
            rejected_count,
        )
        return LoadReport(total_count - rejected_count, rejected_count)


class ExportConverter:
    """Converts CSV exports into a typed Parquet table and quarantines malformed lines with their raw text."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.events = AppendTable(spark, f"{root}/events", EVENT_SCHEMA)
        self.bad_lines = AppendTable(spark, f"{root}/bad_lines", BAD_LINE_SCHEMA)

    def run(self, exports_dir: str) -> None:
        """Convert the files that have not been processed by a previous run."""
        parsed_df = exports.parse_event_lines(
            csv_files.stream_lines(self.spark, exports_dir)
        )
        rejected_text = when(isnotnull("reject_reason"), col("line_text"))
        StreamJob(parsed_df.withColumn("line_text", rejected_text), self._store).drain(
            f"{self.root}/checkpoint"
        )

    def _store(self, parsed_df: DataFrame, batch_id: str) -> None:
        parsed_df = materialize(parsed_df)
        run_concurrently(
            self.spark,
            lambda: self.events.append(
                parsed_df.filter(isnull("reject_reason")), batch_id
            ),
            lambda: self.bad_lines.append(
                parsed_df.filter(isnotnull("reject_reason")), batch_id
            ),
        )
