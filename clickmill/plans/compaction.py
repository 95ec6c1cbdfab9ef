"""Compact the data lake's small files into a few large files per hourly partition."""

from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from clickmill.operators import records
from clickmill.operators.keyed import lookup_join
from clickmill.runtime import default_settings, materialize, scratch_scope
from clickmill.schemas import LONG, STRING, record
from clickmill.sources.committed import CommittedTable
from clickmill.sources.lake import ALL_TOPICS, FILES_PER_RUN, Lake, tiny_file_settings

RECORDS_PER_FILE = 100_000

SOURCE = "source"
BAD_LINE = "bad_line"
OUTPUT = "output"
JOURNAL_SCHEMA = record(
    run=LONG, folder=STRING, object_key=STRING, bad_line=STRING, kind=STRING
)


class LakeCompactor:
    """Maintains a compacted copy of a lake with one record per line, leaving the source lake unchanged.

    Each run writes files under new names, then commits a single journal batch listing those files, the source
    objects and their malformed lines. Readers resolve files through the journal, so a run becomes visible
    atomically without any directory renames. Concurrent runs are not supported.
    """

    def __init__(self, lake: Lake, destination: str):
        self.spark = lake.spark
        self.lake = lake
        self.compacted = Lake(lake.spark, destination)
        self.journal = CommittedTable(
            lake.spark, f"{destination}/journal", JOURNAL_SCHEMA, ["kind"]
        )

    def run(
        self,
        prefix: str = ALL_TOPICS,
        records_per_file: int = RECORDS_PER_FILE,
        files_per_run: int = FILES_PER_RUN,
    ) -> None:
        """Compact folders that contain new objects, using multiple runs if the objects exceed ``files_per_run``."""
        with scratch_scope(self.spark), default_settings(
            self.spark, tiny_file_settings(self.spark)
        ):
            processed_df = self._journalled(SOURCE)
            pending_df = materialize(
                self.lake.inventory(prefix).join(
                    processed_df, "object_key", "left_anti"
                )
            )
            last_run_id = processed_df.agg(F.max("run")).first()[0] or 0
            for run_id, objects in enumerate(
                self.lake.in_shares(pending_df, ["object_key"], files_per_run),
                last_run_id + 1,
            ):
                with scratch_scope(self.spark):
                    journal_entries = self._rewrite(objects, records_per_file)
                    self.journal.append(
                        journal_entries.withColumn("run", lit(run_id)), str(run_id)
                    )

    def files(self) -> DataFrame:
        """Return ``folder`` and ``object_key`` for the active files, those from each folder's latest compaction."""
        last_run_id = F.max("run").over(Window.partitionBy("folder"))
        output_entries = self._journalled(OUTPUT).withColumn(
            "is_current", col("run") == last_run_id
        )
        return output_entries.filter("is_current").select("folder", "object_key")

    def scan(self) -> DataFrame:
        """Read the compacted records and parse them with ``records.parse_lines``."""
        return records.parse_lines(self.compacted.lines_of(self.files()))

    def bad_lines(self) -> DataFrame:
        """Return each quarantined line with the ``object_key`` of its source file."""
        return self._journalled(BAD_LINE).select("object_key", "bad_line")

    def report(self) -> DataFrame:
        """Count source files, malformed lines, compacted records, distinct users and compacted files per folder."""
        source_stats = (
            self.journal.read()
            .groupBy("folder")
            .agg(
                count_if(col("kind") == SOURCE).alias("source_files"),
                count_if(col("kind") == BAD_LINE).alias("bad_lines"),
            )
        )
        compacted_stats = (
            self.scan()
            .groupBy(records.folder_of("object_key"))
            .agg(
                count("*").alias("record_count"),
                count_distinct("user_id").alias("unique_users"),
                count_distinct("object_key").alias("compacted_files"),
            )
        )
        return source_stats.join(compacted_stats, "folder", "left").fillna(0)

    def _rewrite(self, objects: DataFrame, records_per_file: int) -> DataFrame:
        """Rewrite the affected folders with their new and previously compacted records; return the journal entries."""
        lines_df = self.lake.lines_of(objects).select("object_key", "line")
        parsed_df = materialize(
            records.split_lines(lines_df).withColumn(
                "folder", records.folder_of("object_key")
            )
        )
        new_df = parsed_df.filter(isnotnull("line")).select("folder", "line")
        existing_df = self.compacted.lines_of(
            self.files().join(new_df.select("folder").distinct(), "folder", "left_semi")
        )
        combined_df = new_df.union(
            existing_df.select(records.folder_of("object_key"), "line")
        )
        # Row IDs spread even duplicate records across files. Materialize them so they are stable across task retries.
        combined_df = materialize(
            combined_df.withColumn("number", monotonically_increasing_id())
        )

        folder_counts = combined_df.groupBy("folder").count()
        file_index = pmod(xxhash64("number"), ceil(col("count") / records_per_file))
        output_key = format_string(
            f"%s/part-{uuid4().hex}-%05d.json", "folder", file_index
        ).alias("object_key")
        output_df = lookup_join(
            combined_df, folder_counts, ["folder"], "number", "inner", row_count="count"
        ).select(output_key, "line")
        self.compacted.write_lines(
            output_df.repartition("object_key").sortWithinPartitions("object_key")
        )

        def to_journal_entries(df: DataFrame, kind: str) -> DataFrame:
            bad_line = (
                "bad_line"
                if kind == BAD_LINE
                else lit(None).cast("string").alias("bad_line")
            )
            return df.select(
                records.folder_of("object_key"),
                "object_key",
                bad_line,
                lit(kind).alias("kind"),
            )

        output_entries = to_journal_entries(
            output_df.select("object_key").distinct(), OUTPUT
        )
        return (
            to_journal_entries(objects, SOURCE)
            .union(
                to_journal_entries(parsed_df.filter(isnotnull("bad_line")), BAD_LINE)
            )
            .union(output_entries)
        )

    def _journalled(self, kind: str) -> DataFrame:
        return self.journal.read().filter(col("kind") == kind)
