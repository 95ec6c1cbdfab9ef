"""Stateful streaming jobs: event deduplication and session activity tracking."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit, pmod, timestamp_seconds, xxhash64
from pyspark.sql.streaming import listener

from clickmill.operators import refine, stretches
from clickmill.schemas import EVENT_DEDUP_KEYS, LONG, STRING, TIMESTAMP, record
from clickmill.sources.tables import AppendTable, MergeTable
from clickmill.streaming.job import StreamJob

log = logging.getLogger(__name__)

WATERMARK_DELAY = "1 minute"
# Number of salt buckets in the first deduplication stage.
NUM_DEDUP_BUCKETS = 1_024

DISTINCT_EVENT_SCHEMA = record(
    product_id=LONG, event_time=STRING, user_id=LONG, event_timestamp=TIMESTAMP
)


def drop_repeats(
    events: DataFrame, target_table: AppendTable, watermark_delay: str = WATERMARK_DELAY
) -> StreamJob:
    """Deduplicate events into ``target_table``, retaining state only for ``watermark_delay``.

    A duplicate that arrives after its state is evicted is behind the watermark and is dropped as late.
    Spark's streaming deduplication does no partial aggregation before the shuffle, so a salted first
    stage prevents a hot key from overloading a single task.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not target_table.append(batch_df, batch_id):
            # Spark commits a batch's state only after all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()

    valid_df = refine.filter_valid_timestamps(
        events.dropna(subset=list(EVENT_DEDUP_KEYS))
    )
    helper_cols = {
        # Spark's watermark starts at the Unix epoch and would drop pre-1970 events even if they arrived first.
        "_clock": greatest("event_timestamp", timestamp_seconds(lit(1))),
        "_group": pmod(xxhash64("ingest_seq"), lit(NUM_DEDUP_BUCKETS)),
    }
    watermarked_df = valid_df.withColumns(helper_cols).withWatermark(
        "_clock", watermark_delay
    )
    partially_deduped_df = watermarked_df.dropDuplicates(
        [*EVENT_DEDUP_KEYS, "_clock", "_group"]
    )
    # Every state store partition is committed on every batch, so use no more partitions than cores.
    spark_conf = {
        "spark.sql.shuffle.partitions": events.sparkSession.sparkContext.defaultParallelism
    }
    return StreamJob(
        partially_deduped_df.dropDuplicates([*EVENT_DEDUP_KEYS, "_clock"]),
        process_batch,
        spark_conf,
    )


def report_late_rows(progress: listener.StreamingQueryProgress) -> int:
    """Log and return the number of rows dropped by the watermark in a micro-batch."""
    late_count = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    log.log(
        logging.WARNING if late_count else logging.INFO,
        "Batch %d dropped %d rows as late",
        progress.batchId,
        late_count,
    )
    return late_count


class LateRowReporter(listener.StreamingQueryListener):
    """Calls ``report_late_rows`` after each micro-batch of a running query."""

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        report_late_rows(event.progress)

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        pass

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        pass


def get_activity_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the session window table maintained by ``track_activity``."""
    return MergeTable(
        spark,
        path,
        stretches.SESSION_WINDOW_SCHEMA,
        ["user_session"],
        stretches.merge_stretches,
    )


def track_activity(events: DataFrame, activity_table: MergeTable) -> StreamJob:
    """Upsert the activity windows of each session. A late event can still merge two existing windows."""
    return StreamJob(stretches.to_single_event_windows(events), activity_table.upsert)
