"""Run a streaming query with a processing-time or available-now trigger."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickmill.runtime import default_settings, scratch_scope
from clickmill.sources.committed import CommittedStream, Stream

DEFAULT_TRIGGER_INTERVAL = "4 seconds"


@dataclass(frozen=True)
class StreamJob:
    """A streaming source and its micro-batch handler.

    ``handle`` receives a DataFrame and a batch ID that is stable across retries. Sinks commit each
    batch ID only once, giving exactly-once semantics. An error fails the query, and the batch is retried
    on restart. ``defaults`` holds Spark settings for the job; explicit session settings take precedence.
    """

    source: Stream
    handle: Callable[[DataFrame, str], object]
    defaults: Mapping[str, object] = field(default_factory=dict)

    def start(
        self, checkpoint: str, interval: str = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` until the query is stopped."""
        with default_settings(self._stream.sparkSession, self.defaults):
            return self._writer(checkpoint).trigger(processingTime=interval).start()

    def drain(self, checkpoint: str) -> StreamingQuery:
        """Process all data that has arrived since the last run and return the terminated query."""
        with default_settings(self._stream.sparkSession, self.defaults):
            query = self._writer(checkpoint).trigger(availableNow=True).start()
            query.awaitTermination()
        return query

    @property
    def _stream(self) -> DataFrame:
        return (
            self.source.commits
            if isinstance(self.source, CommittedStream)
            else self.source
        )

    def _writer(self, checkpoint: str) -> DataStreamWriter:
        return self._stream.writeStream.option(
            "checkpointLocation", checkpoint
        ).foreachBatch(self._run_batch)

    def _run_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        spark = batch_df.sparkSession
        # Epoch IDs reset with a new checkpoint, so prefix them with the unique query ID to keep batch IDs unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            batch_df = (
                self.source.load(batch_df)
                if isinstance(self.source, CommittedStream)
                else batch_df
            )
            self.handle(batch_df, f"{query_id}-{epoch_id:010d}")
