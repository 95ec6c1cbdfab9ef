"""Append-only tables for storage without atomic directory renames, such as object stores."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.sources import files
from clickmill.sources.tables import conform_to_schema, empty

_COMMITS_PER_TRIGGER = 1_000


@dataclass(frozen=True)
class CommittedStream:
    """A stream of commits, with a ``load`` function that reads the data for a micro-batch of them."""

    commits: DataFrame
    load: Callable[[DataFrame], DataFrame]

    def transform(
        self, func: Callable[..., DataFrame], *args: object
    ) -> "CommittedStream":
        """Apply a stateless transformation to each micro-batch, like ``DataFrame.transform``."""
        return CommittedStream(
            self.commits, lambda commits: func(self.load(commits), *args)
        )


Stream = DataFrame | CommittedStream


class CommittedTable:
    """An append-only table that writes each batch to a new directory, then publishes a commit file pointing to it.

    Readers load only committed directories, so batches appear atomically and partial output from failed attempts
    is never visible. Any number of jobs can append concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self.data = f"{path}/data"
        self._commits = f"{path}/commits"
        files.make_folder(spark, self._commits)

    def append(self, df: DataFrame, batch_id: str | None = None) -> str:
        """Append ``df`` unless ``batch_id`` is already committed, and return the batch's directory."""
        attempt_id = uuid4().hex
        commit_path = f"{self._commits}/batch-{batch_id or attempt_id}"
        if files.exists(self.spark, commit_path):
            return self._folder(files.read_text(self.spark, commit_path))
        writer = conform_to_schema(df, self.schema).write.options(
            **files.TASK_COMMIT_OPTIONS
        )
        writer.partitionBy(self.partition_by).parquet(self._folder(attempt_id))
        files.publish_text(self.spark, commit_path, attempt_id)
        return self._folder(attempt_id)

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows."""
        return self._load(self.spark.read.text(self._commits))

    def stream(self) -> CommittedStream:
        """Stream existing and future commits. A committed batch is never split across micro-batches."""
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", _COMMITS_PER_TRIGGER
        )
        return CommittedStream(reader.text(self._commits), self._load)

    def _load(self, commits: DataFrame) -> DataFrame:
        spark = commits.sparkSession
        paths = [self._folder(attempt_id) for (attempt_id,) in commits.collect()]
        if not paths:
            return empty(spark, self.schema)
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.data)
            .parquet(*paths)
            .select(self.schema.names)
        )

    def _folder(self, attempt_id: str) -> str:
        # The "a" prefix stops Spark from inferring a numeric partition type for an all-digit ID.
        return f"{self.data}/attempt=a{attempt_id}"
