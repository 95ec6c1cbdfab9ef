"""Helpers for Spark sessions, scratch space on shared storage, and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clickmill.sources import files

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Spark configuration tuned for the jobs. Results do not depend on these settings.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load has more plans than the default codegen cache holds, which would force recompilation in every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs several JVM calls, and streams build plans in each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCRATCH_OPTIONS = {
    **files.TASK_COMMIT_OPTIONS,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def build_session(app_name: str) -> SparkSession:
    """Get or create a SparkSession for a job. Master, memory and parallelism are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = defaults.keys() - spark.conf.getAll.keys() if defaults else ()
    for key in unset_keys:
        spark.conf.set(key, str(defaults[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, which the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickmill-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application ends."""
    return files.make_temp_folder(
        spark, get_shared_folder(spark), f"clickmill-{purpose}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, to limit the storage used by long-running jobs."""
    with files.temporary_folder(
        spark, get_shared_folder(spark), "clickmill-scratch"
    ) as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize(rows: DataFrame, bulky: bool = False) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage, and return a DataFrame that reads them back.

    Unlike a cache, the result survives executor loss, truncates the lineage and has a known size. Set ``bulky``
    to use stronger compression (zstd) for large rows, such as full text documents.
    """
    spark = rows.sparkSession
    path = f"{_scratch_folder.get() or work_folder(spark, 'scratch')}/{uuid4().hex}"
    writer = rows.write.options(**_SCRATCH_OPTIONS)
    (writer.option("compression", "zstd") if bulky else writer).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def alongside(
    spark: SparkSession, action: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run a Spark action in a background thread. On exit, wait for it to finish and propagate any exception."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )
        yield future
        future.result()
