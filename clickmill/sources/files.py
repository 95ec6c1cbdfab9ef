"""File and folder utilities for any Hadoop-compatible file system.

Output is staged at a hidden path and renamed into place, so readers never see partial writes and nothing
is overwritten. This holds for single files on any storage; folders require atomic rename support.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from string import punctuation
from urllib.parse import quote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Streaming file source options. By default, Spark ignores new files over a week older than the latest file.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
# Writer options for output that is not read until it is complete. With the v2 committer, each task moves its
# own files into place; the default renames them sequentially at job commit.
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified, percent-encoded URI."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(uri: str) -> str:
    """Adapt a percent-encoded URI for PyArrow, which tasks use to open files because they have no SparkSession."""
    return quote(uri, safe=punctuation).replace("s3a://", "s3://", 1)


def glob_uris(spark: SparkSession, pattern: str) -> list[str]:
    """Return the URIs matching a glob pattern, in the same format as ``to_uri``."""
    fs, hadoop_path = _locate(spark, pattern)
    return [
        status.getPath().toUri().toASCIIString()
        for status in fs.globStatus(hadoop_path) or []
    ]


def list_partition_values(spark: SparkSession, folder: str, label: str) -> list[str]:
    """Return the sorted partition values from a folder's ``label=value`` entries."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J round trips per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    names = (path.rpartition("/")[2] for path in listing.split("\n"))
    return sorted(
        name.removeprefix(f"{label}=") for name in names if name.startswith(f"{label}=")
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. Fails if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if it already exists."""
    write_bytes(spark, path, text.encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    return read_bytes(spark, path).decode()


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique temporary path and delete it recursively when the context exits."""
    path = f"{parent}/{prefix}-{uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _locate(spark, path)
        fs.delete(hadoop_path, True)


def _rename(system: JavaObject, source: JavaObject, target: JavaObject) -> None:
    if not system.rename(source, target):
        raise OSError(f"Could not rename {source} to {target}")


def write_once(
    spark: SparkSession, target: str, write: Callable[[str], object]
) -> bool:
    """Create the folder ``target`` atomically with ``write``. Returns False if it already exists."""
    fs, target_path = _locate(spark, target)
    if fs.exists(target_path):
        return False
    parent = fs.makeQualified(target_path).getParent().toString()
    with temporary_folder(spark, parent, "_draft") as staging_path:
        write(staging_path)
        if fs.exists(target_path):
            raise FileExistsError(f"Another writer created {target}")
        _rename(fs, _locate(spark, staging_path)[1], target_path)
    return True


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, creating the target's parent folder if needed."""
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    _rename(fs, _locate(spark, source)[1], target_path)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Fails if it already exists."""
    if exists(spark, path):
        raise FileExistsError(f"Another writer created {path}")
    staging_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    write_text(spark, staging_path, text)
    move(spark, staging_path, path)
