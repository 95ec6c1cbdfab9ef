"""Write pages as gzip WARC 1.1 archives, and read archives of any size in parallel.

Gzip is not splittable, but a WARC file is a sequence of gzip members. Each task therefore takes a byte range,
finds the first valid member in it, and reads the records that start in that range. Records are serialized and
parsed in the JVM. Tasks open the files through PyArrow, which must support their file system.
"""

import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    explode,
    instr,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substr,
    substring,
    when,
    zeroifnull,
)

from clickmill.llm import kernels
from clickmill.llm.warc_members import GZIP_FORMAT, Member, MemberScanner
from clickmill.operators.keyed import lookup_join
from clickmill.runtime import materialize
from clickmill.schemas import BINARY, LONG, STRING, record
from clickmill.sources import files

WARC_SUFFIX = ".warc.gz"
DAMAGED = "damaged"

_BUFFER_BYTES = 1 << 20
_MEMBER_SCHEMA = record(
    file=STRING, offset=LONG, length=LONG, header=STRING, block=BINARY
)


def write_pages(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 1_000,
) -> None:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, with one archive per task.

    The payload is the UTF-8 HTML, or empty for null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the largest ``page_id`` is the response, and the others are revisits that refer to it. Duplicate
    rows produce duplicate records, and a row with a null id is always a response. Null URLs are omitted from the
    header, and control characters in URLs are stripped. Other columns are ignored, and empty input writes no
    archives. ``output_dir`` must not exist, and becomes visible only after the write completes.
    """
    spark = pages.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    can_dedup = (length("payload") >= min_revisit_bytes) & isnotnull("page_id")
    original = F.max(struct("page_id", "url")).alias("original")
    duplicates = (
        payloads.filter(can_dedup)
        .groupBy("digest")
        .agg(original, count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup_join(
        payloads,
        materialize(duplicates.drop("copies")),
        ["digest"],
        spread_by="page_id",
    )
    is_revisit = can_dedup & (col("page_id") != col("original.page_id"))
    records = joined.withColumn("original", when(is_revisit, col("original"))).select(
        _record(fetched_at)
    )
    files.write_once(
        spark, output_dir, lambda staging_dir: _write_archives(records, staging_dir)
    )


def read_records(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the archives under ``path`` in splits of ``split_bytes``, returning one row per record.

    The split size defaults to Spark's maximum file partition size. Rows contain ``file``, ``offset``, ``length``,
    ``record_type``, ``record_id``, ``url``, the full ``header``, and the block's ``http_header`` and ``payload``.
    Missing fields are null. Corrupt data produces one row of type ``damaged``, and reading resumes at the next
    verified record boundary. Empty files and directories produce no rows.
    """
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{WARC_SUFFIX}", recursiveFileLookup=True)
        .load(path)
    )
    start = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = listing.filter("length > 0").select(
        col("_metadata.file_path").alias("file"), start.alias("start")
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[kernels.Columns]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, file_path = FileSystem.from_uri(files.to_arrow_uri(split["file"]))
            with fs.open_input_file(file_path) as source:
                scanner = MemberScanner(
                    io.BufferedReader(source, _BUFFER_BYTES), source.size()
                )
                for members in _batch_members(
                    scanner.members(split["start"], split["start"] + split_bytes)
                ):
                    yield {
                        "file": [split["file"]] * len(members),
                        **dict(zip(Member._fields, zip(*members))),
                    }

    estimated_splits = (listing.agg(F.sum("length")).first()[0] or 0) // split_bytes
    num_tasks = max(estimated_splits, spark.sparkContext.defaultParallelism)
    return _parsed(
        kernels.map_arrow_partitions(
            splits.repartitionByRange(num_tasks, "file", "start"),
            read_splits,
            _MEMBER_SCHEMA,
        )
    )


def field(name: str, header_col: str = "header") -> Column:
    """Extract the first value of a WARC or HTTP header field (case-insensitive), or null if absent."""
    return nullif(
        regexp_extract(header_col, rf"(?imd)^\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _format_header(fields: dict[str, Column | str]) -> Column:
    """Format the non-null fields as a header terminated by a blank line."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"), lit("\r\n"))
        for name, value in fields.items()
    )
    return concat_ws("", *lines, lit("\r\n")).cast("binary")


def _record(fetched_at: datetime) -> Column:
    is_revisit = isnotnull("original")
    date = f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def strip_control_chars(column: str) -> Column:
        return regexp_replace(col(column).cast("string"), r"\p{Cntrl}", "")

    def build_record_id(page_id_col: str, url_col: str) -> Column:
        hashed = md5(concat_ws("\n", lit(date), page_id_col, url_col, "digest"))
        return regexp_replace(
            hashed, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    http_fields = _format_header(
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": length("payload"),
        }
    )
    http_header = concat(lit(b"HTTP/1.1 200 OK\r\n"), http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id", "url"),
        "WARC-Date": date,
        "WARC-Target-URI": strip_control_chars("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": when(
            is_revisit, build_record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": strip_control_chars("original.url"),
        "Page-ID": strip_control_chars("page_id"),
        "Refers-To-Page-ID": strip_control_chars("original.page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        lit(b"WARC/1.1\r\n"),
        _format_header(fields),
        http_header,
        body,
        lit(b"\r\n\r\n"),
    ).alias("record")


def _write_archives(records: DataFrame, output_dir: str) -> None:
    """Write one archive per task through a hidden temporary file.

    A retried task overwrites its archive, and a failed task leaves no partial archive visible.
    """
    files.make_folder(records.sparkSession, output_dir)
    output_uri = files.to_arrow_uri(files.to_uri(records.sparkSession, output_dir))

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[kernels.Columns]:
        members = (
            zlib.compress(row.as_buffer(), wbits=GZIP_FORMAT)
            for batch in batches
            for row in batch["record"]
        )
        if first := next(members, None):
            fs, root = FileSystem.from_uri(output_uri)
            tmp_path = f"{root}/.draft-{uuid4().hex}"
            name = f"part-{TaskContext.get().partitionId():05d}{WARC_SUFFIX}"
            with fs.open_output_stream(
                tmp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as archive:
                archive.writelines(chain([first], members))
            fs.move(tmp_path, f"{root}/{name}")
            yield {"name": [name]}

    kernels.map_arrow_partitions(
        records, write_archive, record(name=STRING)
    ).write.format("noop").mode("append").save()


def _batch_members(members: Iterator[Member]) -> Iterator[list[Member]]:
    batch, size = [], 0
    for member in members:
        batch.append(member)
        size += len(member.header or "") + len(member.block or b"")
        if size >= 4 * kernels.BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _parsed(members: DataFrame) -> DataFrame:
    # ISO-8859-1 is a single-byte encoding, so character positions equal byte positions.
    separator_pos = instr(decode("block", "ISO-8859-1"), "\r\n\r\n")
    http_bytes = when(
        field("Content-Type").startswith("application/http"),
        nullifzero(separator_pos) + 3,
    )
    return members.withColumn("http_bytes", http_bytes).select(
        "file",
        "offset",
        "length",
        when(isnull("header"), DAMAGED)
        .otherwise(field("WARC-Type"))
        .alias("record_type"),
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Target-URI").alias("url"),
        "header",
        decode(substring("block", 1, "http_bytes"), "ISO-8859-1").alias("http_header"),
        substr("block", zeroifnull("http_bytes") + 1).alias("payload"),
    )
