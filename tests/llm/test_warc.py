"""Test WARC round trips and read consistency across split sizes. All pages are synthetic."""

import gzip
import hashlib
import io
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import lit

from clickmill.llm import queries, queries_sql, warc
from clickmill.llm.warc_members import GZIP_MAGIC, MemberScanner
from tests.builders import at, make_df
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    generate_text,
    add_passthrough_columns,
)


def make_gzip_member(block, level=6, headers=b"WARC-Type: resource\r\n"):
    return gzip.compress(
        b"WARC/1.0\r\n%scontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (headers, len(block), block),
        level,
    )


def read_blocks_by_range(content, split_bytes):
    scanner = MemberScanner(io.BytesIO(content), len(content))
    return [
        member.block
        for start in range(0, len(content), split_bytes)
        for member in scanner.members(start, start + split_bytes)
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 50, 1_000, 10**6])
def test_reads_each_record_once_despite_embedded_magic_bytes_and_nested_archives(size):
    nested_archive = make_gzip_member(b"inner") * 3
    blocks = [
        b"",
        GZIP_MAGIC * 20,
        nested_archive,
        gzip.compress(b"no record"),
        b"WARC/1.0\r\n\r\n",
        nested_archive,
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, level=0) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [997, 16_384, 70_000])
def test_record_spanning_multiple_splits_is_read_by_first_split(size):
    rng = Random(0)
    blocks = [
        b"first",
        b"".join(make_gzip_member(rng.randbytes(3_000)) for _ in range(70)),
        b"last",
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, level=0) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [1, 37, 10**6])
def test_corruption_is_reported_once_without_losing_other_records(size):
    # Synthetic archives with intentional corruption.
    first, second, third = (
        make_gzip_member(block) for block in (b"first", b"second", b"third")
    )
    bad_crc_member = second[:-6] + bytes([second[-6] ^ 1]) + second[-5:]
    assert read_blocks_by_range(first + first + bad_crc_member + third, size) == [
        b"first",
        b"first",
        None,
        b"third",
    ]
    assert read_blocks_by_range(b"junk" + first + third, size) == [
        None,
        b"first",
        b"third",
    ]
    assert read_blocks_by_range(first + second + third[:-3], size) == [
        b"first",
        b"second",
        None,
    ]


def test_reads_third_party_archives_from_paths_with_special_characters(spark, tmp_path):
    response_headers = b"warc-type:response\r\nWARC-Target-URI: http://a.test/\r\nContent-Type: application/http\r\n"
    archive_dir = tmp_path / "a b+%41"
    archive_dir.mkdir()
    content = make_gzip_member(b"a\r\n\r\nb") + make_gzip_member(
        b"HTTP/1.0 200\r\n\r\n\xff\r\n\r\n", 6, response_headers
    )
    (archive_dir / "é 1.warc.gz").write_bytes(content + b"?")
    (archive_dir / "empty.warc.gz").touch()
    (archive_dir / "notes.txt").write_text("no archive")
    records_df = warc.read_records(spark, str(tmp_path), split_bytes=40).select(
        "record_type", "url", "payload"
    )
    assert collect_sorted_rows(records_df) == [
        ("damaged", None, None),
        ("resource", None, b"a\r\n\r\nb"),
        ("response", "http://a.test/", b"\xff\r\n\r\n"),
    ]


def test_pages_round_trip_and_revisits_reference_original_response(
    spark, tmp_path, without_broadcasts
):
    duplicate_html = generate_text(0, 300, "ru")
    pages = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in enumerate([*EDGE_CASE_TEXTS, "a\r\n\r\nb"])
    ]
    pages += [
        (100, None, duplicate_html),
        (101, "http://b.test/\r\nWARC-Type: x", duplicate_html),
        *[(102, "é", duplicate_html)] * 2,
    ]
    pages += [(None, "http://c.test/", duplicate_html)]
    archive_dir = str(tmp_path / "archives")
    warc.write_pages(
        add_passthrough_columns(
            make_df(spark, PAGES_SCHEMA, pages), "digest", "payload", "original"
        ),
        archive_dir,
        at(),
    )
    records_df = warc.read_records(spark, archive_dir, 300).withColumn(
        "page_id", warc.field("Page-ID").cast("long")
    )
    expected = {
        page_id: b"" if page_id in (100, 101) else (html or "").encode()
        for page_id, _, html in pages
    }
    assert dict(
        collect_sorted_rows(records_df.select("page_id", "payload"))
    ) == expected and records_df.count() == len(pages)

    [(response_id,)] = collect_sorted_rows(
        records_df.filter("page_id = 102").select("record_id").distinct()
    )
    header_cols = (
        warc.field(name)
        for name in ("WARC-Refers-To", "WARC-Payload-Digest", "WARC-Date")
    )
    expected_headers = (
        response_id,
        f"sha1:{hashlib.sha1(duplicate_html.encode()).hexdigest()}",
        "2025-01-20T00:00:00Z",
    )
    revisits = collect_sorted_rows(
        records_df.filter("record_type = 'revisit'").select("url", *header_cols)
    )
    assert revisits == [
        (None, *expected_headers),
        ("http://b.test/WARC-Type: x", *expected_headers),
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "archives").glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(pages)
    with pytest.raises(FileExistsError):
        warc.write_pages(make_df(spark, PAGES_SCHEMA, pages), archive_dir, at())


@pytest.mark.parametrize("kind", ["sample", "copies", "empty"])
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, kind):
    html_bodies = (
        [*EDGE_CASE_TEXTS, "é" * 500, "é" * 499 + "e"] * 3 * (kind == "copies")
    )
    pages_df = make_df(
        spark, PAGES_SCHEMA, ((5 - i, None, html) for i, html in enumerate(html_bodies))
    )
    pages_df = (
        queries.read_table(spark, sample_dir, "pages") if kind == "sample" else pages_df
    )
    pages_df.withColumn("record_type", lit(0)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    conn = duckdb.connect()
    conn.register("pages", pages_df.toArrow())
    assert_matches_sql(
        queries.archived_pages(spark, str(tmp_path)),
        conn,
        queries_sql.ARCHIVED_PAGES_SQL,
    )
