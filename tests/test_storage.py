"""Tests for table, topic, data lake, CSV and database storage."""

import csv
import gzip
import json
from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from clickmill import runtime
from clickmill.operators.exports import CSV_HEADER, SOURCE_ROW_SCHEMA
from clickmill.plans.ingestion import ExportConverter, SourceLoader, export_records
from clickmill.schemas import (
    EVENT_FIELDS,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from clickmill.sources import csv_files, database, files
from clickmill.sources.datasets import SCHEMAS, read_table
from clickmill.sources.ledger import Ledger
from clickmill.sources.tables import AppendTable, MergeTable
from clickmill.sources.topics import FolderTopics, KafkaTopics, open_topics
from tests.builders import at, body, event, make_df, make_message, plain
from tests.comparison import collect_sorted_rows

COUNTS_SCHEMA = record(key=STRING, total=LONG)


def sums(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def stop(*_):
    raise OSError("stopped")


@pytest.fixture
def file_calls(monkeypatch):
    """Record the paths of the library's driver-side file system calls."""
    calls, original_locate = [], files._locate
    monkeypatch.setattr(
        files,
        "_locate",
        lambda spark, path: calls.append(path) or original_locate(spark, path),
    )
    return calls


@pytest.fixture
def no_folder_renames(monkeypatch):
    original_rename = files._rename

    def rename_file(fs, source, target):
        assert fs.isFile(source)
        original_rename(fs, source, target)

    monkeypatch.setattr(files, "_rename", rename_file)


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA, partition_by=["key"])
    assert table.read().dtypes == [("key", "string"), ("total", "bigint")]
    assert table.append(make_df(spark, COUNTS_SCHEMA, [("a", 1)]), "first")
    assert not table.append(make_df(spark, COUNTS_SCHEMA, [("a", 2)]), "first")
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_failed_append_is_not_committed(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
    failing_df = spark.range(4).select(
        lit("a").alias("key"), (1 / (col("id") - 3)).alias("total")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "first")
    assert table.batches() == [] and table.read().isEmpty()
    assert table.append(make_df(spark, COUNTS_SCHEMA, [("a", 1)]), "first")


def test_compaction_preserves_results_and_snapshot_isolation(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["key"], sums, compact_after=2
    )
    table.upsert(make_df(spark, COUNTS_SCHEMA, [("a", 1), ("a", 1)]), "z")
    pre_compaction_df = table.read()
    for batch_id in ("y", "z", "x", "w", "v", "y"):
        table.upsert(make_df(spark, COUNTS_SCHEMA, [("a", 1), ("b", 10)]), batch_id)
    assert len(table.snapshots.batches()) == 2
    assert collect_sorted_rows(table.read()) == [("a", 6), ("b", 40)]
    assert collect_sorted_rows(pre_compaction_df) == [("a", 2)]
    active_dirs = {
        str(folder)
        for uri in table.read().inputFiles()
        for folder in Path(uri.removeprefix("file:")).parents
    }
    assert len(table.superseded()) == 5 and active_dirs.isdisjoint(table.superseded())


def test_upsert_and_compaction_are_atomic_without_folder_renames(
    spark, tmp_path, monkeypatch, no_folder_renames
):
    def open_table():
        return MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], sums)

    open_table().upsert(make_df(spark, COUNTS_SCHEMA, [("a", 1)]), "first")
    updates_df = make_df(spark, COUNTS_SCHEMA, [("a", 2), ("b", 5)])
    for operation in (
        lambda: open_table().upsert(updates_df, "second"),
        lambda: open_table().compact(),
    ):
        rows_before, superseded = (
            collect_sorted_rows(open_table().read()),
            open_table().superseded(),
        )
        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(files, "publish_text", stop)
            operation()
        assert (
            collect_sorted_rows(open_table().read()) == rows_before
            and open_table().superseded() == superseded
        )
        for _ in range(2):
            operation()
        assert collect_sorted_rows(open_table().read()) == [("a", 3), ("b", 5)]
    # Expect two compacted batches plus the uncommitted output of each of the two failed attempts.
    superseded = tuple(f"file://{folder}/" for folder in open_table().superseded())
    assert len(superseded) == 4 and not any(
        uri.startswith(superseded) for uri in open_table().read().inputFiles()
    )


def test_small_upsert_into_large_table_merges_only_affected_keys(
    spark, tmp_path, small_broadcasts
):
    merge_row_counts = []

    def count_and_merge(rows):
        merge_row_counts.append(rows.count())
        return sums(rows)

    table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], count_and_merge)
    table.upsert(
        make_df(
            spark, COUNTS_SCHEMA, [(None, 1), *((str(key), 1) for key in range(20_000))]
        )
    )
    updates_df = make_df(spark, COUNTS_SCHEMA, [(None, 2), ("7", 3), ("new", 5)])
    table.upsert(updates_df)
    for merged_df in (table.read(), table.read_for(updates_df)):
        assert {("7", 4), ("new", 5)} <= set(collect_sorted_rows(merged_df))
    assert merge_row_counts[-2:] == [5, 3]
    assert collect_sorted_rows(table.read().groupBy("total").count()) == [
        (1, 19_999),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_lookup_and_compaction_skip_unaffected_partitions(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["key"], sums, compact_after=1
    )
    table.upsert(make_df(spark, COUNTS_SCHEMA, ((str(key), 1) for key in range(20))))
    files_before = set(table.read().inputFiles())
    updates_df = make_df(spark, COUNTS_SCHEMA, [("7", 3)])
    table.upsert(updates_df)
    lookup_df = table.read_for(updates_df)
    assert (
        "PartitionFilters: [isnotnull(part"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )
    assert len(files_before) > 15 and set(
        table.read().inputFiles()
    ) - files_before == set(lookup_df.inputFiles())
    replaced_partitions = [
        folder for folder in table.superseded() if "/part=" in folder
    ]
    assert len(lookup_df.inputFiles()) == len(replaced_partitions) == 1 and (
        "7",
        4,
    ) in collect_sorted_rows(lookup_df)


def test_small_deltas_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    def open_table():
        return MergeTable(
            spark,
            str(tmp_path),
            COUNTS_SCHEMA,
            ["key"],
            sums,
            compact_after=3,
            partition=lit(0),
        )

    open_table().upsert(
        spark.range(20_000).selectExpr("string(id) AS key", "1 AS total")
    )
    open_table().compact()
    for _ in range(7):
        open_table().upsert(make_df(spark, COUNTS_SCHEMA, [("7", 1)]))
        assert len({Path(uri).parent for uri in open_table().read().inputFiles()}) <= 3
    assert len(open_table().snapshots.batches()) == 1 and collect_sorted_rows(
        open_table().read().filter("total > 1")
    ) == [("7", 8)]


def test_ledger_file_system_calls_stay_bounded_as_batches_accumulate(
    spark, tmp_path, file_calls
):
    ledger = Ledger(spark, str(tmp_path))
    call_counts = []
    for batch_id in range(300):
        file_calls.clear()
        assert not ledger.has(str(batch_id))
        ledger.add(str(batch_id), value=batch_id)
        call_counts.append(len(file_calls))
    assert len(set(call_counts[1:])) == 1
    file_calls.clear()
    reopened = Ledger(spark, str(tmp_path))
    assert (
        reopened.last()["value"] == 299
        and reopened.has("0")
        and reopened.has("299")
        and len(file_calls) < 30
    )


def test_absent_returns_only_new_keys_against_large_table(
    spark, tmp_path, small_broadcasts
):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.append(
        make_df(spark, COUNTS_SCHEMA, ((str(key), 1) for key in range(20_000)))
    )
    assert collect_sorted_rows(
        table.absent(make_df(spark, COUNTS_SCHEMA, [("7", 3), ("new", 5)]), ["key"])
    ) == [("new", 5)]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with runtime.scratch_scope(spark):
        [materialized_df] = runtime.run_concurrently(
            spark, lambda: runtime.materialize(spark.range(3))
        )
        path = materialized_df.inputFiles()[0]
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
    assert files.exists(spark, runtime.get_shared_folder(spark))


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with runtime.default_settings(spark, {configured_key: 3, unset_key: 5}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert unset_key not in spark.conf.getAll


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.get_shared_folder(configured_session) == "hdfs:///shared"


def test_missing_topics_are_skipped_unless_all_are_missing(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path))
    with pytest.raises(LookupError):
        topics.stream_existing(["a", "b"])
    topics.publish(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            [make_message(1, None, "a"), make_message(2, "x", "../odd name")],
        )
    )
    assert topics.stream_existing(["a", "b"]).commits.isStreaming
    assert not topics.exists("b")
    assert collect_sorted_rows(
        topics.read("../odd name").select("message_id", "body")
    ) == [(2, "x")]


def test_publish_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch, no_folder_renames
):
    topics = FolderTopics(spark, str(tmp_path))
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, [make_message(1, "x", "a"), make_message(2, "y", "b")]
    )
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(files, "_rename", stop)
        topics.publish(messages_df, "first")
    assert list(tmp_path.rglob("*.parquet")) and topics.read().isEmpty()
    for _ in range(2):
        topics.publish(messages_df, "first")
        assert collect_sorted_rows(topics.read().select("message_id", "topic")) == [
            (1, "a"),
            (2, "b"),
        ]


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    schema = (
        "value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    records_df = make_df(
        spark,
        schema,
        [
            ("é".encode(), "t", 0, 1, at()),
            (None, "t", 1, 1, at()),
            (b"x", "t", 0, 2, at()),
        ],
    )
    assert [
        row[-1] for row in collect_sorted_rows(KafkaTopics.as_messages(records_df))
    ] == ["é", None, "x"]
    multi_topic_df = records_df.withColumn(
        "topic", explode(lit(["tracking.raw", "tracking.cdc"]))
    )
    assert (
        KafkaTopics.as_messages(multi_topic_df).select("message_id").distinct().count()
        == 6
    )
    topics = open_topics(spark, "kafka://a:9092,b:9092?failOnDataLoss=false")
    assert (topics.servers, topics.read_options["failOnDataLoss"]) == (
        "a:9092,b:9092",
        "false",
    )


def test_export_uses_preferred_timestamp_column_and_raises_if_missing(spark, tmp_path):
    schema = "user_session string, event_timestamp timestamp, timestamp timestamp"
    source_df = make_df(spark, schema, [("s", at(days=9), at(seconds=1.75))])
    exported_df = export_records(source_df, str(tmp_path / "records")).select(
        "timestamp", "event_timestamp", "day_of_week"
    )
    assert collect_sorted_rows(exported_df) == [
        (plain(at(seconds=1.75)), "2025-01-20 00:00:01", "Monday")
    ]
    with pytest.raises(ValueError, match="columns: user_session"):
        export_records(source_df.select("user_session"), str(tmp_path / "none"))


def test_export_conversion_is_idempotent_and_quarantines_malformed_lines(
    spark, tmp_path
):
    valid_line = 't,view,1,2,a.b,"x, ""y""",1.5,3,s'
    short_line = "t,view,1"
    mistyped_line = "t,view,one,2,a.b,x,1.5,3,s"
    export_dir = tmp_path / "csv"
    export_dir.mkdir()
    converter = ExportConverter(spark, str(tmp_path / "out"))
    (export_dir / "1.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\r\n{valid_line}\r\n\r\n{short_line}\r\n".encode())
    )
    converter.run(str(export_dir))
    (export_dir / "2.csv").write_text(
        f"{CSV_HEADER}\n{valid_line}\n{mistyped_line}\n{CSV_HEADER}"
    )
    converter.run(str(export_dir))
    converter.run(str(export_dir))
    assert (
        collect_sorted_rows(converter.events.read())
        == [("t", "view", 1, 2, "a.b", 'x, "y"', 1.5, 3, "s")] * 2
    )
    assert collect_sorted_rows(converter.bad_lines.read().drop("file_path")) == [
        (short_line, "Wrong number of fields"),
        (mistyped_line, "Unreadable number"),
    ]


def test_export_sample_writes_single_csv_in_ingestion_order(spark, tmp_path):
    events_df = make_df(
        spark, "shop_events", (event(-seq, brand=f' "{-seq}", ') for seq in range(30))
    ).repartition(4)
    csv_files.export_sample(events_df, str(tmp_path / "sample"))
    [csv_path] = (tmp_path / "sample").glob("*.csv")
    records = list(csv.DictReader(csv_path.read_text().splitlines()))
    assert tuple(records[0]) == EVENT_FIELDS
    assert [row["brand"] for row in records] == [
        f' "{seq}", ' for seq in range(-29, -9)
    ]


@pytest.fixture
def database_table(spark):
    return database.DatabaseTable(
        spark,
        database.get_database_url(spark),
        "events",
        SCHEMAS["shop_events"],
        "ingest_seq",
    )


def test_database_append_skips_existing_keys_without_updating(spark, database_table):
    dst_transition = datetime(2025, 10, 26, 0, 30, 0, 1, UTC)
    initial_df = make_df(
        spark,
        "shop_events",
        [event(1, price=nan, received_at=dst_transition), event(3, price=inf)],
    )
    database_table.append(initial_df)
    database_table.append(
        make_df(spark, "shop_events", [event(2), event(3, price=1.0), event(4)])
    )
    database_table.append(initial_df)
    assert collect_sorted_rows(database_table.read(["ingest_seq", "price"])) == [
        (1, None),
        (2, 49.99),
        (3, None),
        (4, 49.99),
    ]
    assert collect_sorted_rows(database_table.read(["received_at"]))[-1] == (
        plain(dst_transition),
    )


def test_database_append_recovers_from_partial_commit_by_lost_task(
    spark, database_table, monkeypatch
):
    events_df = make_df(spark, "shop_events", [event(seq) for seq in range(6)])
    database_table.append(events_df.filter("ingest_seq = 2"))
    original_key_range = database_table._key_range
    stale_ranges = [None]
    monkeypatch.setattr(
        database_table,
        "_key_range",
        lambda *bounds: (
            stale_ranges.pop() if stale_ranges else original_key_range(*bounds)
        ),
    )
    database_table.append(events_df)
    assert collect_sorted_rows(database_table.read(["ingest_seq"])) == [
        (seq,) for seq in range(6)
    ]


def test_native_timestamp_column_is_read_unchanged(spark):
    source_df = make_df(spark, "received_at timestamp", [(at(),)])
    timestamp_col = database._from_database_column(
        SCHEMAS["shop_events"]["received_at"], TIMESTAMP
    )
    assert collect_sorted_rows(source_df.select(timestamp_col)) == [(plain(at()),)]


@pytest.mark.parametrize("in_database", [False, True])
def test_source_load_is_idempotent_and_keeps_one_valid_row_per_timestamp(
    spark, tmp_path, in_database
):
    if in_database:
        table = database.DatabaseTable(
            spark,
            database.get_database_url(spark),
            "events",
            SOURCE_ROW_SCHEMA,
            SourceLoader.KEY,
        )
    else:
        table = AppendTable(spark, str(tmp_path / "events"), SOURCE_ROW_SCHEMA)
    loader = SourceLoader(table, str(tmp_path / "refused"))
    events = [
        event(1, brand="x" * 256),
        event(2, price=-1.0),
        event(3, event_time="1737363600000000"),
    ]
    for _ in range(2):
        assert loader.load(
            make_df(spark, "shop_events", [*events, event(4, event_time="soon")])
        ) == (1, 3)
    assert collect_sorted_rows(
        table.read().select("event_timestamp", "ingest_seq", "price")
    ) == [(plain(at(hours=9)), 2, 0.0)]
    reasons = collect_sorted_rows(
        loader.refused.read().select("ingest_seq", "reject_reason")
    )
    assert reasons == [
        (1, "Overlong brand"),
        (3, "Repeated event_time"),
        (4, "Unreadable event_time"),
    ]
