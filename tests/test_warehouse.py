"""Tests for the warehouse layers, using a dataset small enough to verify by hand."""

import json
import os
from datetime import date

import pytest
from pyspark.sql.functions import lit

from clickmill.functions.events import record_hash
from clickmill.schemas import EVENT_FIELDS
from clickmill.stores.warehouse import Warehouse
from tests.builders import at, event, make_df, plain
from tests.comparison import collect_sorted_rows

# The first two rows have the same user, product and timestamp; the last two are rejected.
MONDAY_EVENTS = [
    dict(zip(EVENT_FIELDS, (f"2025-01-20 {time}", *values)))
    for time, *values in [
        ("09:00:00 UTC", "view", 10, 1, "a.b.c", "x", 49.99, 1, "s1"),
        ("09:00:00 UTC", "cart", 10, 1, "a.b.c", "x", 49.99, 1, "s1"),
        ("09:05:00 UTC", "purchase", 10, 1, "a.b.c", "x", 50.0, 1, "s1"),
        ("10:00:00 UTC", "view", 20, 2, "d", "y", 250.0, 1, "s1"),
        ("11:00:00 UTC", "view", 30, 1, "a.b.c", None, 1000.0, 2, "s2"),
        ("11:01:00 UTC", "view", 40, 3, None, "z", 999.99, 2, "s2"),
        ("11:02:00 UTC", "view", 0, 1, "a.b.c", "x", 5.0, 2, "s2"),
        ("at noon", "view", 10, 1, "a.b.c", "x", 5.0, 3, "s3"),
    ]
]


def add_file(bucket, name, lines, mtime=1_000):
    path = bucket / "topics/t/year=2025/month=01/day=20/hour=12" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines)
    )
    os.utime(path, (mtime, mtime))


def stop(*_, **__):
    raise OSError("stopped")


def contents(warehouse):
    tables = (
        warehouse.users,
        warehouse.products,
        warehouse.categories,
        warehouse.dates,
        warehouse.facts,
    )
    return [collect_sorted_rows(table.read()) for table in tables]


def test_load_recovers_from_failure_between_dimensions_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    events_df = make_df(
        spark,
        "shop_events",
        (event(seq, **row) for seq, row in enumerate(MONDAY_EVENTS)),
    )
    baseline = Warehouse(spark, str(tmp_path / "a"))
    interrupted = Warehouse(spark, str(tmp_path / "b"))
    baseline.load_hours(events_df)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(interrupted.categories, "append", stop)
        interrupted.load_hours(events_df)
    assert interrupted.facts.read().isEmpty()
    for _ in range(2):
        interrupted.load_hours(events_df)
        assert contents(interrupted) == contents(baseline)


def test_orphan_fact_is_reported_as_foreign_key_violation(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_hours(make_df(spark, "shop_events", [event(1)]))
    orphan_overrides = {
        "ingest_seq": lit(2),
        "product_id": lit(99),
        "category_id": lit(None),
    }
    warehouse.facts.append(warehouse.facts.read().withColumns(orphan_overrides))
    assert collect_sorted_rows(warehouse.foreign_key_violations()) == [
        (2, "product_id", "99")
    ]


def test_record_hash_is_sha256_of_product_time_and_user(spark):
    row = event(
        1, product_id=1005073, event_time="2019-10-01 00:00:00 UTC", user_id=530834332
    )
    digest = make_df(spark, "shop_events", [row]).select(record_hash()).first()[0]
    assert digest == "41205ea6b07b4f848232ab3d737dcfe4d0531558e2cd764169dd8d87826c1552"
