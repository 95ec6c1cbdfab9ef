"""Tests for queries with approximate or nondeterministic results, such as counts that depend on batch boundaries."""

import json
import math
from collections import Counter
from itertools import pairwise

import pytest

from clickmill.queries import (
    end_to_end,
    end_to_end_sql,
    features,
    features_sql,
    quality,
    quality_sql,
    shared_sql,
    telemetry,
    telemetry_sql,
    warehouse,
    warehouse_sql,
)
from clickmill.schemas import EVENT_FIELDS
from tests.comparison import (
    assert_matches_sql,
    sort_rows,
    open_tables,
    collect_sorted_rows,
)

ONLINE_STORES = {
    features.stream_online_upsert: features_sql.ONLINE_STORE_AFTER_STREAM,
    end_to_end.raw_to_online_features: end_to_end_sql.ONLINE_STORE_FROM_MESSAGES,
}


def test_gold_load_writes_facts_with_ids_increasing_in_load_order(spark, data_dir):
    tables = open_tables(data_dir)
    facts_df = warehouse.gold_load(spark, data_dir)
    assert_matches_sql(
        facts_df.drop("event_id"), tables, warehouse_sql.FACTS_FROM_HOURLY_LOADS
    )
    load_hour_by_seq = dict(
        tables.sql(
            f"SELECT ingest_seq, load_hour FROM {shared_sql.HOURLY_EVENTS}"
        ).fetchall()
    )
    sorted_rows = collect_sorted_rows(facts_df.select("event_id", "ingest_seq"))
    assert sorted_rows[0][0] > 0
    for (prev_id, prev_seq), (next_id, next_seq) in pairwise(sorted_rows):
        assert (
            prev_id < next_id
            and load_hour_by_seq[prev_seq] <= load_hour_by_seq[next_seq]
        )


@pytest.mark.parametrize("query", ONLINE_STORES)
def test_online_store_holds_each_pairs_newest_row(spark, data_dir, query):
    tables = open_tables(data_dir)
    statement = ONLINE_STORES[query]
    store_df = query(spark, data_dir)
    assert_matches_sql(
        store_df.drop("activity_count"),
        tables,
        f"SELECT * EXCLUDE activity_count FROM ({statement})",
    )
    columns = ["user_id", "product_id", "message_id", "activity_count"]
    bounds = sort_rows(tables.sql(statement).select(*columns).fetchall())
    for (*_, message_id, count), (*_, bound) in zip(
        collect_sorted_rows(store_df.select(columns)), bounds, strict=True
    ):
        assert count == bound if message_id is None else 1 <= count <= bound


def test_raw_to_warehouse_records_message_counts_by_outcome(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(end_to_end, "work_folder", lambda *_: str(tmp_path))
    end_to_end.raw_to_warehouse(spark, odd_dir)
    expected_sql = f"SELECT outcome, count(*) AS count FROM ({end_to_end_sql.OUTCOME_PER_MESSAGE}) GROUP BY ALL"
    outcomes_df = spark.read.parquet(str(tmp_path / "warehouse" / "outcomes")).drop(
        "batch"
    )
    assert_matches_sql(outcomes_df, open_tables(odd_dir), expected_sql)


def test_late_dedup_keeps_each_on_time_event_exactly_once(spark, data_dir):
    events = open_tables(data_dir).sql(features_sql.EVENTS_AND_TIMELINESS).fetchall()
    row_counts = Counter(
        collect_sorted_rows(features.stream_late_dedup(spark, data_dir))
    )
    assert set(row_counts.values()) == {1}
    assert (
        {row[:-1] for row in events if row[-1]}
        <= set(row_counts)
        <= {row[:-1] for row in events}
    )


@pytest.mark.parametrize(
    "query, statement, exact_columns",
    [
        (quality.approx_category_users, quality_sql.EXACT_CATEGORY_USERS, 4),
        (
            quality.approx_running_uniques,
            quality_sql.EXACT_CUMULATIVE_DISTINCT_COUNTS,
            2,
        ),
    ],
    ids=["per_category", "to_date"],
)
def test_distinct_counts_are_within_five_percent(
    spark, data_dir, query, statement, exact_columns
):
    exact_rows = sort_rows(open_tables(data_dir).sql(statement).fetchall())
    for estimated, exact in zip(
        collect_sorted_rows(query(spark, data_dir)), exact_rows, strict=True
    ):
        assert estimated[:exact_columns] == exact[:exact_columns]
        assert estimated[exact_columns:] == pytest.approx(
            exact[exact_columns:], rel=0.05
        )


def test_latency_estimates_are_within_half_a_percentile(spark, data_dir):
    quantile_bounds = sort_rows(
        open_tables(data_dir).sql(telemetry_sql.LATENCY_QUANTILE_BOUNDS).fetchall()
    )
    estimates = collect_sorted_rows(telemetry.approx_latency_quantiles(spark, data_dir))
    for estimated, (*operation, lower_bounds, upper_bounds) in zip(
        estimates, quantile_bounds, strict=True
    ):
        assert list(estimated[:3]) == operation
        for value, lower, upper in zip(
            estimated[3:], lower_bounds, upper_bounds, strict=True
        ):
            assert lower <= value <= upper or math.isclose(value, upper)
