"""Test physical plan properties that determine whether queries scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from clickmill.operators import keyed, refine, star
from clickmill.queries import features, quality, telemetry, validation, warehouse
from clickmill.sources.datasets import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of(spark, odd_dir, without_broadcasts, monkeypatch):
    """Capture the physical plans of a query's intermediate writes and result, planned as if the tables were large."""
    dfs, original_write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: dfs.append(self._df) or original_write(self, path),
    )

    def capture_plans(query):
        dfs.append(query(spark, odd_dir))
        return "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)

    return capture_plans


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "query",
    [
        validation.validation_error_report,
        validation.envelope_decode,
        warehouse.session_metrics,
        warehouse.user_session_summary,
        warehouse.category_performance,
        warehouse.star_join,
        warehouse.cart_conversion,
        quality.silver_load_metrics,
        quality.duplicate_audit,
        features.feature_replay,
        features.online_feature_lookup,
        features.point_in_time_features,
        telemetry.histogram_quantiles,
        telemetry.cpu_alert_episodes,
    ],
)
def test_plans_avoid_python_udfs_cartesian_joins_and_single_partitions(plans_of, query):
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plans_of(query))


@pytest.mark.parametrize(
    "query, pattern, most",
    [
        (warehouse.star_join, r"hashpartitioning\(user_session", 0),
        # Both runs shuffle full rows once and session columns once; the second also shuffles the stored keys.
        (warehouse.gold_load, r"hashpartitioning\(product_id#\w+, event_time", 5),
        (features.feature_replay, r"FileScan parquet \[[^\]]*event_time", 2),
        (quality.late_event_audit, "rangepartitioning", 0),
    ],
)
def test_plans_avoid_redundant_event_scans_and_shuffles(plans_of, query, pattern, most):
    assert len(re.findall(pattern, plans_of(query))) == most


def test_scans_prune_columns_and_push_down_validation_filters(spark, odd_dir, plan_of):
    plan = plan_of(warehouse.user_session_summary(spark, odd_dir))
    assert get_scanned_columns(plan) == {
        "ingest_seq",
        "event_time",
        "event_type",
        "product_id",
        "user_id",
        "user_session",
    }
    assert re.search(r"PushedFilters: .*Not\(EqualTo\(user_id,0\)\)", plan)


def test_partial_deduplication_runs_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(
        star.product_dimension(
            refine.filter_accepted_events(read_table(spark, odd_dir, "shop_events"))
        )
    )
    assert re.search(
        r"row_number\(\), 1, Partial.*hashpartitioning\(product_id", plan, re.DOTALL
    )


def test_validation_parses_each_message_once(spark, odd_dir, plan_of):
    assert (
        plan_of(validation.validation_error_report(spark, odd_dir)).count("parseJson")
        == 1
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, sample_dir):
    events_df = read_table(spark, sample_dir, "shop_events")
    assert keyed.fits_broadcast(events_df)
    assert not keyed.fits_broadcast(spark.range(10**9))
