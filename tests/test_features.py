from unittest.mock import patch

import pytest
from pyspark.sql.functions import isnotnull

from clickmill.operators import lookups, running
from clickmill.operators.features import derive_features
from clickmill.queries import features, features_sql
from clickmill.stores.features import FeatureHistory, OnlineStore
from tests.builders import at, event, feature, make_df, plain, make_request
from tests.comparison import assert_matches_sql, open_tables, collect_sorted_rows


def test_activity_count_includes_incomplete_events_but_excludes_invalid_timestamps(
    spark,
):
    events = [
        event(1, event_type="PURCHASE", price=None),
        event(2, category_code="garden"),
        event(3, brand="  "),
        event(4, category_code="null.saw"),
        event(5, event_time="yesterday"),
    ]
    assert collect_sorted_rows(
        derive_features(make_df(spark, "shop_events", events), "ingest_seq")
    ) == [
        (
            1,
            plain(at(hours=9)),
            2**33,
            10,
            "s1",
            0.0,
            "acme",
            "garden",
            "tools.saw",
            1,
            4,
            1,
        )
    ]


def test_backfill_is_idempotent(spark, tmp_path):
    history = FeatureHistory(spark, str(tmp_path))
    for _ in range(2):
        history.backfill(make_df(spark, "shop_events", [event(1), event(2)]))
    assert collect_sorted_rows(
        history.read().select("feature_seq", isnotnull("created_timestamp"))
    ) == [(1, True), (2, True)]


def test_point_in_time_lookup_ttl_bounds_are_inclusive(spark):
    history_df = make_df(
        spark,
        "feature_history",
        [feature(1), feature(2, brand=None), feature(3, at(days=5))],
    )
    request_times = [at(microseconds=-1), at(), at(days=1), at(days=1, microseconds=1)]
    requests_df = make_df(
        spark,
        "prediction_requests",
        (make_request(i, ts) for i, ts in enumerate(request_times)),
    )
    result_df = lookups.point_in_time_lookup(requests_df, history_df).select(
        "request_id", "feature_seq", "brand"
    )
    assert collect_sorted_rows(result_df) == [
        (0, None, None),
        (1, 2, None),
        (2, 2, None),
        (3, None, None),
    ]


def test_late_arriving_row_does_not_replace_newer_row(spark):
    history_df = make_df(
        spark,
        "feature_history",
        [feature(1, at(hours=2)), feature(2, at(hours=1), stored=at(hours=3))],
    )
    requests_df = make_df(
        spark,
        "prediction_requests",
        [make_request(1, at(hours=1)), make_request(2, at(hours=4))],
    )
    assert collect_sorted_rows(
        lookups.as_served_lookup(requests_df, history_df).select(
            "request_id", "feature_seq"
        )
    ) == [(1, None), (2, 1)]


@pytest.mark.parametrize(
    "query, statement",
    [
        (features.point_in_time_features, features_sql.FEATURES_AT_REQUEST_TIME),
        (features.feature_coverage, features_sql.COVERAGE_PER_DAY),
    ],
    ids=["by_event_time", "by_storage_time"],
)
def test_as_of_lookups_are_exact_for_hot_keys(
    spark, odd_dir, without_broadcasts, uncoalesced, query, statement
):
    with patch.object(running, "HOT_KEY_ROWS", 15):
        assert_matches_sql(query(spark, odd_dir), open_tables(odd_dir), statement)


@pytest.mark.parametrize(
    "query, statement",
    [
        (features.online_feature_lookup, features_sql.LATEST_FEATURES_PER_REQUEST),
        (features.point_in_time_features, features_sql.FEATURES_AT_REQUEST_TIME),
        (features.stream_live_lookup, features_sql.FEATURES_AS_SERVED),
    ],
    ids=["newest", "by_event_time", "live"],
)
def test_pruning_history_to_requested_keys_preserves_results(
    spark, sample_dir, small_broadcasts, query, statement
):
    assert_matches_sql(query(spark, sample_dir), open_tables(sample_dir), statement)


def test_upsert_prefers_streamed_row_over_history_on_timestamp_tie(spark, tmp_path):
    online_store = OnlineStore(spark, str(tmp_path))
    online_store.upsert(
        make_df(spark, "feature_history", [feature(1), feature(2, at(days=-1))]),
        streamed=True,
    )
    online_store.upsert(make_df(spark, "feature_history", [feature(9)]))
    assert collect_sorted_rows(
        online_store.read().select("feature_seq", "streamed")
    ) == [(1, True)]


def test_incremental_materialization_resumes_and_matches_single_run(spark, tmp_path):
    rows = [
        feature(1, at(hours=-24), stored=at(minutes=10), user_id=1),
        feature(2, at(hours=-23), stored=at(minutes=10), user_id=2),
        feature(3, at(minutes=70), user_id=3),
        feature(4, at(minutes=80), stored=at(hours=2), user_id=3),
        feature(5, at(hours=2), stored=at(minutes=30), user_id=5),
    ]
    history = FeatureHistory(spark, str(tmp_path / "history"))
    history.append(make_df(spark, "feature_history", rows))
    for minutes in (30, 60, 60, 150, 180, 100):
        OnlineStore(spark, str(tmp_path / "hourly")).materialize(
            history.read(), until=at(minutes=minutes)
        )
    OnlineStore(spark, str(tmp_path / "at_once")).materialize(
        history.read(), until=at(hours=3)
    )
    for name in ("hourly", "at_once"):
        online_store = OnlineStore(spark, str(tmp_path / name))
        assert online_store.materialized_through() == at(hours=3)
        assert collect_sorted_rows(
            online_store.read().select("feature_seq", "materialized_at")
        ) == [
            (2, plain(at(hours=1))),
            (3, plain(at(hours=2))),
            (5, plain(at(hours=3))),
        ]


def test_history_compaction_keeps_all_batches_in_fewer_directories(spark, tmp_path):
    for batch_id in [*range(7), 0, 6]:
        history = FeatureHistory(spark, str(tmp_path), pack_after=2)
        history.append(
            make_df(spark, "feature_history", [feature(batch_id)]), str(batch_id)
        )
    assert len({path.rpartition("/")[0] for path in history.read().inputFiles()}) == 3
    for df in (history.read(), spark.read.parquet(str(tmp_path))):
        assert collect_sorted_rows(df.select("feature_seq")) == [
            (seq,) for seq in range(7)
        ]


def test_as_served_lookup_skips_history_when_online_rows_predate_requests(
    spark, tmp_path
):
    history = FeatureHistory(spark, str(tmp_path / "history"))
    online_store = OnlineStore(spark, str(tmp_path / "online"))
    features_df = make_df(
        spark,
        "feature_history",
        [feature(1, at(hours=1)), feature(2, at(hours=3), product_id=2)],
    )
    online_store.upsert(features_df)
    requests_df = make_df(
        spark,
        "prediction_requests",
        [make_request(1, at(hours=2)), make_request(2, at(hours=4), product_id=2)],
    )
    with patch.object(history, "read", side_effect=AssertionError):
        result_df = online_store.look_up_as_served(requests_df, history)
    assert collect_sorted_rows(result_df.select("request_id", "feature_seq")) == [
        (1, 1),
        (2, 2),
    ]
