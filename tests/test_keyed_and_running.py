"""Test that skew-aware operators match their naive equivalents and distribute hot keys across partitions."""

from itertools import accumulate, groupby
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from clickmill.operators import keyed, running
from tests.builders import make_df
from tests.comparison import sort_rows, collect_sorted_rows

KEYED_VALUES = st.lists(
    st.tuples(
        st.sampled_from([None, "", "hot", "hot", "hot", "cold"]),
        st.none() | st.integers(-5, 5),
    ),
    min_size=20,
    max_size=60,
)
KEYED_VALUES_SCHEMA = "id long, key string, value long"


def add_row_ids(pairs):
    return [(index, key, value) for index, (key, value) in enumerate(pairs)]


def brute_force_running(rows, combine, key_fn):
    def combine_non_null(acc, value):
        return value if acc is None else acc if value is None else combine([acc, value])

    result = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (key_fn(row), row[0])), key_fn
    ):
        group = list(group)
        result += [
            (*row, total)
            for row, total in zip(
                group, accumulate((row[2] for row in group), combine_non_null)
            )
        ]
    return sort_rows(result)


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "global"])
@pytest.mark.parametrize(
    "operator, combine", [(running.running_sum, sum), (running.running_max, max)]
)
@given(pairs=KEYED_VALUES)
def test_running_aggregates_match_brute_force(
    spark, uncoalesced, operator, combine, keys, pairs
):
    rows = add_row_ids(pairs)
    with patch.object(running, "HOT_KEY_ROWS", 6):
        result_df = operator(
            make_df(spark, KEYED_VALUES_SCHEMA, rows),
            "total",
            col("value"),
            order=["id"],
            keys=keys,
        )
    assert collect_sorted_rows(result_df) == brute_force_running(
        rows, combine, lambda row: repr(row[1]) if keys else ""
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@given(pairs=KEYED_VALUES)
def test_salted_lookup_matches_unsalted_join(spark, without_broadcasts, how, pairs):
    df = make_df(spark, KEYED_VALUES_SCHEMA, add_row_ids(pairs))
    lookup_df = make_df(
        spark,
        "key string, label string",
        [("hot", "H"), ("", "E"), (None, "N"), ("unused", "U")],
    )
    with patch.object(keyed, "ROWS_PER_PIECE", 3):
        joined_df = keyed.lookup_join(df, lookup_df, ["key"], spread_by="id", how=how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_exceeding_hot_key_limit_preserves_all_rows(spark, without_broadcasts):
    df = spark.range(9_000).withColumn("key", col("id") % 3)
    lookup_df = spark.range(3).select(col("id").alias("key"), lit("x").alias("label"))
    with patch.object(keyed, "MAX_HOT_KEYS", 1), patch.object(
        running, "HOT_KEY_ROWS", 10
    ):
        joined_df = keyed.lookup_join(
            df, lookup_df, ["key"], spread_by="id", how="inner"
        )
        numbered_df = running.running_sum(
            joined_df, "place", lit(1), order=["id"], keys=["key"]
        )
    assert collect_sorted_rows(numbered_df.select("id", "place")) == [
        (i, i // 3 + 1) for i in range(9_000)
    ]


def test_lookup_matches_hot_keys_across_int_and_long_types(spark, without_broadcasts):
    df = spark.range(5_000).withColumn("key", lit(7).cast("long"))
    lookup_df = make_df(spark, "key int, label string", [(7, "seven")])
    assert (
        keyed.lookup_join(df, lookup_df, ["key"], spread_by="id", how="inner").count()
        == 5_000
    )


def test_hot_key_is_distributed_across_partitions(
    spark, without_broadcasts, uncoalesced
):
    df = spark.range(400_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(400_000).select(
        col("id").alias("key"), lit("x").alias("label")
    )
    assert largest_partition_fraction(df.join(lookup_df, "key", "left")) > 0.5
    assert (
        largest_partition_fraction(
            keyed.lookup_join(df, lookup_df, ["key"], spread_by="id")
        )
        < 0.2
    )
    numbered_df = running.running_sum(df, "place", lit(1), order=["id"], keys=["key"])
    assert largest_partition_fraction(numbered_df.filter("place > 0")) < 0.2


def test_sequence_ids_increase_in_sort_order(spark, uncoalesced):
    df = spark.range(1_000).withColumn("turn", xxhash64("id"))
    seq_ids = [
        seq_id
        for _, seq_id in collect_sorted_rows(
            running.with_sequence_id(df, "serial", ["turn"], 50).drop("id")
        )
    ]
    assert seq_ids[0] == 50 and seq_ids == sorted(set(seq_ids))


def test_first_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        KEYED_VALUES_SCHEMA,
        [(2, "a", 5), (1, "a", None), (4, None, 1), (3, None, 2)],
    )
    assert collect_sorted_rows(keyed.first_per_key(df, ["key"], "id")) == [
        (1, "a", None),
        (3, None, 2),
    ]
