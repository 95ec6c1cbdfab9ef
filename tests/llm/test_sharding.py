"""Test stratified sharding against a reference global sort."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, row_number, spark_partition_id, struct

from clickmill.llm import queries, ranks, sharding
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    add_passthrough_columns,
)

DOCS_SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents skewed by source: one source has half the rows, one is null, and fifty have one row each."""
    sources = (
        ["hot"] * 1_500
        + ["warm"] * 900
        + [None] * 553
        + [f"tiny{i}" for i in range(50)]
    )
    return make_df(
        spark,
        DOCS_SCHEMA,
        ((doc_id, source, "") for doc_id, source in enumerate(sources)),
    )


def assert_contiguous_and_balanced(assignments, num_shards):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )


def test_order_matches_global_sort_by_fractional_rank(
    skewed, uncoalesced, without_broadcasts
):
    source_window = Window.partitionBy("source")
    rank = (
        row_number().over(source_window.orderBy(ranks.hash_to_fraction(3, "doc_id")))
        - 1
    )
    offset = ranks.hash_to_fraction(3, struct("source"))
    expected = (
        skewed.withColumn("at", (rank + offset) / F.count("*").over(source_window))
        .orderBy("at")
        .collect()
    )
    actual = collect_sorted_rows(
        sharding.assign_shards(skewed.repartition(5), 7, seed=3).select(
            "shard", "slot", "doc_id"
        )
    )
    assert [doc_id for *_, doc_id in actual] == [row.doc_id for row in expected]
    assert_contiguous_and_balanced([row[:2] for row in actual], 7)


def test_shards_preserve_source_proportions_without_partition_skew(skewed, uncoalesced):
    sharded_df = sharding.assign_shards(
        skewed.filter("doc_id < 2953").repartition(4), 8
    )
    source_counts = {"hot": 1_500, "warm": 900, None: 553}
    for source, _, count in collect_sorted_rows(
        sharded_df.groupBy("source", "shard").count()
    ):
        assert abs(count - source_counts[source] / 8) < 2
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                sharded_df.groupBy(spark_partition_id()).agg(F.count("slot"))
            )
        )
        < 750
    )


def test_edge_case_and_duplicate_rows_get_slots_and_round_trip(spark, tmp_path):
    rows = [(7, "a", text) for text in EDGE_CASE_TEXTS] + [(None, None, None)] * 3
    sharded_df = sharding.assign_shards(
        add_passthrough_columns(
            make_df(spark, DOCS_SCHEMA, rows), "Shard", "slot", "stratum"
        ),
        20,
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(
        collect_sorted_rows(stored_df.select("doc_id", "source", "text"))
    ) == Counter(rows) and preserves_passthrough_columns(stored_df)
    assert_contiguous_and_balanced(
        collect_sorted_rows(stored_df.select("shard", "slot")), 20
    )
    resharded_df = sharding.assign_shards(make_df(spark, DOCS_SCHEMA, rows[::-1]), 20)
    assert collect_sorted_rows(
        resharded_df.select("shard", "slot", "text")
    ) == collect_sorted_rows(stored_df.select("shard", "slot", "text"))


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert sharding.assign_shards(make_df(spark, DOCS_SCHEMA, []), 8).isEmpty()
    with pytest.raises(ValueError):
        sharding.assign_shards(make_df(spark, DOCS_SCHEMA, []), 0)


def test_query_assigns_all_documents_without_python_udfs(spark, sample_dir):
    sharded_df = queries.stratified_shards(spark, sample_dir)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    assert_contiguous_and_balanced(
        collect_sorted_rows(sharded_df.select("shard", "slot")), 8
    )
    docs_df = queries.read_table(spark, sample_dir, "documents")
    assert collect_sorted_rows(
        sharded_df.select("doc_id", "size")
    ) == collect_sorted_rows(docs_df.select("doc_id", octet_length("text") + 1))
