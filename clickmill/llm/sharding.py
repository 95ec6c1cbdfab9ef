"""Sharding that preserves the corpus's source distribution, using proportional stratified interleaving.

The rows of each source are ranked in a seeded random order. Dividing the rank by the source's size spreads
every source evenly between 0 and 1, so when sorted by this fractional rank, any contiguous range of rows has
the source distribution of the whole corpus. That ordering is split into shards. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, sequence, struct

from clickmill.llm import ranks


def assign_shards(
    df: DataFrame,
    num_shards: int,
    stratum_col: str = "source",
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (the row's position in its shard, consecutive from 0).

    Shard sizes differ by at most one row, and the result does not depend on partitioning.
    Null is treated as its own stratum. Rows with duplicate keys, including null, get distinct slots,
    ordered by their other atomic columns. Text is never parsed, and all columns pass through except
    existing ``shard`` or ``slot`` columns, which are replaced. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    randomized = df.select(
        struct("*").alias("row"),
        struct(col(stratum_col).alias("name")).alias("stratum"),
        ranks.hash_to_fraction(seed, key_col).alias("fraction"),
    )
    stratum_buckets = ranks.compute_bucket_counts(randomized, ["stratum"])
    ranked = ranks.with_rank(
        randomized, stratum_buckets, ["stratum"], ranks.tie_breakers(df, "row")
    )
    interleaved = ranked.select("row", "stratum", _fractional_rank(seed))

    # Fractional ranks can be derived from the stratum sizes, so counting them avoids another scan of the input.
    all_ranks = explode(sequence("first_rank", col("first_rank") + col("count") - 1))
    fractions = (
        stratum_buckets.repartition("stratum", "stretch")
        .withColumn("rank", all_ranks)
        .select(_fractional_rank(seed))
    )
    global_buckets = broadcast(ranks.compute_bucket_counts(fractions, []))
    ordered = ranks.with_rank(interleaved, global_buckets, [], ["stratum"])

    shard = expr(f"rank * {num_shards:d} DIV total")
    first_rank = expr(f"(shard * total + {num_shards - 1:d}) DIV {num_shards:d}")
    sharded_row = (
        col("row")
        .withField("shard", col("shard").cast("int"))
        .withField("slot", col("rank") - first_rank)
    )
    return (
        ordered.withColumn("shard", shard)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by ``shard``, with each file sorted by ``slot``.

    Each file holds contiguous slot ranges, so it also preserves the source distribution. Fails if ``path`` exists.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _fractional_rank(seed: int) -> Column:
    """Scale ranks to [0, 1), with a per-stratum random offset so small strata do not cluster at the midpoint."""
    return (
        (col("rank") + ranks.hash_to_fraction(seed, "stratum")) / col("total")
    ).alias("fraction")
