"""Keyed operations that handle data skew from hot keys, such as a crawler's session."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Maximum number of keys treated as hot. Any key beyond this limit holds under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4_096
# Target rows per salt bucket for a hot join key. Buckets grow larger once a key reaches MAX_SALT_BUCKETS.
ROWS_PER_PIECE = 1_000
MAX_SALT_BUCKETS = 32_768


def with_expensive_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column while preventing Catalyst from inlining its expensive expression into downstream filters."""
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row for each key according to ``order``.

    Spark plans this as a window group limit on both sides of the shuffle. Each task emits one row
    per key, so hot keys are reduced before they are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For stored tables, it is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return ``key_hash`` and ``count`` for up to MAX_HOT_KEYS keys with more than ``threshold`` rows."""
    return _top_hot_keys(
        rows.groupBy(xxhash64(*keys).alias("key_hash")).count(), threshold
    )


def _top_hot_keys(counts: DataFrame, threshold: int) -> DataFrame:
    return (
        counts.filter(col("count") > threshold)
        .orderBy(desc("count"), "key_hash")
        .limit(MAX_HOT_KEYS)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    counted: DataFrame | None = None,
    row_count: str | None = None,
) -> DataFrame:
    """Left or inner join ``rows`` to ``lookup``, which must have one row per join key.

    The lookup is broadcast if it is small enough. Otherwise, hot keys are salted with the hash of
    ``spread_by`` and their lookup rows are replicated for each salt bucket. Hot keys are detected
    from ``row_count``, if given: a lookup column holding each key's row count. Without it, keys are
    counted in ``rows``, or in ``counted``, an optional cheaper source with a similar key distribution.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or inner join, not {how!r}")
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)

    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    if row_count:
        hot_keys = _top_hot_keys(
            lookup.select(key_hash.alias("key_hash"), col(row_count).alias("count")),
            ROWS_PER_PIECE,
        )
    else:
        hot_keys = find_hot_keys(
            rows if counted is None else counted, keys, ROWS_PER_PIECE
        )
    buckets_per_hot_key = least(
        ceil(col("count") / ROWS_PER_PIECE), lit(MAX_SALT_BUCKETS)
    )
    hot_keys = broadcast(
        hot_keys.select("key_hash", buckets_per_hot_key.alias("_pieces"))
    )
    num_buckets = coalesce("_pieces", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.withColumn("key_hash", key_hash).join(
            hot_keys, "key_hash", "left"
        )
        return with_bucket_counts.withColumn("_piece", salt).drop("key_hash", "_pieces")

    salted_rows = with_salt(rows, pmod(xxhash64(spread_by), num_buckets))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_piece"], how).drop("_piece")


def prune_to_keys(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large table to a small batch's keys with a broadcast semi join, to avoid shuffling all of it.

    If the table is small or the keys are too large to broadcast, the table is returned unfiltered,
    so the result must still be joined to ``batch``.
    """
    batch_keys = batch.select(*keys)
    if not fits_broadcast(table) and fits_broadcast(batch_keys):
        return table.join(broadcast(batch_keys.distinct()), list(keys), "left_semi")
    return table
