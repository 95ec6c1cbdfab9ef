"""Running sums and maxima over window partitions that are too large for one task.

A window function sends all rows of a key to one task. Here the rows of hot keys, or all rows if there
is no key, are range-partitioned into slices. Each slice is windowed independently and then combined
with the aggregate of the preceding slices. The result matches that of a regular window function.
"""

from collections.abc import Callable, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from clickmill.operators.keyed import find_hot_keys
from clickmill.runtime import materialize

# Keys with more rows than this are range-partitioned into slices.
HOT_KEY_ROWS = 20_000

Aggregate = Callable[[str], Column]
Combine = Callable[[Column, Column], Column]


def running_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``value`` per key, including the current row."""
    return _with_running_aggregate(
        rows.withColumn(name, value), name, keys, order, F.sum, _add_ignoring_nulls
    )


def running_max(
    rows: DataFrame,
    name: str,
    value: Column,
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the cumulative maximum of ``value`` per key, including the current row."""
    return _with_running_aggregate(
        rows.withColumn(name, value), name, keys, order, F.max, greatest
    )


def with_sequence_id(
    rows: DataFrame, name: str, order: Sequence[str], start: int = 1
) -> DataFrame:
    """Add column ``name`` with unique IDs that increase with ``order`` from ``start``. IDs may have gaps."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn(name, monotonically_increasing_id() + start)


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _assign_range_slices(
    rows: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the rows with a ``_slice`` ID that is stable across reads, and the number of partitions to use."""
    spark = rows.sparkSession
    if len(order) == 1 and isinstance(rows.schema[order[0]].dataType, IntegralType):
        # Bucket integers at fixed quantiles, which avoids both a shuffle and materialization.
        num_slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
        bounds = rows.approxQuantile(
            order[0],
            [index / num_slices for index in range(1, num_slices)],
            0.1 / num_slices,
        )
        bucketizer = Bucketizer(
            splits=sorted({-inf, 0.0, *bounds, inf}),
            inputCol="_place",
            outputCol="_slice",
        )
        bucketed = bucketizer.transform(
            rows.withColumn("_place", coalesce(order[0], lit(-inf)))
        )
        return (
            bucketed.withColumn("_slice", col("_slice").cast("int")).drop("_place"),
            num_slices,
        )
    # Range bounds are sampled, so materialize the slices to keep both downstream branches consistent.
    materialized = materialize(
        rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id())
    )
    return materialized, max(
        len(materialized.inputFiles()), spark.sparkContext.defaultParallelism
    )


def _with_running_aggregate(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    order: Sequence[str],
    aggregate: Aggregate,
    combine: Combine,
) -> DataFrame:
    def apply_window(df: DataFrame, *partition_columns: str) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn(name, aggregate(name).over(running_window))

    def apply_sliced_window(df: DataFrame) -> DataFrame:
        slices, num_partitions = _assign_range_slices(df, [*keys, *order])
        join_key = struct("_slice", *keys)
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Small enough to broadcast: at most one row per slice plus one per hot key, regardless of input size.
        totals = slices.groupBy("_slice", *keys).agg(aggregate(name).alias(name))
        prefix_totals = totals.select(
            join_key.alias("_group"),
            aggregate(name).over(preceding_window).alias("_carried"),
        )
        repartitioned = slices.repartitionById(num_partitions, "_slice")
        return (
            apply_window(repartitioned, "_slice", *keys)
            .join(broadcast(prefix_totals), join_key == col("_group"))
            .withColumn(name, combine(col(name), col("_carried")))
            .drop("_slice", "_group", "_carried")
        )

    if not keys:
        return apply_sliced_window(rows)
    hot_key_hashes = [
        row.key_hash for row in find_hot_keys(rows, keys, HOT_KEY_ROWS).collect()
    ]
    if not hot_key_hashes:
        return apply_window(rows, *keys)
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    return apply_window(rows.filter(~is_hot), *keys).unionByName(
        apply_sliced_window(rows.filter(is_hot))
    )
