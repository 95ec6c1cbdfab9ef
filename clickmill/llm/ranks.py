"""Exact ranking within groups of any size, using only DataFrame operations.

Rows are ranked by a ``fraction`` column that is uniformly distributed between 0 and 1, so equal-width
buckets are balanced. Each bucket is ranked independently and then offset by the row count of the
preceding buckets. No task has to process a whole group, and no sampling is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

_BUCKETS_PER_PARTITION = 16


def hash_to_fraction(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), *cols), 11) / float(
        1 << 53
    )


def tie_breakers(df: DataFrame, struct_col: str) -> list[Column]:
    """Return the atomic, non-variant columns of ``df`` as fields of ``struct_col``, so retries sort identically."""
    atomic_cols = (
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    return [
        col(struct_col)[name]
        for name in atomic_cols
        if df.schema[name].dataType != VariantType()
    ]


def compute_bucket_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row ``count``, ``first_rank`` and group ``total`` for each group and bucket (``stretch``)."""
    group_window = Window.partitionBy(*keys)
    counts = _with_bucket(df).groupBy(*keys, "stretch").count()
    first_rank = F.sum("count").over(group_window.orderBy("stretch")) - col("count")
    return counts.withColumns(
        {"first_rank": first_rank, "total": F.sum("count").over(group_window)}
    )


def with_rank(
    df: DataFrame,
    bucket_counts: DataFrame,
    keys: Sequence[str],
    tie_cols: Sequence[Column | str],
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group and the group's ``total`` row count."""
    local_rank = (
        row_number().over(
            Window.partitionBy(*keys, "stretch").orderBy("fraction", *tie_cols)
        )
        - 1
    )
    ranked = (
        _with_bucket(df)
        .withColumn("rank", local_rank)
        .join(bucket_counts.drop("count"), [*keys, "stretch"])
    )
    return ranked.withColumn("rank", col("first_rank") + col("rank")).drop(
        "stretch", "first_rank"
    )


def _with_bucket(df: DataFrame) -> DataFrame:
    num_buckets = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.withColumn("stretch", floor(col("fraction") * num_buckets))
