"""Quantile estimation for cumulative histograms stored as arrays of ``(bound, count)`` buckets."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_sort,
    coalesce,
    concat,
    forall,
    get,
    greatest,
    isnan,
    lit,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from clickmill.functions.documents import bind


def bucket(bound: Column, count: Column) -> Column:
    """Build a bucket struct from an inclusive upper ``bound`` and a cumulative ``count``."""
    return struct(
        bound.cast("double").alias("bound"), count.cast("double").alias("count")
    )


def normalize_buckets(bounds: Column, counts: Column) -> Column:
    """Sort buckets by ascending bound, sum the counts of duplicate bounds and make counts non-decreasing.

    Returns null if the arrays are empty, differ in length, or contain a null or NaN.
    """

    def merge_buckets(raw_buckets: Column) -> Column:
        def sum_counts(bound: Column) -> Column:
            matching = F.filter(raw_buckets, lambda item: item["bound"] == bound)
            return aggregate(matching, lit(0.0), lambda acc, item: acc + item["count"])

        def append_bucket(acc: Column, bound: Column) -> Column:
            previous_count = try_element_at(acc, lit(-1))["count"]
            return array_append(
                acc, bucket(bound, greatest(sum_counts(bound), previous_count))
            )

        # Adding zero normalizes -0.0 to 0.0, so the two deduplicate to a single bound.
        sorted_bounds = array_sort(
            array_distinct(transform(bounds, lambda bound: bound + 0.0))
        )
        return aggregate(
            sorted_bounds,
            array().cast("array<struct<bound:double,count:double>>"),
            append_bucket,
        )

    all_numeric = forall(
        concat(bounds, counts), lambda item: item.isNotNull() & ~isnan(item)
    )
    is_valid = (size(bounds) > 0) & (size(bounds) == size(counts)) & all_numeric
    return when(is_valid, bind(zip_with(bounds, counts, bucket), merge_buckets))


def bucket_quantile(buckets: Column, q: float) -> Column:
    """Estimate the ``q`` quantile from normalized buckets, interpolating linearly within a bucket.

    Returns NaN if there are no observations, no +Inf bucket or fewer than two buckets. A quantile in the
    +Inf bucket is reported as the highest finite bound. Returns -Inf for ``q < 0`` and +Inf for ``q > 1``.
    """
    if not 0 <= q <= 1:
        return when(
            buckets.isNotNull(),
            math.nan if math.isnan(q) else math.copysign(math.inf, q),
        )

    last_bucket = try_element_at(buckets, lit(-1))
    rank = last_bucket["count"] * q

    def interpolate(index: Column) -> Column:
        current = get(buckets, index)
        previous = coalesce(get(buckets, index - 1), bucket(lit(0), lit(0)))
        fraction = try_divide(
            rank - previous["count"], current["count"] - previous["count"]
        )
        estimate = previous["bound"] + (
            current["bound"] - previous["bound"]
        ) * coalesce(fraction, lit(math.nan))
        return (
            when(index >= size(buckets) - 1, try_element_at(buckets, lit(-2))["bound"])
            .when((index == 0) & (current["bound"] <= 0), current["bound"])
            .otherwise(estimate)
        )

    is_undefined = (
        (size(buckets) < 2)
        | (last_bucket["bound"] != math.inf)
        | (last_bucket["count"] == 0)
    )
    bucket_index = size(F.filter(buckets, lambda item: item["count"] < rank))
    return when(
        buckets.isNotNull(),
        when(is_undefined, math.nan).otherwise(bind(bucket_index, interpolate)),
    )
