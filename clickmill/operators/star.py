"""The star schema: four dimension tables around the event fact table, and the views built on them.

Dimension rows take their attributes from each key's first event and are never updated (SCD Type 0).
The builders take timestamped events and ``order``, the sort columns that determine the first event.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    unix_seconds,
    when,
)

from clickmill.functions import events as rules
from clickmill.functions import times
from clickmill.operators.keyed import first_per_key, lookup_join
from clickmill.runtime import materialize
from clickmill.schemas import CATEGORY_LEVELS_SCHEMA, DIM_CATEGORY_SCHEMA

ARRIVAL_ORDER = ("ingest_seq",)


def build_user_dimension(events: DataFrame) -> DataFrame:
    """Return the distinct user IDs in the events."""
    return events.select("user_id").distinct()


def product_dimension(
    events: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return each product's brand, price rounded to cents and price tier. The tier uses the unrounded price."""
    price = col("price")
    first_events = _first_event_per_key(events, "product_id", order)
    return first_events.select(
        "product_id",
        "brand",
        rules.round_to_cents(price).alias("price"),
        rules.price_tier(price).alias("price_tier"),
    )


def category_dimension(
    events: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the category code and its first three levels for each category ID."""
    first_events = _first_event_per_key(events, "category_id", order)
    return first_events.withColumns(
        rules.split_category_levels("category_code")
    ).select(DIM_CATEGORY_SCHEMA.names)


def date_dimension(
    events: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return one row per event date. ``event_hour`` reflects only the first event to arrive for that date."""
    sort_key = struct(*order) if len(order) > 1 else order[0]
    return (
        events.groupBy(times.utc_date("event_timestamp").alias("event_date"))
        .agg(times.utc_hour(min_by("event_timestamp", sort_key)).alias("event_hour"))
        .withColumn("day_of_week", times.day_name("event_date"))
    )


def _first_event_per_key(
    events: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    return first_per_key(events.filter(isnotnull(key)), [key], *order)


def star_join(
    facts: DataFrame, products: DataFrame, categories: DataFrame, dates: DataFrame
) -> DataFrame:
    """Inner join facts to the date, category and product dimensions. Facts without a category are dropped."""
    wide_facts = facts
    for key, dimension in {
        "event_date": dates,
        "category_id": categories,
        "product_id": products,
    }.items():
        wide_facts = lookup_join(
            wide_facts,
            dimension,
            [key],
            spread_by="ingest_seq",
            how="inner",
            counted=facts,
        )
    return wide_facts


def user_session_summary(facts: DataFrame) -> DataFrame:
    """Aggregate event count, time range and distinct products per user and session, across all event types."""
    return facts.groupBy("user_id", "user_session").agg(
        count("*").alias("event_count"),
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        count_distinct("product_id").alias("unique_products_viewed"),
    )


def category_performance(
    facts: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate event count (all types), distinct users and event-weighted mean product price by category levels.

    Facts are pre-aggregated into counts per category and product, and distinct users per category,
    so no join or shuffle processes the full fact table.
    """
    facts = facts.filter(isnotnull("category_id"))
    counts = facts.groupBy("category_id", "product_id").agg(count("*").alias("events"))
    with_prices = lookup_join(
        counts,
        products.select("product_id", "price"),
        ["product_id"],
        "category_id",
        "inner",
    )
    totals = with_prices.groupBy("category_id").agg(
        F.sum("events").alias("events"),
        F.sum(when(isnotnull("price"), col("events"))).alias("priced_events"),
        F.sum(col("price") * col("events")).alias("price_total"),
    )
    category_users = facts.select("category_id", "user_id").distinct()
    partial_aggregates = totals.unionByName(category_users, allowMissingColumns=True)
    return (
        lookup_join(
            partial_aggregates,
            categories.drop("category_code"),
            ["category_id"],
            "user_id",
            "inner",
        )
        .groupBy(CATEGORY_LEVELS_SCHEMA.names)
        .agg(
            F.sum("events").alias("view_count"),
            count_distinct("user_id").alias("unique_users"),
            (F.sum("price_total").cast("double") / F.sum("priced_events")).alias(
                "avg_price"
            ),
        )
    )


def foreign_key_violations(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per fact and non-null foreign key that is missing from its dimension.

    ``dimensions`` maps key column names to dimension tables. Only distinct keys are checked against
    the dimensions. The missing keys, normally few, are then joined back to the facts.
    """

    def build_key_columns(key: str) -> list[Column]:
        return [lit(key).alias("key_name"), col(key).cast("string").alias("key_value")]

    missing_per_dimension = (
        facts.select(key)
        .dropna()
        .distinct()
        .join(dimension, key, "left_anti")
        .select(build_key_columns(key))
        for key, dimension in dimensions.items()
    )
    missing_keys = materialize(reduce(DataFrame.unionByName, missing_per_dimension))
    fact_keys = facts.select(
        "ingest_seq",
        inline(array(*(struct(build_key_columns(key)) for key in dimensions))),
    )
    violations = lookup_join(
        fact_keys,
        missing_keys,
        ["key_name", "key_value"],
        spread_by="ingest_seq",
        how="inner",
    )
    return violations.select("ingest_seq", "key_name", "key_value")


def cart_conversion(facts: DataFrame) -> DataFrame:
    """For each session and carted product, find the first purchase, if any, at or after the first cart event."""
    keys = ["user_session", "product_id"]
    session_events = facts.filter(isnotnull("user_session"))
    carts = (
        session_events.filter(col("event_type") == "cart")
        .groupBy(keys)
        .agg(
            count("*").alias("cart_events"),
            F.min("event_timestamp").alias("first_cart_at"),
        )
    )
    purchases = session_events.filter(col("event_type") == "purchase").select(
        *keys, "event_timestamp", "ingest_seq"
    )
    conversions = (
        lookup_join(purchases, carts, keys, spread_by="ingest_seq", how="inner")
        .filter(col("event_timestamp") >= col("first_cart_at"))
        .groupBy(keys)
        .agg(F.min("event_timestamp").alias("purchased_at"))
    )
    seconds_to_purchase = unix_seconds("purchased_at") - unix_seconds("first_cart_at")
    return carts.join(conversions, keys, "left").withColumn(
        "seconds_to_purchase", seconds_to_purchase
    )
