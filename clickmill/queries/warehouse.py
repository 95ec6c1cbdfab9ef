"""Queries that refine raw events and build the star schema and its views."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from clickmill.functions import times
from clickmill.operators import refine, star
from clickmill.operators.keyed import lookup_join
from clickmill.runtime import run_concurrently, materialize, work_folder
from clickmill.schemas import CATEGORY_LEVELS_SCHEMA, DIM_PRODUCT_SCHEMA, STRING, record
from clickmill.sources.datasets import read_table
from clickmill.sources.tables import AppendTable
from clickmill.stores.layers import DERIVED_COLUMNS, Silver
from clickmill.stores.warehouse import Warehouse
from clickmill.streaming.replay import split_into_chunks


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, work_folder(spark, "warehouse"))


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected events, recording the first validation rule each one fails."""
    events = _read_events(spark, data_dir)
    quarantine = AppendTable(
        spark,
        work_folder(spark, "quarantine"),
        record(events.schema, reject_reason=STRING),
    )
    quarantine.append(refine.rejected(events))
    return quarantine.read().select(
        "ingest_seq",
        "reject_reason",
        "event_time",
        "event_type",
        "product_id",
        "user_id",
    )


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated events into the silver layer with derived time, price tier, category and session columns."""
    silver = Silver(spark, work_folder(spark, "silver")).load(
        _read_events(spark, data_dir), "all"
    )
    return silver.select(
        "ingest_seq",
        "event_type",
        "user_id",
        "product_id",
        "user_session",
        *DERIVED_COLUMNS.names
    )


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count, start and end times, and price statistics for each session."""
    return refine.session_metrics(
        refine.deduplicate_events(_read_events(spark, data_dir))
    )


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension in two incremental loads, inserting only new users."""
    users = _create_warehouse(spark).users
    for batch in split_into_chunks(_read_events(spark, data_dir), col("ingest_seq"), 2):
        users.insert_absent(
            star.build_user_dimension(refine.filter_accepted_events(batch)), ["user_id"]
        )
    return users.read()


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each product's first event."""
    products = _create_warehouse(spark).products
    products.insert_absent(
        star.product_dimension(
            refine.filter_accepted_events(_read_events(spark, data_dir))
        ),
        ["product_id"],
    )
    return products.read()


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three-level category dimension from each category's first event."""
    categories = _create_warehouse(spark).categories
    categories.insert_absent(
        star.category_dimension(
            refine.filter_accepted_events(_read_events(spark, data_dir))
        ),
        ["category_id"],
    )
    return categories.read()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct event dates."""
    dates = _create_warehouse(spark).dates
    dates.insert_absent(
        star.date_dimension(
            refine.filter_accepted_events(_read_events(spark, data_dir))
        ),
        ["event_date"],
    )
    return dates.read()


def product_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products into a copy of the stored dimension, merging twice to show existing rows never change."""
    products = _create_warehouse(spark).products
    products.append(read_table(spark, data_dir, "stored_products"), "stored")
    incoming = materialize(
        star.product_dimension(
            refine.filter_accepted_events(_read_events(spark, data_dir))
        )
    )
    for _ in range(2):
        products.insert_absent(incoming, ["product_id"])
    inserted = products.read(
        [batch_id for batch_id in products.batches() if batch_id != "stored"]
    )
    existing = products.read(["stored"])
    return existing.withColumn("inserted", lit(False)).unionByName(
        inserted.withColumn("inserted", lit(True))
    )


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly batches into the star schema in two runs, and return the facts joined with product prices."""
    warehouse = _create_warehouse(spark)
    load_hour = unix_seconds(times.floor_timestamp("received_at", times.HOUR))
    for chunk in split_into_chunks(_read_events(spark, data_dir), load_hour, 2):
        warehouse.load_hours(chunk)
    warehouse.register_views()
    prices = warehouse.products.read().select(
        "product_id", col("price").alias("product_price")
    )
    facts_with_price = lookup_join(
        warehouse.facts.read(), prices, ["product_id"], spread_by="event_id"
    )
    key_columns = ("user_id", "product_id", "category_id", "event_date")
    detail_columns = ("event_timestamp", "user_session", "events_in_session")
    return facts_with_price.select(
        "ingest_seq",
        "event_id",
        "event_type",
        *key_columns,
        *detail_columns,
        "product_price"
    )


def _materialize_dimensions(
    events: DataFrame, *builders: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Materialize the dimensions concurrently so that Spark picks join strategies from their actual sizes."""
    return run_concurrently(
        events.sparkSession,
        *(partial(materialize, build(events)) for build in builders)
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the facts with the product, category and date dimensions into a denormalized table for analysts."""
    events = materialize(
        refine.deduplicate_events(_read_events(spark, data_dir)).drop(
            "received_at", "event_time"
        )
    )
    dimensions = _materialize_dimensions(
        events, star.product_dimension, star.category_dimension, star.date_dimension
    )
    facts = events.drop("brand", "price", "category_code").withColumn(
        "event_date", times.utc_date("event_timestamp")
    )
    fact_columns = (
        "ingest_seq",
        "event_timestamp",
        "day_of_week",
        "event_type",
        "user_id",
        "user_session",
    )
    return star.star_join(facts, *dimensions).select(
        *fact_columns,
        *DIM_PRODUCT_SCHEMA.names,
        "category_id",
        *CATEGORY_LEVELS_SCHEMA.names
    )


def warehouse_training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events as a single batch, and return the training features and label from the stored star schema."""
    warehouse = _create_warehouse(spark)
    warehouse.load(
        materialize(
            refine.build_silver_events(
                materialize(refine.deduplicate_events(_read_events(spark, data_dir)))
            )
        )
    )
    return warehouse.training_view()


def user_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, start and end times, and distinct product count per user and session."""
    return star.user_session_summary(
        refine.deduplicate_events(_read_events(spark, data_dir))
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, distinct user count and average price per category."""
    required_columns = (
        "ingest_seq",
        "user_id",
        "product_id",
        "category_id",
        "category_code",
        "brand",
        "price",
    )
    facts = materialize(
        refine.deduplicate_events(_read_events(spark, data_dir)).select(
            *required_columns
        )
    )
    return star.category_performance(
        facts,
        *_materialize_dimensions(facts, star.product_dimension, star.category_dimension)
    )


def cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how soon each product added to a cart was purchased in the same session."""
    required_columns = (
        "ingest_seq",
        "user_session",
        "product_id",
        "event_type",
        "event_timestamp",
    )
    deduplicated = refine.deduplicate_events(_read_events(spark, data_dir))
    return star.cart_conversion(
        materialize(
            deduplicated.filter(col("event_type").isin("cart", "purchase")).select(
                *required_columns
            )
        )
    )
