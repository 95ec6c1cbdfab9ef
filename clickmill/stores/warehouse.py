"""Gold layer: a persisted, append-only star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clickmill import schemas
from clickmill.functions import times
from clickmill.operators import features, refine, star
from clickmill.operators.keyed import first_per_key, lookup_join
from clickmill.operators.running import with_sequence_id
from clickmill.runtime import run_concurrently, materialize, scratch_scope
from clickmill.sources.tables import AppendTable

_EVENT_COLUMNS = ("ingest_seq", *schemas.EVENT_FIELDS, "event_timestamp", "event_date")


class Warehouse:
    """Four dimension tables and a fact table, created if missing. Concurrent loads are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.users = AppendTable(spark, f"{root}/dim_user", schemas.DIM_USER_SCHEMA)
        self.products = AppendTable(
            spark, f"{root}/dim_product", schemas.DIM_PRODUCT_SCHEMA
        )
        self.categories = AppendTable(
            spark, f"{root}/dim_category", schemas.DIM_CATEGORY_SCHEMA
        )
        self.dates = AppendTable(spark, f"{root}/dim_date", schemas.DIM_DATE_SCHEMA)
        self.facts = AppendTable(
            spark,
            f"{root}/fact_events",
            schemas.STORED_FACT_SCHEMA,
            partition_by=["event_date"],
        )

    def load(self, silver_df: DataFrame) -> None:
        """Insert new silver events and their missing dimension keys. The input must already be deduplicated.

        Dimensions are written first to preserve referential integrity. Each table inserts only missing
        rows, so the load is idempotent and a rerun completes a partial load.
        """
        with scratch_scope(self.spark):
            events = silver_df.select(*_EVENT_COLUMNS, "events_in_session")
            new_events = self.facts.absent(
                events, schemas.EVENT_DEDUP_KEYS, within=events
            )
            self._store(
                events if new_events is events else materialize(new_events),
                star.ARRIVAL_ORDER,
            )

    def load_hours(self, events: DataFrame) -> None:
        """Load complete hours of received events, with the same result as loading each hour sequentially.

        All hours share one plan, so backfilling a month takes no more jobs than one hour. Full rows are shuffled
        once, on the deduplication keys. Hourly session counts are computed separately from only the required columns.
        """
        with scratch_scope(self.spark):
            order_by = ["load_hour", *star.ARRIVAL_ORDER]
            session_keys = ["user_session", "load_hour"]
            hourly_df = refine.with_load_hour(events)
            accepted_df = refine.filter_accepted_events(hourly_df).withColumn(
                "event_date", times.utc_date("event_timestamp")
            )
            deduped_df = first_per_key(
                accepted_df.select(*_EVENT_COLUMNS, "load_hour"),
                schemas.EVENT_DEDUP_KEYS,
                *order_by,
            )
            session_groups = refine.deduplicate_events(
                hourly_df, ["load_hour"]
            ).groupBy(session_keys)
            new_events, session_counts = run_concurrently(
                self.spark,
                lambda: materialize(
                    self.facts.absent(
                        deduped_df, schemas.EVENT_DEDUP_KEYS, within=accepted_df
                    )
                ),
                lambda: materialize(
                    session_groups.agg(count("*").alias("events_in_session"))
                ),
            )
            self._store(
                new_events,
                order_by,
                lookup_join(
                    new_events,
                    session_counts,
                    session_keys,
                    "ingest_seq",
                    row_count="events_in_session",
                ),
            )

    def training_view(self) -> DataFrame:
        """Return the model features and label for each complete fact row, keyed by ``ingest_seq``."""
        return features.warehouse_features(self.star_join())

    def user_session_summary(self) -> DataFrame:
        """Return the user session summary across all loads."""
        return star.user_session_summary(self.facts.read())

    def category_performance(self) -> DataFrame:
        """Return category performance metrics across all loads."""
        # Read the fact table first: a load that commits in between can only add dimension rows.
        return star.category_performance(
            self.facts.read(), self.products.read(), self.categories.read()
        )

    def star_join(self) -> DataFrame:
        """Join each fact row that has a category to its dimension attributes."""
        return star.star_join(
            self.facts.read(),
            self.products.read(),
            self.categories.read(),
            self.dates.read(),
        )

    def foreign_key_violations(self) -> DataFrame:
        """Return foreign keys with no matching dimension row. Loads never produce any."""
        facts = self.facts.read()
        dimensions = (self.users, self.products, self.categories, self.dates)
        return star.foreign_key_violations(
            facts, {table.schema.names[0]: table.read() for table in dimensions}
        )

    def register_views(self) -> None:
        """Register the current snapshot of each table and view as a temp view in this session."""
        views = {
            "fact_events": self.facts.read(),
            "dim_user": self.users.read(),
            "dim_product": self.products.read(),
            "dim_category": self.categories.read(),
            "dim_date": self.dates.read(),
            "vw_user_session_summary": self.user_session_summary(),
            "vw_category_performance": self.category_performance(),
            "vw_purchase_training": self.training_view(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def _store(
        self,
        new_events: DataFrame,
        order_by: Sequence[str],
        facts: DataFrame | None = None,
    ) -> None:
        """Insert dimension keys from the materialized ``new_events``, then append the events, or ``facts`` if given."""
        if new_events.isEmpty():
            return
        run_concurrently(
            self.spark,
            lambda: self.users.insert_absent(
                star.build_user_dimension(new_events), ["user_id"]
            ),
            lambda: self.products.insert_absent(
                star.product_dimension(new_events, order_by), ["product_id"]
            ),
            lambda: self.categories.insert_absent(
                star.category_dimension(new_events, order_by), ["category_id"]
            ),
            lambda: self.dates.insert_absent(
                star.date_dimension(new_events, order_by), ["event_date"]
            ),
        )
        first_id = self._last_event_id() + 1
        facts = (new_events if facts is None else facts).drop(
            "brand", "price", "category_code"
        )
        self.facts.append(
            with_sequence_id(facts, "event_id", order_by, first_id),
            f"{first_id:019d}",
            clustered=True,
        )

    def _last_event_id(self) -> int:
        """Return the max event ID, or 0 if empty. Batches are named by their first ID, so only the last is read."""
        last_batch = self.facts.batches()[-1:]
        return (
            self.facts.read(last_batch).agg(F.max("event_id")).first()[0]
            if last_batch
            else 0
        )
