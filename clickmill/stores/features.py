"""Offline and online feature stores: full history for training, the latest row per user and product for serving."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    floor,
    greatest,
    lit,
    unix_seconds,
)

from clickmill.functions import times
from clickmill.operators import lookups
from clickmill.operators.features import derive_features
from clickmill.operators.keyed import first_per_key, prune_to_keys
from clickmill.runtime import materialize
from clickmill.schemas import (
    BOOLEAN,
    DATE,
    FEATURE_HISTORY_SCHEMA,
    ENTITY_KEYS,
    TIMESTAMP,
    record,
)
from clickmill.sources import files
from clickmill.sources.ledger import Ledger
from clickmill.sources.tables import AppendTable, MergeTable

ONLINE_ROW_SCHEMA = record(
    FEATURE_HISTORY_SCHEMA, streamed=BOOLEAN, materialized_at=TIMESTAMP
)

_RUN_NAME_FORMAT = "%Y-%m-%dT%H"


def to_history_rows(
    features_df: DataFrame, id_column: str, now: Column | None = None
) -> DataFrame:
    """Convert features to history rows: rename ``id_column`` to ``feature_seq`` and set the creation time to now."""
    created_at = current_timestamp() if now is None else now
    return features_df.withColumnRenamed(id_column, "feature_seq").withColumn(
        "created_timestamp", created_at
    )


def get_materialization_range(history: DataFrame) -> tuple[datetime, datetime] | None:
    """Return the hour boundaries following the earliest and latest ``created_timestamp``, or None if empty."""
    next_hour = floor(unix_seconds("created_timestamp") / times.HOUR) + 1
    first_hour, last_hour = history.agg(F.min(next_hour), F.max(next_hour)).first()
    if first_hour is None:
        return None
    return datetime.fromtimestamp(first_hour * times.HOUR, UTC), datetime.fromtimestamp(
        last_hour * times.HOUR, UTC
    )


class FeatureHistory:
    """Offline store holding the full feature history, partitioned by event date.

    Uses tiered compaction: every ``pack_after`` small batches are copied into one compacted batch (a pack),
    and every ``pack_after`` packs into a larger one. This keeps the number of folders ``read`` opens low for
    long-running streams. Packs are hidden from plain Parquet readers.
    """

    # Batches and packs of at least this size are efficient to read without further compaction.
    _SMALL_BYTES = 256 << 20

    def __init__(self, spark: SparkSession, path: str, pack_after: int = 32):
        schema = record(FEATURE_HISTORY_SCHEMA, event_date=DATE)
        self.spark = spark
        self.pack_after = pack_after
        self.table = AppendTable(spark, path, schema, ["event_date"])
        self.packs = AppendTable(spark, f"{path}/_packs", schema, ["event_date"])
        self._ledger = Ledger(spark, f"{path}/_ledger")

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether an offline store has been written at the path."""
        return files.exists(spark, f"{path}/_ledger")

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append history rows atomically. Idempotent per ``batch``."""
        batch = batch or uuid4().hex
        if self._ledger.has(batch):
            return
        self.table.append(
            df.withColumn("event_date", times.utc_date("event_timestamp")), batch
        )
        levels = self._levels()
        self._ledger.add(
            batch, levels=[list(dict.fromkeys([*levels[0], batch])), *levels[1:]]
        )
        self._pack()

    def backfill(self, events_df: DataFrame, batch: str = "backfill") -> None:
        """Derive and append features for an entire event table. Idempotent per ``batch``."""
        self.append(
            to_history_rows(derive_features(events_df, "ingest_seq"), "ingest_seq"),
            batch,
        )

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or the full history by default."""
        if batches is not None:
            return self.table.read(batches)
        (pending_batches, *pack_levels), entry = self._levels(), self._ledger.last()
        pack_names = [name for level in pack_levels for name in level] + entry.get(
            "large_packs", []
        )
        df = self.table.read(pending_batches + entry.get("large_batches", []))
        return df.unionByName(self.packs.read(pack_names)) if pack_names else df

    def _levels(self) -> list[list[str]]:
        """Return the names pending compaction at each level: batches at level 0, packs at higher levels."""
        return self._ledger.last().get("levels") or [self.table.batches()]

    def _pack(self, level: int = 0) -> None:
        levels = list(self._levels())
        if len(levels[level]) < self.pack_after:
            return
        if level + 1 == len(levels):
            levels.append([])
        source, ledger_key = (
            (self.packs, "large_packs") if level else (self.table, "large_batches")
        )
        small_batches = [
            name
            for name in levels[level]
            if files.size(self.spark, source.folder(name)) < self._SMALL_BYTES
        ]
        large_batches = self._ledger.last().get(ledger_key, []) + [
            name for name in levels[level] if name not in small_batches
        ]
        pack_name = f"pack-{self._ledger.last()['number']:010d}"
        self.packs.append(source.read(small_batches), pack_name)
        levels[level : level + 2] = [], [*levels[level + 1], pack_name]
        self._ledger.add(levels=levels, **{ledger_key: large_batches})
        self._pack(level + 1)


class OnlineStore:
    """Online store holding the latest row per user and product by event time, so late data never replaces newer rows.

    Ties are broken by preferring streamed rows over history rows, then by the highest ``feature_seq``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = MergeTable(
            spark, path, ONLINE_ROW_SCHEMA, ENTITY_KEYS, self._newest
        )
        self._runs = f"{path}/materialized"

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        return first_per_key(
            df,
            ENTITY_KEYS,
            desc("event_timestamp"),
            desc("streamed"),
            desc("feature_seq"),
        )

    def upsert(
        self, history_df: DataFrame, batch: str | None = None, streamed: bool = False
    ) -> None:
        """Upsert history rows atomically."""
        metadata_columns = {"streamed": lit(streamed), "materialized_at": lit(None)}
        self.table.upsert(history_df.withColumns(metadata_columns), batch)

    def read(self) -> DataFrame:
        """Read the current contents of the store."""
        return self.table.read()

    def rows_for(self, requests: DataFrame) -> DataFrame:
        """Read rows for the requested entity keys, scanning only their partitions. May return a superset."""
        return self.table.read_for(requests)

    def look_up(self, requests: DataFrame) -> DataFrame:
        """Enrich each request with the features for its user and product."""
        return lookups.online_lookup(requests, self.rows_for(requests))

    def look_up_as_served(
        self,
        requests: DataFrame,
        history: FeatureHistory,
        unmerged_df: DataFrame | None = None,
    ) -> DataFrame:
        """Enrich each request with the features stored as of its request time.

        History rows in ``unmerged_df`` are treated as stored. The offline store is read only for
        entities whose online row was created after one of their requests.
        """
        first_requests_df = requests.groupBy(*ENTITY_KEYS).agg(
            F.min("requested_at").alias("first_request")
        )
        online_df = materialize(
            self.rows_for(requests).join(first_requests_df, list(ENTITY_KEYS))
        )
        post_request_df = online_df.filter(
            col("created_timestamp") > col("first_request")
        )
        source_dfs = [online_df] if unmerged_df is None else [online_df, unmerged_df]
        if not post_request_df.isEmpty():
            source_dfs.append(
                prune_to_keys(history.read(), post_request_df, ENTITY_KEYS).join(
                    post_request_df, list(ENTITY_KEYS), "left_semi"
                )
            )
        candidates_df = reduce(
            DataFrame.union,
            (df.select(FEATURE_HISTORY_SCHEMA.names) for df in source_dfs),
        )
        return lookups.as_served_lookup(requests, candidates_df)

    def materialized_through(self) -> datetime | None:
        """Return the hour of the last completed ``materialize`` run, or None if there is none."""
        completed_runs = files.list_partition_values(self.spark, self._runs, "through")
        return (
            datetime.strptime(completed_runs[-1], _RUN_NAME_FORMAT).replace(tzinfo=UTC)
            if completed_runs
            else None
        )

    def materialize(self, history: DataFrame, until: datetime) -> None:
        """Run all hourly materializations due up to ``until`` in a single pass.

        Each run loads rows with an event time in the preceding hour that were created before the run time.
        The first run looks back one feature TTL instead.
        """
        until = until.astimezone(UTC).replace(minute=0, second=0, microsecond=0)
        since = self.materialized_through()
        run_time = times.add_seconds(
            times.floor_timestamp("event_timestamp", times.HOUR), times.HOUR
        )
        if since is None:
            run_range = get_materialization_range(history)
            if run_range is None or run_range[0] > until:
                return
            since = run_range[0] - timedelta(seconds=lookups.FEATURE_TTL_SECONDS)
            run_time = greatest(run_time, lit(run_range[0]))
        elif since >= until:
            return

        if "event_date" in history.columns:
            history = history.filter(
                col("event_date").between(since.date(), until.date())
            )
        in_range_df = history.filter(
            (col("event_timestamp") >= since) & (col("event_timestamp") < until)
        )
        updates_df = in_range_df.withColumns(
            {"materialized_at": run_time, "streamed": lit(False)}
        )
        run_name = until.strftime(_RUN_NAME_FORMAT)
        self.table.upsert(
            updates_df.filter(col("created_timestamp") < col("materialized_at")),
            run_name,
        )
        files.make_folder(self.spark, f"{self._runs}/through={run_name}")
