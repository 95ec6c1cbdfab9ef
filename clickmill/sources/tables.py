"""Parquet tables with idempotent batch writes, so job retries never duplicate a batch.

An append-only table is a folder of ``batch=NAME`` subfolders, which any Parquet reader can open.
"""

from collections.abc import Callable, Collection, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from clickmill.operators.keyed import estimate_size_bytes, fits_broadcast, prune_to_keys
from clickmill.schemas import LONG, record
from clickmill.sources import files
from clickmill.sources.ledger import Ledger

KEY_BUCKETS = 256


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


class AppendTable:
    """An append-only table with a fixed schema, created if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        files.make_folder(spark, path)

    def batches(self) -> list[str]:
        """Return the names of the stored batches in ascending order."""
        return files.list_partition_values(self.spark, self.path, "batch")

    def has(self, batch: str) -> bool:
        """Return whether the batch exists."""
        return files.exists(self.spark, self.folder(batch))

    def folder(self, batch: str) -> str:
        """Return the path of the batch's folder."""
        return f"{self.path}/batch={batch}"

    def append(
        self, df: DataFrame, batch: str | None = None, clustered: bool = False
    ) -> bool:
        """Append ``df`` atomically. Return False without writing if ``batch`` already exists.

        Partitioned writes are rebalanced first to split skewed partitions and coalesce small ones.
        Set ``clustered`` to skip this when each task already holds only a few table partitions.
        """
        return files.write_once(
            self.spark,
            self.folder(batch or uuid4().hex),
            self._writer(df, clustered).parquet,
        )

    def write_in_place(self, df: DataFrame, prefix: str) -> str:
        """Write ``df`` directly to a new batch, without a folder rename, and return the batch name.

        An interrupted write leaves a partial batch, so the caller must track which batches are complete.
        """
        batch = f"{prefix}-{uuid4().hex}"
        self._writer(df).parquet(self.folder(batch))
        return batch

    def insert_absent(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is not already in the table. Keys must be unique within ``df``."""
        self.append(self.absent(df, keys))

    def absent(
        self, df: DataFrame, keys: Sequence[str], within: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table.

        If the key determines the partition, pass ``within`` to prune the scan to its partition values.
        """
        batches = self.batches()
        if not batches:
            return df
        existing_df = self.read(batches)
        if within is not None:
            for column in self.partition_by:
                partition_values = [
                    row[0] for row in within.select(column).distinct().collect()
                ]
                existing_df = existing_df.filter(col(column).isin(partition_values))
        return df.join(
            prune_to_keys(existing_df.select(*keys), df, keys), list(keys), "left_anti"
        )

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or all existing batches by default."""
        batch_names = self.batches() if batches is None else batches
        if not batch_names:
            return empty(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_names)).select(self.schema.names)

    def stream(self) -> DataFrame:
        """Stream existing and new rows. The table must be unpartitioned."""
        if self.partition_by:
            raise ValueError("Only unpartitioned tables can be read as a stream")
        return (
            self.spark.readStream.schema(self.schema)
            .options(**files.ALL_FILES_OPTIONS)
            .parquet(self.path)
        )

    def _writer(self, df: DataFrame, clustered: bool = False) -> DataFrameWriter:
        df = conform_to_schema(df, self.schema)
        if self.partition_by and not clustered:
            df = df.hint("rebalance", *self.partition_by)
        return df.write.partitionBy(self.partition_by).options(
            compression="snappy", **files.TASK_COMMIT_OPTIONS
        )


def key_bucket(keys: Sequence[str], num_buckets: int = KEY_BUCKETS) -> Column:
    """Hash the key columns into a bucket number for partitioning a ``MergeTable``."""
    return pmod(xxhash64(*keys), lit(num_buckets))


class MergeTable:
    """A merge-on-read table that combines upserted batches using ``merge``.

    ``merge`` reduces rows with the same ``keys`` (e.g. to the latest record or their sums) and must
    give the same result regardless of batching. The cost of an upsert depends only on its batch size.
    Reads merge the pending batches, fewer than ``compact_after``, with the snapshot.

    The snapshot is partitioned by ``partition``, an integer expression over the keys that must never change
    for a given table. Lookups read only matching partitions, and compaction rewrites only affected ones.

    Each change is committed by writing one small ledger file, so the table is safe on object storage.
    """

    # A batch of at least this size triggers compaction immediately so lookups do not have to scan it.
    _LARGE_BATCH_BYTES = 64 << 20
    # Limit write amplification: skip the rewrite if the partitions exceed this multiple of the updates' size.
    _MAX_REWRITE_FACTOR = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 24,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = keys
        self.merge = merge
        self.compact_after = compact_after
        self.partition = zeroifnull(
            key_bucket(keys) if partition is None else partition
        ).cast("long")
        self.changes = AppendTable(spark, f"{path}/changes", schema)
        self.snapshots = AppendTable(
            spark, f"{path}/snapshots", record(schema, part=LONG), ["part"]
        )
        self._ledger = Ledger(spark, f"{path}/ledger")

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Upsert ``df`` atomically, unless ``batch`` has already been committed."""
        if batch and self._ledger.has(batch):
            return
        change_batch = self.changes.write_in_place(
            self.merge(conform_to_schema(df, self.schema)), self._version()
        )
        pending_batches = [*self._state()[1], change_batch]
        self._ledger.add(batch, recent=pending_batches)
        is_large = (
            files.size(self.spark, self.changes.folder(change_batch))
            >= self._LARGE_BATCH_BYTES
        )
        if is_large or len(pending_batches) >= self.compact_after:
            self.compact()

    def read(self) -> DataFrame:
        """Read the snapshot merged with all pending batches."""
        manifest, pending_batches = self._state()
        if manifest:
            return self._merge_all(self._snapshot(manifest, manifest), pending_batches)
        batches_by_size = sorted(
            pending_batches,
            key=lambda name: files.size(self.spark, self.changes.folder(name)),
        )
        return self._merge_all(
            self.changes.read(batches_by_size[-1:]), batches_by_size[:-1]
        )

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Read the merged rows for the keys in ``keys_df``. The result may be a superset, so join it to ``keys_df``."""
        manifest, pending_batches = self._state()
        df = self.changes.read(pending_batches)
        if manifest:
            partitions = self._partitions_of(keys_df)
            df = self._snapshot(manifest, partitions).unionByName(
                df.filter(self.partition.isin(partitions))
            )
        df = prune_to_keys(df, keys_df, self.keys)
        return self._merged(df) if bool(manifest) + len(pending_batches) > 1 else df

    def compact(self) -> None:
        """Compact pending batches into the snapshot, or into one batch if rewriting partitions is too costly.

        No files are deleted, so active readers are unaffected.
        """
        manifest, pending_batches = self._state()
        if not pending_batches:
            return
        updates_df = self.changes.read(pending_batches)
        affected_partitions = self._partitions_of(updates_df)
        affected_df = self._snapshot(manifest, affected_partitions)
        if estimate_size_bytes(
            affected_df
        ) > self._MAX_REWRITE_FACTOR * estimate_size_bytes(updates_df):
            self._ledger.add(
                recent=[
                    self.changes.write_in_place(
                        self._merged(updates_df), self._version()
                    )
                ]
            )
        else:
            compacted_df = self._merge_all(affected_df, pending_batches).withColumn(
                "part", self.partition
            )
            snapshot = self.snapshots.write_in_place(compacted_df, self._version())
            self._ledger.add(
                recent=[],
                parts=list(
                    (manifest | dict.fromkeys(affected_partitions, snapshot)).items()
                ),
            )

    def superseded(self) -> list[str]:
        """List folders for retention cleanup: those no longer referenced or orphaned by interrupted writes."""
        # Read the version before the state so that concurrent commits are too new to be listed.
        version = self._version()
        manifest, pending_batches = self._state()
        change_batches, snapshots = (
            [name for name in table.batches() if name < version]
            for table in (self.changes, self.snapshots)
        )
        folders = [
            self.changes.folder(name)
            for name in change_batches
            if name not in pending_batches
        ]
        for name in snapshots:
            partitions = map(
                int,
                files.list_partition_values(
                    self.spark, self.snapshots.folder(name), "part"
                ),
            )
            stale_folders = [
                self._part_folder(name, part)
                for part in partitions
                if manifest.get(part) != name
            ]
            folders += (
                stale_folders
                if name in manifest.values()
                else [self.snapshots.folder(name)]
            )
        return folders

    def _version(self) -> str:
        """Return the latest commit version, which prefixes the names of batches written after that commit."""
        return f"{self._ledger.last()['number']:010d}"

    def _state(self) -> tuple[dict[int, str], list[str]]:
        """Return the manifest mapping each partition to its snapshot, and the batches pending compaction."""
        entry = self._ledger.last()
        return dict(entry.get("parts", [])), entry.get("recent", [])

    def _partitions_of(self, df: DataFrame) -> list[int]:
        keys_df = conform_to_schema(
            df, StructType([self.schema[key] for key in self.keys])
        )
        return [part for (part,) in keys_df.select(self.partition).distinct().collect()]

    def _part_folder(self, snapshot: str, part: int) -> str:
        return f"{self.snapshots.folder(snapshot)}/part={part}"

    def _snapshot(
        self, manifest: dict[int, str], partitions: Collection[int]
    ) -> DataFrame:
        existing_partitions = [part for part in partitions if part in manifest]
        if not existing_partitions:
            return empty(self.spark, self.schema)
        reader = self.spark.read.schema(self.snapshots.schema).option(
            "basePath", self.snapshots.path
        )
        df = reader.parquet(
            *(self._part_folder(manifest[part], part) for part in existing_partitions)
        )
        return df.filter(col("part").isin(existing_partitions)).select(
            self.schema.names
        )

    def _merge_all(self, base_df: DataFrame, batches: Sequence[str]) -> DataFrame:
        """Merge batches into ``base_df``. For small updates to a large base, unaffected rows skip the shuffle."""
        if not batches:
            return base_df
        updates_df = self.changes.read(batches)
        key_hash = xxhash64(*self.keys)
        updated_hashes_df = updates_df.select(key_hash.alias("_touched"))
        if fits_broadcast(base_df) or not fits_broadcast(updated_hashes_df):
            return self._merged(base_df.unionByName(updates_df))
        unaffected_df, affected_df = (
            base_df.join(
                broadcast(updated_hashes_df.distinct()),
                key_hash == col("_touched"),
                join_type,
            )
            for join_type in ("left_anti", "left_semi")
        )
        return unaffected_df.unionByName(
            self._merged(affected_df.unionByName(updates_df))
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(self.merge(df), self.schema)
