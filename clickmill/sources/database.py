"""Insert-only JDBC tables with a primary key."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from clickmill.functions.events import non_finite_to_null
from clickmill.runtime import materialize, scratch_scope, work_folder
from clickmill.schemas import DOUBLE, LONG, TIMESTAMP
from clickmill.sources import files
from clickmill.sources.tables import conform_to_schema

log = logging.getLogger(__name__)

URL_CONFIG_KEY = "spark.clickmill.database.url"

INSERT_BATCH_SIZE = 1_000
MAX_APPEND_ATTEMPTS = 3


def get_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL configured in ``spark.clickmill.database.url``.

    If it is unset, a local-mode session falls back to a new embedded Derby database, which is
    accessible only from the driver process.
    """
    url = spark.conf.get(URL_CONFIG_KEY, None)
    if url:
        return url
    folder_uri = urlsplit(files.to_uri(spark, work_folder(spark, "database")))
    if not spark.sparkContext._jsc.isLocal() or folder_uri.scheme != "file":
        raise ValueError(
            f"Set {URL_CONFIG_KEY} to a database that all executors can reach"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.file", f"{unquote(folder_uri.path)}/derby.log"
    )
    return f"jdbc:derby:{unquote(folder_uri.path)}/shop;create=true"


class DatabaseTable:
    """A JDBC table with an integer or timestamp primary key. ``connections`` sets read and write parallelism.

    Timestamps are stored as epoch microseconds because JDBC converts them through the local time zone,
    which is lossy at daylight saving transitions. NaN and infinite values are stored as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        key: str,
        connections: int = 8,
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.schema = schema
        self.key = key
        self.connections = connections
        self._options = {"url": url, "dbtable": name, **(properties or {})}
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def create_if_absent(self) -> None:
        """Create the table and its primary key if missing, letting Spark choose the database's column types."""
        placeholders = (
            lit(0 if field.name == self.key else None).alias(field.name)
            for field in self.schema
        )
        empty_df = self._as_stored(self.spark.range(0).select(*placeholders))
        empty_df.write.format("jdbc").options(**self._options).mode("ignore").save()
        with self._connect() as connection:
            if not self._has_primary_key(connection):
                quoted_key = self._dialect.quoteIdentifier(self.key)
                with closing(connection.createStatement()) as statement:
                    statement.executeUpdate(
                        f"ALTER TABLE {self.name} ADD PRIMARY KEY ({quoted_key})"
                    )

    def append(self, df: DataFrame) -> None:
        """Insert rows whose key is not already in the table. Keys must be unique within ``df``.

        If a task fails after committing, Spark's retry violates the primary key constraint. The next
        append attempt rechecks the existing keys, so no rows are lost or duplicated.
        """
        self.create_if_absent()
        df = self._as_stored(df)
        min_key, max_key = df.agg(F.min(self.key), F.max(self.key)).first()
        if min_key is None:
            return
        for attempt in range(1, MAX_APPEND_ATTEMPTS + 1):
            try:
                return self._insert_absent(df, min_key, max_key)
            except Py4JJavaError:
                if attempt == MAX_APPEND_ATTEMPTS:
                    raise
                log.warning(
                    "Attempt %d to append to %s failed",
                    attempt,
                    self.name,
                    exc_info=True,
                )

    def insert_absent(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Call ``append``, matching the ``AppendTable`` interface. ``keys`` must be the primary key."""
        if list(keys) != [self.key]:
            raise ValueError(f"The key of {self.name} is {self.key}")
        self.append(df)

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read all or selected columns in parallel, partitioned by key range."""
        table_df = self._scan(self._key_range())
        df = table_df.select(*(columns or self.schema.names))
        return df.select(
            *(
                _from_database_column(self.schema[field.name], field.dataType)
                for field in df.schema
            )
        )

    def _insert_absent(self, df: DataFrame, min_key: int, max_key: int) -> None:
        overlap = self._key_range(min_key, max_key)
        with scratch_scope(self.spark):
            if overlap:
                # Materialize the existing keys first so the read never blocks on this load's own locks.
                existing_keys_df = (
                    self._scan(overlap)
                    .select(self.key)
                    .filter(col(self.key).between(*overlap))
                )
                df = df.join(materialize(existing_keys_df), self.key, "left_anti")
            # Each connection inserts its own key range in sorted order to keep index maintenance cheap.
            sorted_df = df.repartitionByRange(
                self.connections, self.key
            ).sortWithinPartitions(self.key)
            sorted_df.write.format("jdbc").options(
                **self._options, batchsize=INSERT_BATCH_SIZE
            ).mode("append").save()

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema).select(
            *map(_to_database_column, self.schema)
        )

    def _scan(self, key_range: tuple[int, int] | None) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            **self._options, fetchsize=INSERT_BATCH_SIZE
        )
        if key_range:
            lower, upper = key_range
            reader.options(
                partitionColumn=self.key,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=self.connections,
            )
        return reader.load()

    def _key_range(
        self, lower: int | None = None, upper: int | None = None
    ) -> tuple[int, int] | None:
        """Return the min and max stored key, optionally within ``[lower, upper]``, or None if no rows match."""
        quoted_key = self._dialect.quoteIdentifier(self.key)
        where_clause = (
            "" if lower is None else f" WHERE {quoted_key} BETWEEN {lower} AND {upper}"
        )
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            bounds = []
            for aggregate in ("MIN", "MAX"):
                result = statement.executeQuery(
                    f"SELECT {aggregate}({quoted_key}) FROM {self.name}{where_clause}"
                )
                result.next()
                bounds.append(result.getObject(1))
        return None if bounds[0] is None else (int(bounds[0]), int(bounds[1]))

    def _has_primary_key(self, connection: JavaObject) -> bool:
        metadata = connection.getMetaData()
        name = self.name.upper() if metadata.storesUpperCaseIdentifiers() else self.name
        name = name.lower() if metadata.storesLowerCaseIdentifiers() else name
        namespace, _, table = name.rpartition(".")
        with closing(
            metadata.getPrimaryKeys(None, namespace or None, table)
        ) as primary_keys:
            return primary_keys.next()

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(self._options)
        )
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection


def _to_database_column(field: StructField) -> Column:
    column = col(field.name)
    if field.dataType == TIMESTAMP:
        column = unix_micros(column)
    elif field.dataType == DOUBLE:
        column = non_finite_to_null(column)
    return column.alias(field.name)


def _from_database_column(field: StructField, source_type: DataType) -> Column:
    """Convert a column to its declared type. Native timestamps in externally created tables need no decoding."""
    if field.dataType == TIMESTAMP and isinstance(source_type, NumericType):
        return timestamp_micros(col(field.name).cast(LONG)).alias(field.name)
    return col(field.name).cast(field.dataType).alias(field.name)
