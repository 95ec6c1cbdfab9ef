"""Schemas and readers for the shop's source tables, each a ``NAME.parquet`` file or folder in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from clickmill.schemas import (
    DIM_PRODUCT_SCHEMA,
    DOUBLE,
    EVENT_SCHEMA,
    FEATURE_HISTORY_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from clickmill.sources import files

_REQUEST_SCHEMA = record(
    request_id=LONG,
    requested_at=TIMESTAMP,
    user_id=LONG,
    product_id=LONG,
    user_session=STRING,
)

SCHEMAS = {
    "shop_events": record(record(ingest_seq=LONG, received_at=TIMESTAMP), EVENT_SCHEMA),
    "dump_lines": record(line_id=LONG, file_name=STRING, line_text=STRING),
    "raw_messages": MESSAGE_SCHEMA,
    "routed_messages": MESSAGE_SCHEMA,
    "lake_objects": record(object_key=STRING, modified_at=TIMESTAMP, body=STRING),
    "change_records": record(
        change_seq=LONG,
        committed_at=TIMESTAMP,
        source_table=STRING,
        op=STRING,
        before_row=EVENT_SCHEMA,
        after_row=EVENT_SCHEMA,
    ),
    "stored_products": DIM_PRODUCT_SCHEMA,
    "feature_history": FEATURE_HISTORY_SCHEMA,
    "prediction_requests": _REQUEST_SCHEMA,
    "trace_spans": record(
        span_id=STRING,
        trace_id=STRING,
        parent_span_id=STRING,
        service_name=STRING,
        span_name=STRING,
        span_kind=STRING,
        status_code=STRING,
        started_at=TIMESTAMP,
        duration_ns=LONG,
        resource_attrs=record(
            service_namespace=STRING,
            deployment_environment=STRING,
            service_version=STRING,
            host_name=STRING,
        ),
    ),
    "metric_points": record(
        host_name=STRING,
        metric_name=STRING,
        sampled_at=TIMESTAMP,
        gauge_value=DOUBLE,
        bucket_bounds=ArrayType(DOUBLE),
        bucket_counts=ArrayType(DOUBLE),
    ),
    "container_lines": record(line_id=LONG, received_at=TIMESTAMP, line_text=STRING),
    "live_requests": _REQUEST_SCHEMA,
    "change_messages": record(message_id=LONG, received_at=TIMESTAMP, body=STRING),
}


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or folder using the schema declared for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream existing and new Parquet files using the schema declared for ``table_name``."""
    # The streaming file source accepts a single file only as a glob pattern, hence the braces.
    parent, sep, basename = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**files.ALL_FILES_OPTIONS)
        .parquet(f"{parent}{sep}{{{basename}}}")
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table from ``data_dir``."""
    return read_with_schema(
        spark, f"{data_dir}/{table_name}.parquet", table_name
    ).select(SCHEMAS[table_name].names)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table from ``data_dir`` as a stream."""
    return stream_with_schema(spark, f"{data_dir}/{table_name}.parquet", table_name)
