"""Builders for small test datasets."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.operators.envelopes import CLIENT_FIELDS
from clickmill.sources.datasets import SCHEMAS

START = datetime(2025, 1, 20, tzinfo=UTC)

# Sentinel for a key to omit from a payload.
ABSENT = object()

DEFAULT_EVENT = {
    "event_time": "2025-01-20 09:00:00 UTC",
    "event_type": "view",
    "product_id": 10,
    "category_id": 2**60 + 1,
    "category_code": "garden.tools.saw",
    "brand": "acme",
    "price": 49.99,
    "user_id": 2**33,
    "user_session": "s1",
}


def at(**elapsed: float) -> datetime:
    return START + timedelta(**elapsed)


def plain(timestamp: datetime) -> datetime:
    """Return a naive datetime to match the output of ``comparison.collect_sorted_rows``."""
    return timestamp.replace(tzinfo=None)


def event(seq: int, **overrides: object) -> dict:
    return {"ingest_seq": seq, "received_at": at(hours=9), **DEFAULT_EVENT, **overrides}


def body(
    fields: object = CLIENT_FIELDS, extra: dict | None = None, **overrides: object
) -> str:
    payload = {
        key: value
        for key, value in {**DEFAULT_EVENT, **overrides}.items()
        if value is not ABSENT
    }
    return json.dumps(
        {
            "schema": {"type": "struct", "fields": fields},
            "payload": payload,
            **(extra or {}),
        }
    )


def make_message(
    message_id: int, text: str | None, topic: str = "tracking.raw", **overrides: object
) -> dict:
    return {
        "message_id": message_id,
        "topic": topic,
        "received_at": at(hours=9),
        "body": text,
        **overrides,
    }


def feature(
    seq: int,
    event_ts: datetime = START,
    stored: datetime | None = None,
    **overrides: object,
) -> dict:
    return {
        "feature_seq": seq,
        "event_timestamp": event_ts,
        "created_timestamp": stored or event_ts,
        "user_id": 1,
        "product_id": 1,
        "user_session": "s1",
        "price": 10.0,
        "brand": "acme",
        "category_code_level1": "garden",
        "category_code_level2": "tools",
        "event_weekday": 1,
        "activity_count": 1,
        "is_purchased": 0,
        **overrides,
    }


def make_request(
    request_id: int, request_ts: datetime = START, **overrides: object
) -> dict:
    defaults = {"user_id": 1, "product_id": 1, "user_session": ""}
    return {
        "request_id": request_id,
        "requested_at": request_ts,
        **defaults,
        **overrides,
    }


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema_spec: str | StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema_spec`` is a source table name, a StructType or a DDL string."""
    schema = (
        schema_spec
        if isinstance(schema_spec, StructType)
        else SCHEMAS.get(schema_spec) or StructType.fromDDL(schema_spec)
    )
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(_to_arrow_table(row_dicts, schema), schema)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet")
    return str(folder)
