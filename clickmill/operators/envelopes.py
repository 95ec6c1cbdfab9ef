"""Encode and decode events as JSON messages with an embedded schema."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct

from clickmill.functions.declarations import ZONED_TIMESTAMP_TYPE
from clickmill.functions.documents import (
    as_text,
    to_json_with_nulls,
    parse,
    extract_typed_fields,
    to_variant_schema,
)
from clickmill.functions.events import non_finite_to_null
from clickmill.operators.keyed import with_expensive_column
from clickmill.schemas import EVENT_SCHEMA, EVENT_FIELDS, VARIANT, record

# Schema fields that shop clients send with each event.
CLIENT_FIELDS = [
    {"name": "event_time", "type": "string"},
    {"name": "event_type", "type": "string"},
    {"name": "product_id", "type": "long"},
    {"name": "category_id", "type": "long"},
    {"name": "category_code", "type": ["null", "string"], "default": None},
    {"name": "brand", "type": ["null", "string"], "default": None},
    {"name": "price", "type": "double"},
    {"name": "user_id", "type": "long"},
    {"name": "user_session", "type": "string"},
]

# Schema fields for CDC rows from the events table. Only the primary key is required.
CDC_FIELDS = [
    {
        "field": "event_time",
        "type": "string",
        "optional": False,
        "name": ZONED_TIMESTAMP_TYPE,
    },
    {"field": "event_type", "type": "string", "optional": True},
    {"field": "product_id", "type": "int64", "optional": True},
    {"field": "category_id", "type": "int64", "optional": True},
    {"field": "category_code", "type": "string", "optional": True},
    {"field": "brand", "type": "string", "optional": True},
    {"field": "price", "type": "double", "optional": True},
    {"field": "user_id", "type": "int64", "optional": True},
    {"field": "user_session", "type": "string", "optional": True},
]

ROUTED_MESSAGE_SCHEMA = record(
    payload=to_variant_schema(EVENT_SCHEMA),
    valid=VARIANT,
    metadata=record(processed_at=VARIANT, message_id=VARIANT),
)


def build_envelope(fields: list[dict]) -> Column:
    """Build a JSON message body with ``fields`` as the schema and the row's event fields as the payload."""
    schema = json.dumps({"type": "struct", "fields": fields}, separators=(",", ":"))
    payload = to_json_with_nulls(struct(*EVENT_FIELDS))
    return concat(lit(f'{{"schema":{schema},"payload":'), payload, lit("}"))


def encode_events(events: DataFrame, topic: str) -> DataFrame:
    """Encode each event as a message. Non-finite prices are invalid JSON and become null."""
    return events.withColumn("price", non_finite_to_null(col("price"))).select(
        col("ingest_seq").alias("message_id"),
        lit(topic).alias("topic"),
        "received_at",
        build_envelope(CLIENT_FIELDS).alias("body"),
    )


def extract_envelope_columns(envelope: Column) -> list[Column]:
    """Extract ``valid`` and ``processed_at`` from a message parsed with ``ROUTED_MESSAGE_SCHEMA``."""
    return [
        as_text(envelope["valid"]).alias("valid"),
        as_text(envelope["metadata"]["processed_at"]).alias("processed_at"),
    ]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the event fields, ``valid`` and ``processed_at`` from each message body. Unparseable values become null."""
    envelope = col("_parsed")
    return with_expensive_column(
        messages, "_parsed", parse(col("body"), ROUTED_MESSAGE_SCHEMA)
    ).select(
        *messages.columns,
        *extract_typed_fields(envelope["payload"], EVENT_SCHEMA),
        *extract_envelope_columns(envelope),
    )
