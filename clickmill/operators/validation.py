"""Validate messages against their embedded schemas.

A message is ``{"schema": {"fields": [declarations]}, "payload": {...}}``. Fields are validated
in declaration order and the first error is reported. Validation uses only stateless column
expressions with no shuffle, so the same code works on batch and streaming DataFrames.
"""

import json
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    exists,
    from_json,
    inline,
    lit,
    map_filter,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from clickmill.functions import declarations, times
from clickmill.functions.declarations import PROCESSING_ERROR_PREFIX
from clickmill.functions.documents import (
    as_text,
    bind,
    is_numeric_type,
    merge_json_objects,
    to_json_with_nulls,
    parse,
    try_parse_strict,
    to_variant_schema,
    drop_json_keys,
)
from clickmill.operators.envelopes import CDC_FIELDS, CLIENT_FIELDS
from clickmill.operators.keyed import with_expensive_column
from clickmill.schemas import BOOLEAN, EVENT_SCHEMA, STRING, VARIANT, record

# Validation statuses and error types written to routed messages.
VALID = "VALID"
INVALID = "INVALID"
SCHEMA_ERROR = "SCHEMA_VALIDATION_ERROR"
PROCESSING_ERROR = "PROCESSING_ERROR"

_JSON_OBJECT_TYPE = MapType(STRING, VARIANT)
_ANNOTATION_SCHEMA = record(
    metadata=VARIANT, valid=VARIANT, error_message=VARIANT, error_type=VARIANT
)
_ENVELOPE_SCHEMA = record(
    _ANNOTATION_SCHEMA,
    schema=record(fields=ArrayType(declarations.FIELD_DECLARATION_SCHEMA)),
    payload=_JSON_OBJECT_TYPE,
)

_TEXT_DECLARATIONS_TYPE = ArrayType(
    record(field=STRING, name=STRING, type=STRING, optional=BOOLEAN)
)
_FAST_PATH_ENVELOPE_SCHEMA = record(
    _ANNOTATION_SCHEMA,
    schema=record(fields=_TEXT_DECLARATIONS_TYPE),
    payload=to_variant_schema(EVENT_SCHEMA),
)


def _is_annotated(envelope: Column) -> Column:
    return coalesce(*(envelope[key] for key in _ANNOTATION_SCHEMA.names)).isNotNull()


def _is_routine(envelope: Column) -> Column:
    """Check that a message is unannotated, declares the client or CDC schema, and has matching value types.

    Nearly all messages qualify for this fast path, which only needs to check the business rules.
    Skipping the per-field checks makes validation about three times as fast.
    """
    payload = envelope["payload"]

    def declares_schema(fields: list[dict]) -> Column:
        return envelope["schema"]["fields"] == from_json(
            lit(json.dumps(fields)), _TEXT_DECLARATIONS_TYPE
        )

    def fields_have_type(field_names: str, *allowed_types: str) -> Column:
        return reduce(
            and_,
            (
                schema_of_variant(payload[name]).isin(*allowed_types)
                for name in field_names.split()
            ),
        )

    has_timezone = times.parse_zoned_timestamp(
        payload["event_time"].cast("string")
    ).isNotNull()
    return (
        (declares_schema(CLIENT_FIELDS) | (declares_schema(CDC_FIELDS) & has_timezone))
        & ~_is_annotated(envelope)
        # When parsed as a string, a union type is indistinguishable from a type name containing the same JSON.
        & ~col("body").contains('"[')
        & fields_have_type("event_time event_type user_session", "STRING")
        & fields_have_type("category_code brand", "STRING", "VOID")
        & fields_have_type("product_id category_id user_id", "BIGINT")
        & is_numeric_type(schema_of_variant(payload["price"]))
    ).eqNullSafe(True)


def _business_error(event_type: Column, price: Column) -> Column:
    return coalesce(
        declarations.validate_event_type(event_type), declarations.validate_price(price)
    )


def _first_error(envelope: Column) -> Column:
    payload = envelope["payload"]

    def apply_rules(rules: Column) -> Column:
        first_field_error = aggregate(
            rules,
            lit(None).cast("string"),
            lambda error, rule: coalesce(
                error, declarations.validate_field(rule, payload)
            ),
        )
        is_schema_malformed = rules.isNull() | exists(
            rules, lambda rule: rule["name"].isNull()
        )
        return (
            when(
                envelope.isNull(),
                PROCESSING_ERROR_PREFIX + "the body is not a JSON object",
            )
            .when(
                payload.isNull(), PROCESSING_ERROR_PREFIX + "payload is not an object"
            )
            .when(
                is_schema_malformed,
                PROCESSING_ERROR_PREFIX + "schema.fields is not a list of declarations",
            )
            .otherwise(first_field_error)
        )

    return bind(
        transform(envelope["schema"]["fields"], declarations.field_rule), apply_rules
    )


def _with_validation_result(rows: DataFrame, error: Column) -> DataFrame:
    error_message = col("error_message")
    error_type = when(
        error_message.startswith(PROCESSING_ERROR_PREFIX), PROCESSING_ERROR
    ).otherwise(SCHEMA_ERROR)
    return with_expensive_column(rows, "error_message", error).withColumns(
        {
            "valid": when(error_message.isNull(), VALID).otherwise(INVALID),
            "error_type": when(error_message.isNotNull(), error_type),
        }
    )


def _parse_and_validate(messages: DataFrame) -> DataFrame:
    """Add the validation result columns and ``_envelope``, the fully parsed message (null on the fast path)."""
    body = col("body")
    fast_path_envelope = col("_quick")
    is_fast_path = col("_routine")
    rows = with_expensive_column(
        messages, "_quick", try_parse_strict(body, _FAST_PATH_ENVELOPE_SCHEMA)
    )
    rows = rows.withColumn("_routine", _is_routine(fast_path_envelope))
    rows = with_expensive_column(
        rows, "_envelope", when(~is_fast_path, parse(body, _ENVELOPE_SCHEMA))
    )
    payload = fast_path_envelope["payload"]
    fast_path_error = _business_error(
        payload["event_type"].cast("string"), payload["price"].try_cast("double")
    )
    error = when(is_fast_path, fast_path_error).otherwise(
        _first_error(col("_envelope"))
    )
    return _with_validation_result(rows, error).drop("_quick", "_routine")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Validate each ``body`` and add the ``valid``, ``error_type`` and ``error_message`` columns."""
    return _parse_and_validate(messages).drop("_envelope")


def annotate_messages(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Validate as in ``validate_messages`` and also embed the result in each ``body`` for downstream jobs.

    A message that cannot be processed is replaced by one with the original body in ``raw_data``. These
    messages and valid ones get ``metadata.processed_at``. All messages get ``metadata.message_id``, so
    arrival order can be recovered after archiving. Any previous validation result is overwritten.
    """
    envelope = col("_envelope")
    body = col("body")
    error_type = col("error_type")
    processed_at = times.format_utc_timestamp(
        current_timestamp() if now is None else now
    )
    new_metadata = to_json(
        struct(
            "message_id",
            when(~error_type.eqNullSafe(SCHEMA_ERROR), processed_at).alias(
                "processed_at"
            ),
        )
    )
    existing_metadata = map_filter(
        envelope["metadata"].try_cast(_JSON_OBJECT_TYPE),
        lambda key, _: ~key.isin("message_id", "processed_at"),
    )
    metadata = when(
        size(existing_metadata) > 0,
        merge_json_objects(to_json(existing_metadata), new_metadata),
    ).otherwise(new_metadata)
    annotation = merge_json_objects(
        concat(lit('{"metadata":'), metadata, lit("}")),
        to_json_with_nulls(struct("valid", "error_message", "error_type")),
    )
    content = (
        when(
            error_type == PROCESSING_ERROR,
            to_json_with_nulls(struct(body.alias("raw_data"))),
        )
        .when(_is_annotated(envelope), drop_json_keys(body, _ANNOTATION_SCHEMA.names))
        .otherwise(body)
    )
    return (
        _parse_and_validate(messages)
        .withColumn("body", merge_json_objects(content, annotation))
        .drop("_envelope")
    )


def validate_captured_rows(rows: DataFrame) -> DataFrame:
    """Add the validation result that CDC rows would get as messages, without serializing them.

    The columns are already typed and only ``event_time`` is required, so just three rules need checking.
    """
    is_invalid_time = times.parse_zoned_timestamp(col("event_time")).isNull()
    error = when(is_invalid_time, declarations.format_type_error(lit("event_time")))
    return _with_validation_result(
        rows, error.otherwise(_business_error(col("event_type"), col("price")))
    )


def parse_validation_results(annotated_df: DataFrame) -> DataFrame:
    """Extract the validation result columns from message bodies written by ``annotate_messages``."""
    validation_result = from_json(
        "body", record(valid=STRING, error_type=STRING, error_message=STRING)
    )
    return annotated_df.select("*", inline(array(validation_result)))


def schema_error_message() -> Column:
    """Return the schema validation error message, or null for processing errors, whose text is only diagnostic."""
    return when(col("error_type") == SCHEMA_ERROR, col("error_message")).alias(
        "error_message"
    )


def validation_rates(validated_df: DataFrame, seconds: int = times.SECOND) -> DataFrame:
    """Count total, valid and invalid messages per arrival-time bucket."""
    return validated_df.groupBy(
        times.floor_timestamp("received_at", seconds).alias("second_start")
    ).agg(
        count("*").alias("total"),
        count_if(col("valid") == VALID).alias("success"),
        count_if(col("valid") != VALID).alias("failure"),
    )


def error_report(validated_df: DataFrame) -> DataFrame:
    """Count each error by date and topic, with its share of all messages for that date and topic."""
    error_cols = ["error_type", "error_message"]
    partition_cols = ["received_date", "topic"]
    dated_df = validated_df.select(
        times.utc_date("received_at").alias("received_date"),
        "topic",
        "error_type",
        schema_error_message(),
        "message_id",
    )
    counts_df = dated_df.groupBy(*partition_cols, *error_cols).agg(
        count("*").alias("messages"), F.min("message_id").alias("first_message_id")
    )
    share = col("messages") / F.sum("messages").over(
        Window.partitionBy(*partition_cols)
    )
    report_df = counts_df.select(
        *partition_cols,
        *error_cols,
        "messages",
        share.alias("traffic_share"),
        "first_message_id"
    )
    return report_df.filter(col("error_type").isNotNull())


def invalid_event_alerts(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Build one alert per invalid message, with HIGH severity for schema errors and MEDIUM for others.

    If the error details cannot be parsed, the alert has LOW severity and includes the raw message body.
    """
    error_details = col("_report")
    error_type = when(error_details["error_type"].isNull(), "UNKNOWN").otherwise(
        as_text(error_details["error_type"])
    )
    error_message = when(
        error_details["error_message"].isNull(), "No error message"
    ).otherwise(as_text(error_details["error_message"]))
    is_parseable = error_details.isNotNull() & error_type.isNotNull()
    severity = (
        when(~is_parseable, "LOW")
        .when(error_type.rlike("(?i)schema"), "HIGH")
        .otherwise("MEDIUM")
    )
    parsed_body = parse(col("body"), record(error_type=VARIANT, error_message=VARIANT))
    return with_expensive_column(messages, "_report", parsed_body).select(
        "message_id",
        severity.alias("severity"),
        when(is_parseable, error_type).otherwise(PROCESSING_ERROR).alias("error_type"),
        when(is_parseable, error_message).alias("error_message"),
        when(~is_parseable, col("body")).alias("raw_event"),
        (current_timestamp() if now is None else now).alias("alerted_at"),
    )
