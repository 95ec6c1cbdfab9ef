"""Validate a payload field against its declaration in the message's embedded schema.

A declaration takes its field name from ``field``, falling back to ``name``. Its ``type`` is a single
type or a union (a list of types). Each validator returns an error message, or null if the field is valid.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    try_element_at,
    when,
)

from clickmill.functions.documents import as_text, bind, is_numeric_type
from clickmill.functions.times import parse_zoned_timestamp
from clickmill.schemas import VARIANT, record

FIELD_DECLARATION_SCHEMA = record(
    field=VARIANT, name=VARIANT, type=VARIANT, optional=VARIANT
)

# Allowed event types and the error messages for the two business rules.
EVENT_TYPES = ("view", "cart", "purchase", "remove_from_cart")
INVALID_EVENT_TYPE_ERROR = f"Event type should be one of: {', '.join(EVENT_TYPES)}"
NON_POSITIVE_PRICE_ERROR = "Price should be greater than 0"

# Errors with this prefix mean that the check could not be evaluated.
PROCESSING_ERROR_PREFIX = "Processing error: "

# Logical time types in Debezium CDC schemas. They override the declared type.
LOGICAL_TYPE_PREFIX = "io.debezium.time."
EPOCH_TYPES = ("io.debezium.time.MicroTimestamp", "io.debezium.time.Timestamp")
ZONED_TIMESTAMP_TYPE = "io.debezium.time.ZonedTimestamp"


def format_type_error(field_name: Column) -> Column:
    """Build the type mismatch error message for a field."""
    return concat(lit("Field "), field_name, lit(" has invalid type"))


def field_rule(declaration: Column) -> Column:
    """Convert a declaration to a validation rule: a struct of ``name``, ``type``, ``optional`` and ``nullable``.

    ``name`` is null if the input is not a field declaration.
    """
    parsed_declaration = struct(
        as_text(declaration["field"]).alias("field"),
        as_text(declaration["name"]).alias("name"),
        declaration["type"].try_cast("array<string>").alias("union"),
        to_json(declaration["optional"]).eqNullSafe("true").alias("optional"),
    )

    def build_rule(parsed: Column) -> Column:
        logical_type = when(
            parsed["name"].startswith(LOGICAL_TYPE_PREFIX), parsed["name"]
        )
        first_member = get(array_remove(parsed["union"], "null"), 0)
        declared_type = when(
            parsed["union"].isNull(), declaration["type"].cast("string")
        ).otherwise(first_member)
        return struct(
            when(parsed["field"] != "", parsed["field"])
            .otherwise(parsed["name"])
            .alias("name"),
            coalesce(logical_type, declared_type).alias("type"),
            parsed["optional"].alias("optional"),
            when(parsed["union"].isNull(), parsed["optional"])
            .otherwise(array_position(parsed["union"], "null") > 0)
            .alias("nullable"),
        )

    return bind(parsed_declaration, build_rule)


def validate_presence(rule: Column) -> Column:
    """Return the error for a missing key unless the field is optional. A nullable union does not make it optional."""
    return when(
        ~rule["optional"], concat(lit("Field "), rule["name"], lit(" is required"))
    )


def validate_type(rule: Column, value: Column, value_type: Column) -> Column:
    """Validate a value's JSON type. Booleans count as 1 and 0, and unknown declared types pass."""
    expected = rule["type"]
    is_integer = value_type.isin("BIGINT", "BOOLEAN")
    is_valid = (
        when(value_type == "VOID", rule["nullable"])
        .when(expected == "string", value_type == "STRING")
        .when(expected.isin("long", "int64"), is_integer)
        .when(expected == "double", is_integer | is_numeric_type(value_type))
        .when(expected == "boolean", value_type == "BOOLEAN")
        .when(
            expected == ZONED_TIMESTAMP_TYPE,
            (value_type == "STRING")
            & parse_zoned_timestamp(value.cast("string")).isNotNull(),
        )
        .when(expected.isin(*EPOCH_TYPES), is_integer & (value.try_cast("long") >= 0))
        .otherwise(True)
    )
    return when(~is_valid, format_type_error(rule["name"]))


def validate_price(price: Column) -> Column:
    """Validate that a price is positive. Nulls pass."""
    return when(price <= 0, NON_POSITIVE_PRICE_ERROR)


def validate_event_type(event_type: Column) -> Column:
    """Validate that an event type is in ``EVENT_TYPES`` (case-sensitive). Nulls pass."""
    return when(~event_type.isin(*EVENT_TYPES), INVALID_EVENT_TYPE_ERROR)


def validate_value(rule: Column, value: Column, value_type: Column) -> Column:
    """Apply the business rules to non-null ``price`` and ``event_type`` values."""
    price_check = when(
        is_numeric_type(value_type) | (value_type == "BOOLEAN"),
        validate_price(value.try_cast("double")),
    )
    return when(
        value_type != "VOID",
        when(
            rule["name"] == "price",
            price_check.otherwise(PROCESSING_ERROR_PREFIX + "price is not a number"),
        ).when(rule["name"] == "event_type", validate_event_type(value.cast("string"))),
    )


def validate_field(rule: Column, payload: Column) -> Column:
    """Return a field's first validation error, checking presence, then type, then value."""

    def get_first_error(value: Column) -> Column:
        error_if_present = bind(
            schema_of_variant(value),
            lambda value_type: coalesce(
                validate_type(rule, value, value_type),
                validate_value(rule, value, value_type),
            ),
        )
        return when(value.isNull(), validate_presence(rule)).otherwise(error_if_present)

    return bind(try_element_at(payload, rule["name"]), get_first_error)
