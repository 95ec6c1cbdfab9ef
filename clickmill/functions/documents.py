"""Strict JSON parsing.

``from_json`` cannot distinguish a missing key from a null, and coerces the number 1 to the string "1".
These functions first parse the declared keys as variants, which preserve the JSON type, and then
cast each one to its SQL type.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_values,
    map_zip_with,
    octet_length,
    replace,
    schema_of_variant,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from clickmill.schemas import DOUBLE, INT, LONG, STRING, VARIANT, record


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def parse(text: Column, schema: DataType) -> Column:
    """Parse ``text`` as ``schema``, returning null unless it is exactly one JSON value of that top-level type.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel second element, which trailing content displaces.
    """
    sentinel = F.hash(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return bind(
        wrapped,
        lambda items: when(
            try_variant_get(items, "$[1]", "string") == sentinel,
            try_variant_get(items, "$[0]", schema.simpleString()),
        ),
    )


def try_parse_strict(text: Column, schema: StructType) -> Column:
    """Parse a JSON object, returning null if any part does not match ``schema``. Faster than ``parse``."""
    sentinel = F.hash(text)
    wrapped = from_json(
        concat(
            lit('{"items":['),
            text,
            lit(',{"_seal":'),
            sentinel.cast("string"),
            lit("}]}"),
        ),
        record(items=ArrayType(record(schema, _seal=INT)), misfit=STRING),
        {
            "columnNameOfCorruptRecord": "misfit",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    return bind(
        wrapped,
        lambda parsed: when(
            parsed["misfit"].isNull() & (get(parsed["items"], 1)["_seal"] == sentinel),
            get(parsed["items"], 0),
        ),
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object. Returns false for null."""
    return parse(text, record(any_key=VARIANT)).isNotNull()


def is_numeric_type(value_type: Column) -> Column:
    """Check whether a type name from ``schema_of_variant`` represents a JSON number."""
    return value_type.isin("BIGINT", "DOUBLE") | value_type.startswith("DECIMAL")


def as_text(value: Column) -> Column:
    """Cast a JSON string to a SQL string, returning null for any other value."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer that fits in 64 bits to a long, returning null for any other value, including ``1.0``."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("long"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to a double, returning null for any other value."""
    return when(is_numeric_type(schema_of_variant(value)), value.cast("double"))


_VARIANT_CONVERTERS = {STRING: as_text, LONG: as_integer, DOUBLE: as_number}


def to_variant_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every field as a variant, for parsing the input to ``extract_typed_fields``."""
    return record(**dict.fromkeys(schema.names, VARIANT))


def extract_typed_fields(parsed: Column, schema: StructType) -> list[Column]:
    """Return one column per field of ``schema``, null where the key is missing or has the wrong type."""
    return [
        _VARIANT_CONVERTERS[field.dataType](parsed[field.name]).alias(field.name)
        for field in schema
    ]


def to_json_with_nulls(value: Column) -> Column:
    """Serialize to JSON with null fields included, since a missing key is not equivalent to a null."""
    return to_json(value, {"ignoreNullFields": "false"})


def merge_json_objects(left: Column, right: Column) -> Column:
    """Merge two JSON object strings. The objects must be non-empty and have no keys in common."""

    def concat_members(text: Column) -> Column:
        # Slice by byte offset, because counting characters scans the whole string.
        members_end = (
            octet_length(text) - octet_length(substring_index(text, "}", -1)) - 1
        )
        members = substring(text.cast("binary"), 1, members_end)
        return concat(members, lit(b","), substr(right.cast("binary"), lit(2))).cast(
            "string"
        )

    return bind(left, concat_members)


def drop_json_keys(document: Column, keys: Sequence[str]) -> Column:
    """Remove the given top-level keys from a JSON object string."""

    def serialize_member(key: Column, value: Column, text: Column) -> Column:
        # A variant serializes 1.0 as 1, which would change its JSON type, so use it only for strings and nulls.
        serialized = when(
            as_text(value).isNotNull() | text.isNull(), to_json(value)
        ).otherwise(text)
        return when(
            ~key.isin(*keys), concat_ws(":", to_json(key.cast(VARIANT)), serialized)
        )

    variants = parse(document, MapType(STRING, VARIANT))
    strings = from_json(document, MapType(STRING, STRING))
    return concat(
        lit("{"),
        array_join(map_values(map_zip_with(variants, strings, serialize_member)), ","),
        lit("}"),
    )


def to_single_line_json(document: Column) -> Column:
    """Replace line breaks with spaces. Safe for valid JSON, where raw line breaks only occur between tokens."""
    return replace(replace(document, lit("\n"), lit(" ")), lit("\r"), lit(" "))
