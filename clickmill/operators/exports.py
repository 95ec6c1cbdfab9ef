"""Event import and export: CSV parsing, normalisation for the source table, and timestamp formatting."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)

from clickmill.functions import times
from clickmill.functions.events import nan_to_null
from clickmill.operators.keyed import lookup_join, with_expensive_column
from clickmill.schemas import (
    DOUBLE,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)

CSV_HEADER = ",".join(EVENT_FIELDS)

# Quotes inside a quoted field are doubled, there is no other escape character, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

SOURCE_ROW_SCHEMA = record(
    record(event_timestamp=TIMESTAMP, ingest_seq=LONG), EVENT_SCHEMA[1:]
)
# Source table constraints: maximum text column lengths (in code points) and NOT NULL columns.
SOURCE_TEXT_LIMITS = {
    "event_type": 50,
    "category_code": 255,
    "brand": 255,
    "user_session": 255,
}
SOURCE_REQUIRED_COLUMNS = ("product_id", "category_id", "user_id")

# Accepted names for the event time column, in order of preference.
TIME_COLUMNS = ("event_time", "timestamp", "event_timestamp")

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{8}}\z"
_NUMERIC_PATTERNS = {
    LONG: r"\A[+-]?\d+\z",
    DOUBLE: r"\A[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z",
}
_NUMERIC_FIELDS = {
    field.name: field.dataType
    for field in EVENT_SCHEMA
    if field.dataType in _NUMERIC_PATTERNS
}


def _split_lines(lines: DataFrame) -> DataFrame:
    """Split each CSV data line into string columns. ``complete`` flags lines with exactly nine fields."""
    string_schema = record(**dict.fromkeys(EVENT_FIELDS, STRING))
    # Validate the field count first, because Spark's parser pads short lines and fails on very long ones.
    parsed = when(
        col("line_text").rlike(_CSV_LINE_PATTERN),
        from_csv("line_text", string_schema.toDDL(), CSV_DIALECT),
    )
    data_lines = lines.filter(~col("line_text").isin("", CSV_HEADER))
    return with_expensive_column(data_lines, "_fields", parsed).select(
        *lines.columns,
        *(nullif(col("_fields")[name], lit("")).alias(name) for name in EVENT_FIELDS),
        isnotnull("_fields").alias("complete"),
    )


def _parse_number(name: str, text: Column) -> Column:
    """Parse ``text`` as the numeric field ``name``, or null if invalid. A plain cast would accept forms like ``NaN``."""
    data_type = _NUMERIC_FIELDS[name]
    return when(text.rlike(_NUMERIC_PATTERNS[data_type]), text.try_cast(data_type))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV data line into typed event fields, setting ``reject_reason`` if parsing fails."""
    numeric_columns = {name: _parse_number(name, col(name)) for name in _NUMERIC_FIELDS}
    all_numbers_valid = reduce(
        and_,
        (isnull(name) | value.isNotNull() for name, value in numeric_columns.items()),
    )
    reject_reason = when(~col("complete"), "Wrong number of fields").when(
        ~all_numbers_valid, "Unreadable number"
    )
    return _split_lines(lines).withColumns(
        {**numeric_columns, "reject_reason": reject_reason}
    )


def normalize_events(events: DataFrame) -> DataFrame:
    """Parse ``event_time`` (a timestamp string or epoch microseconds) into ``event_timestamp``.

    Negative prices are clamped to 0 and NaN prices become null.
    """
    price = nan_to_null("price")
    normalized_columns = {
        "event_time": times.parse_micros_or_timestamp(col("event_time")),
        "price": when(price <= 0, 0.0).otherwise(price),
    }
    return events.withColumns(normalized_columns).withColumnRenamed(
        "event_time", "event_timestamp"
    )


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Parse complete data lines leniently and apply ``normalize_events``. An invalid value nulls only its own column."""
    numeric_columns = {
        name: _parse_number(name, trim(name)) for name in _NUMERIC_FIELDS
    }
    return normalize_events(
        _split_lines(lines).filter("complete").withColumns(numeric_columns)
    ).drop("line_text", "complete")


def source_reject_reason() -> Column:
    """Return the first source table constraint violation for a normalised row, or null if it is valid."""
    return coalesce(
        when(isnull("event_timestamp"), "Unreadable event_time"),
        *(when(isnull(name), f"Missing {name}") for name in SOURCE_REQUIRED_COLUMNS),
        *(
            when(length(name) > max_length, f"Overlong {name}")
            for name, max_length in SOURCE_TEXT_LIMITS.items()
        ),
    )


def time_column(events: DataFrame) -> str:
    """Return the first of TIME_COLUMNS present in ``events``. Raises ``ValueError`` if there is none."""
    for name in TIME_COLUMNS:
        if name in events.columns:
            return name
    raise ValueError(
        f"None of {', '.join(TIME_COLUMNS)} is among the columns: {', '.join(events.columns)}"
    )


def with_formatted_time_columns(events: DataFrame) -> DataFrame:
    """Add the event time truncated to seconds, its date parts, and the session start and end, formatted in UTC.

    The time column may be a string or a timestamp. Missing or unparseable times give null time columns,
    and a null session gives null session bounds.
    """
    column_name = time_column(events)
    event_time = (
        times.parse_timestamp(col(column_name))
        if events.schema[column_name].dataType == STRING
        else col(column_name)
    )
    timestamped_df = with_expensive_column(
        events, "event_timestamp", times.floor_timestamp(event_time, times.SECOND)
    )
    session_bounds = (
        timestamped_df.filter(isnotnull("user_session"))
        .groupBy("user_session")
        .agg(
            times.format_utc_timestamp(F.min("event_timestamp"), " ").alias(
                "session_start"
            ),
            times.format_utc_timestamp(F.max("event_timestamp"), " ").alias(
                "session_end"
            ),
        )
    )
    salted_df = timestamped_df.withColumn("_spread", xxhash64(to_json(struct("*"))))
    date = times.utc_date("event_timestamp")
    formatted_columns = {
        "event_timestamp": times.format_utc_timestamp("event_timestamp", " "),
        "event_date": date.cast("string"),
        "event_hour": times.utc_hour("event_timestamp"),
        "day_of_week": times.day_name(date),
    }
    joined_df = lookup_join(
        salted_df, session_bounds, ["user_session"], "_spread", counted=events
    )
    return joined_df.drop("_spread").withColumns(formatted_columns)
