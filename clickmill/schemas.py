"""Explicit schemas for events, messages and feature rows. Schemas are never inferred."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(10, 2)
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a StructType from the fields of ``base_schemas``, followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENT_SCHEMA = record(
    event_time=STRING,
    event_type=STRING,
    product_id=LONG,
    category_id=LONG,
    category_code=STRING,
    brand=STRING,
    price=DOUBLE,
    user_id=LONG,
    user_session=STRING,
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)

# Events that match on these keys are duplicates, regardless of event type or session.
EVENT_DEDUP_KEYS = ("product_id", "event_time", "user_id")

MESSAGE_SCHEMA = record(
    message_id=LONG, topic=STRING, received_at=TIMESTAMP, body=STRING
)

# Composite key used to store and look up features.
ENTITY_KEYS = ("user_id", "product_id")

FEATURE_VALUES_SCHEMA = record(
    price=DOUBLE,
    brand=STRING,
    category_code_level1=STRING,
    category_code_level2=STRING,
    event_weekday=INT,
    activity_count=LONG,
    is_purchased=INT,
)
FEATURE_ROW_SCHEMA = record(
    record(
        event_timestamp=TIMESTAMP, user_id=LONG, product_id=LONG, user_session=STRING
    ),
    FEATURE_VALUES_SCHEMA,
)
FEATURE_HISTORY_SCHEMA = record(
    record(feature_seq=LONG), FEATURE_ROW_SCHEMA, created_timestamp=TIMESTAMP
)

DIM_USER_SCHEMA = record(user_id=LONG)
DIM_PRODUCT_SCHEMA = record(
    product_id=LONG, brand=STRING, price=MONEY, price_tier=STRING
)
CATEGORY_LEVELS_SCHEMA = record(
    category_l1=STRING, category_l2=STRING, category_l3=STRING
)
DIM_CATEGORY_SCHEMA = record(
    record(category_id=LONG, category_code=STRING), CATEGORY_LEVELS_SCHEMA
)
DIM_DATE_SCHEMA = record(event_date=DATE, event_hour=INT, day_of_week=STRING)
FACT_SCHEMA = record(
    event_type=STRING,
    user_id=LONG,
    product_id=LONG,
    category_id=LONG,
    event_date=DATE,
    event_timestamp=TIMESTAMP,
    user_session=STRING,
    events_in_session=LONG,
    ingest_seq=LONG,
)
# Stored facts keep the raw event_time string because it is part of the deduplication key used by later loads.
STORED_FACT_SCHEMA = record(record(event_id=LONG), FACT_SCHEMA, event_time=STRING)
