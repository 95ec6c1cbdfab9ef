"""Change data capture (CDC) transformations for the database's events table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    from_json,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_millis,
    try_variant_get,
    when,
)

from clickmill.functions.documents import (
    as_integer,
    as_text,
    parse,
    extract_typed_fields,
    to_variant_schema,
)
from clickmill.functions.events import non_finite_to_null
from clickmill.operators.envelopes import CDC_FIELDS, build_envelope
from clickmill.operators.keyed import first_per_key, with_expensive_column
from clickmill.schemas import (
    BOOLEAN,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    LONG,
    STRING,
    TIMESTAMP,
    VARIANT,
    record,
)

EVENTS_TABLE = "public.events"
PRIMARY_KEY = "event_time"

# CDC operation codes: insert (c), snapshot read (r), update (u) and delete (d).
UPSERT_OPS = ("c", "r", "u")
DELETE_OP = "d"

ROW_VERSION_SCHEMA = record(EVENT_SCHEMA, change_seq=LONG, deleted=BOOLEAN)

# Message kinds on a CDC topic.
CHANGE = "change"
TOMBSTONE = "tombstone"
UNREADABLE = "unreadable"

CHANGE_LOG_SCHEMA = record(
    message_id=LONG,
    change_seq=LONG,
    committed_at=TIMESTAMP,
    source_table=STRING,
    op=STRING,
    before_row=EVENT_SCHEMA,
    after_row=EVENT_SCHEMA,
)
MALFORMED_CHANGE_SCHEMA = record(
    message_id=LONG, received_at=TIMESTAMP, body=STRING, reject_reason=STRING
)

_SOURCE_SCHEMA = record(schema=VARIANT, table=VARIANT, lsn=VARIANT, ts_ms=VARIANT)
_PAYLOAD_SCHEMA = record(
    op=VARIANT,
    source=_SOURCE_SCHEMA,
    before=to_variant_schema(EVENT_SCHEMA),
    after=to_variant_schema(EVENT_SCHEMA),
)
_MILLIS_BEFORE_YEAR_10000 = 253_402_300_800_000


def from_messages(messages: DataFrame) -> DataFrame:
    """Parse JSON CDC messages, with or without a ``payload`` wrapper, and classify them by ``kind``.

    Valid changes populate the CHANGE_LOG_SCHEMA columns, and malformed messages the MALFORMED_CHANGE_SCHEMA columns.
    """

    def extract_row_image(name: str) -> Column:
        return when(
            change[name].isNotNull(),
            struct(*extract_typed_fields(change[name], EVENT_SCHEMA)),
        )

    document = col("_document")
    change = col("_change")
    payload = coalesce(try_variant_get(document, "$.payload", "variant"), document)
    parsed_df = with_expensive_column(
        messages, "_document", parse(col("body"), VARIANT)
    )
    parsed_df = with_expensive_column(
        parsed_df,
        "_change",
        try_variant_get(payload, "$", _PAYLOAD_SCHEMA.simpleString()),
    )

    op = as_text(change["op"])
    source = change["source"]
    table = concat(as_text(source["schema"]), lit("."), as_text(source["table"]))
    commit_millis = as_integer(source["ts_ms"])
    committed_at = when(
        commit_millis.between(0, _MILLIS_BEFORE_YEAR_10000),
        timestamp_millis(commit_millis),
    )
    is_tombstone = isnull("body") | is_variant_null(payload)
    reject_reason = (
        when(is_tombstone, None)
        .when(document.isNull(), "The body is not JSON")
        .when(change.isNull(), "The content is not an object")
        .when(
            ~op.isin(*UPSERT_OPS, DELETE_OP).eqNullSafe(True), "Missing or unknown op"
        )
        .when(
            table.isNull() | as_integer(source["lsn"]).isNull(),
            "Missing table or position in source",
        )
        .when(
            when(op == DELETE_OP, change["before"]).otherwise(change["after"]).isNull(),
            "Missing row image",
        )
    )
    kind = (
        when(is_tombstone, TOMBSTONE)
        .when(isnull("reject_reason"), CHANGE)
        .otherwise(UNREADABLE)
    )
    change_columns = {
        "change_seq": as_integer(source["lsn"]),
        "committed_at": coalesce(committed_at, "received_at"),
        "source_table": table,
        "op": op,
        "before_row": extract_row_image("before"),
        "after_row": extract_row_image("after"),
    }
    return (
        parsed_df.withColumn("reject_reason", reject_reason)
        .withColumn("kind", kind)
        .select(
            *("message_id", "received_at", "kind", "reject_reason"),
            when(col("kind") == UNREADABLE, col("body")).alias("body"),
            *(
                when(col("kind") == CHANGE, value).alias(name)
                for name, value in change_columns.items()
            ),
        )
    )


def with_row_image(changes: DataFrame) -> DataFrame:
    """Add the event fields from each change's row image: the before image for deletes, otherwise the after image."""
    row_image = when(col("op") == DELETE_OP, col("before_row")).otherwise(
        col("after_row")
    )
    return changes.withColumns({name: row_image[name] for name in EVENT_FIELDS})


def extract_upserts(changes: DataFrame, table: str = EVENTS_TABLE) -> DataFrame:
    """Return the after image of each upsert to ``table``, ignoring deletes and tombstones."""
    is_upsert = (
        (col("source_table") == table)
        & col("op").isin(*UPSERT_OPS)
        & isnotnull("after_row")
    )
    return changes.filter(is_upsert).select("change_seq", "committed_at", "after_row.*")


def encode_rows(upserts: DataFrame, topic: str) -> DataFrame:
    """Encode each row from ``extract_upserts`` as a message. Non-finite prices are invalid JSON and become null."""
    return upserts.withColumn("price", non_finite_to_null(col("price"))).select(
        col("change_seq").alias("message_id"),
        lit(topic).alias("topic"),
        col("committed_at").alias("received_at"),
        build_envelope(CDC_FIELDS).alias("body"),
    )


def decode_rows(messages: DataFrame) -> DataFrame:
    """Decode messages into upsert rows. This is the exact inverse of ``encode_rows``."""
    payload = from_json("body", record(payload=EVENT_SCHEMA))["payload"]
    return messages.select(
        col("message_id").alias("change_seq"),
        col("received_at").alias("committed_at"),
        inline(array(payload)),
    )


def build_row_versions(changes: DataFrame, table: str = EVENTS_TABLE) -> DataFrame:
    """Convert each change into a row version for its primary key: an upserted row or a delete marker."""
    table_changes = changes.filter(
        (col("source_table") == table) & col("op").isin(*UPSERT_OPS, DELETE_OP)
    )
    versions = with_row_image(table_changes).withColumn(
        "deleted", col("op") == DELETE_OP
    )
    return versions.select(ROW_VERSION_SCHEMA.names).filter(isnotnull(PRIMARY_KEY))


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per key. Delete markers are retained so a redelivered insert cannot undo a delete."""
    return first_per_key(versions, [PRIMARY_KEY], desc("change_seq"))


def get_current_rows(versions: DataFrame) -> DataFrame:
    """Return the current table snapshot, given the latest version of each key."""
    return versions.filter(~col("deleted")).drop("deleted")
