"""Outcome labels for prediction requests: whether the user later purchased the product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    isnotnull,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from clickmill.functions import times
from clickmill.operators import refine
from clickmill.operators.envelopes import decode_messages
from clickmill.operators.keyed import first_per_key
from clickmill.operators.lookups import FEATURE_TTL_SECONDS
from clickmill.operators.running import running_max
from clickmill.operators.validation import VALID, validate_messages
from clickmill.schemas import INT, LONG, ENTITY_KEYS, TIMESTAMP, record

PURCHASE = record(
    user_id=LONG, product_id=LONG, purchased_at=TIMESTAMP, message_id=LONG
)
OUTCOME_SCHEMA = record(
    record(request_id=LONG, requested_at=TIMESTAMP), PURCHASE, is_purchased=INT
)


def extract_purchases(messages: DataFrame) -> DataFrame:
    """Extract valid purchases with both entity keys and a parseable timestamp from raw messages."""
    events = (
        decode_messages(messages)
        .filter(col("event_type") == "purchase")
        .dropna(subset=list(ENTITY_KEYS))
    )
    valid_purchases = validate_messages(refine.filter_valid_timestamps(events)).filter(
        col("valid") == VALID
    )
    return valid_purchases.withColumnRenamed("event_timestamp", "purchased_at").select(
        PURCHASE.names
    )


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """Deduplicate purchases by entity and timestamp, keeping the first message so redelivery is idempotent."""
    return purchases.groupBy(*ENTITY_KEYS, "purchased_at").agg(
        F.min("message_id").alias("message_id")
    )


def label_requests(
    requests: DataFrame,
    purchases: DataFrame,
    horizon_seconds: int = FEATURE_TTL_SECONDS,
) -> DataFrame:
    """Label each request with its entity's first purchase strictly after the request and within the horizon.

    Requests and purchases are unioned into one timeline per entity, which is scanned in reverse
    chronological order to backward-fill the next purchase.
    """
    # Bitwise NOT reverses integer ordering and cannot overflow.
    purchase_rows = purchases.select(
        *ENTITY_KEYS,
        bitwise_not(unix_micros("purchased_at")).alias("_ago"),
        "message_id"
    )
    request_rows = requests.select(
        *ENTITY_KEYS,
        bitwise_not(unix_micros("requested_at")).alias("_ago"),
        *OUTCOME_SCHEMA.names[:2]
    )
    purchase_sort_key = when(
        isnotnull("message_id"), struct("_ago", bitwise_not("message_id").alias("_id"))
    )
    timeline = request_rows.unionByName(purchase_rows, allowMissingColumns=True)
    filled = running_max(
        timeline,
        "_next",
        purchase_sort_key,
        order=["_ago", "message_id", "request_id"],
        keys=ENTITY_KEYS,
    )

    purchased_at = timestamp_micros(bitwise_not("_next._ago"))
    within_horizon = purchased_at <= times.add_seconds("requested_at", horizon_seconds)
    outcome_columns = {
        "purchased_at": when(within_horizon, purchased_at),
        "message_id": when(within_horizon, bitwise_not("_next._id")),
        "is_purchased": when(within_horizon, 1).otherwise(0),
    }
    return (
        filled.filter(isnotnull("request_id"))
        .withColumns(outcome_columns)
        .select(OUTCOME_SCHEMA.names)
    )


def earliest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Deduplicate outcomes by request, keeping the one with the earliest purchase."""
    return first_per_key(
        outcomes, ["request_id"], asc_nulls_last("purchased_at"), "message_id"
    )
