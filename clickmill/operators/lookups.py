"""Online and point-in-time feature lookups for prediction requests.

An entity is a user-product pair. Its latest row has the greatest ``event_timestamp``, with ties
broken by the greatest ``feature_seq``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from clickmill.functions import times
from clickmill.operators.keyed import (
    first_per_key,
    fits_broadcast,
    lookup_join,
    prune_to_keys,
)
from clickmill.operators.running import running_max
from clickmill.runtime import materialize
from clickmill.schemas import FEATURE_VALUES_SCHEMA, ENTITY_KEYS

# How long a feature row counts as fresh.
FEATURE_TTL_SECONDS = times.DAY

# Columns that a lookup adds to a request. The first two determine which row is the latest.
LOOKUP_RESULT_COLUMNS = ("event_timestamp", "feature_seq", *FEATURE_VALUES_SCHEMA.names)


def latest_features(history: DataFrame) -> DataFrame:
    """Return the latest feature row for each entity."""
    return first_per_key(
        history, ENTITY_KEYS, desc("event_timestamp"), desc("feature_seq")
    )


def online_lookup(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Join each request to its entity's features, regardless of age. Unknown entities get nulls."""
    return lookup_join(
        requests,
        latest.select(*ENTITY_KEYS, *LOOKUP_RESULT_COLUMNS),
        ENTITY_KEYS,
        spread_by="request_id",
    )


def nullify_expired_features(
    lookup_results: DataFrame, ttl_seconds: int = FEATURE_TTL_SECONDS
) -> DataFrame:
    """Set the lookup columns to null where the features were older than the TTL at request time."""
    is_fresh = col("event_timestamp") >= times.add_seconds("requested_at", -ttl_seconds)
    return lookup_results.withColumns(
        {name: when(is_fresh, col(name)) for name in LOOKUP_RESULT_COLUMNS}
    )


def newest_in_history(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Run ``online_lookup`` directly against the feature history, for use without an online store."""
    return online_lookup(
        requests, latest_features(prune_to_keys(history, requests, ENTITY_KEYS))
    )


def _prune_history(
    history: DataFrame, requests: DataFrame, ttl_seconds: int | None
) -> DataFrame:
    """Filter a large history to the time range the requests need and, for small batches, to their entities."""
    if fits_broadcast(history):
        return history
    min_ts, max_ts = requests.agg(
        *(unix_micros(agg_fn("requested_at")) for agg_fn in (F.min, F.max))
    ).first()
    history = history.filter(col("_at") <= timestamp_micros(lit(max_ts or 0)))
    if ttl_seconds is not None:
        history = history.filter(
            col("_at")
            >= times.add_seconds(timestamp_micros(lit(min_ts or 0)), -ttl_seconds)
        )
    pruned = prune_to_keys(history, requests, ENTITY_KEYS)
    return history if pruned is history else materialize(pruned)


def _as_of_join(
    requests: DataFrame,
    history: DataFrame,
    time_column: str,
    ttl_seconds: int | None = None,
) -> DataFrame:
    """Join each request to its entity's latest feature row with ``time_column`` at or before the request.

    Features and requests are unioned into one timeline per entity, and the latest row is forward-filled.
    This scales linearly with the row count, whereas a range join would pair each request with each feature row.
    """
    feature_struct = struct(
        *(name for name in LOOKUP_RESULT_COLUMNS if name in history.columns)
    )
    feature_rows = history.select(
        *ENTITY_KEYS,
        col(time_column).alias("_at"),
        lit(False).alias("_is_request"),
        col("feature_seq").alias("_id"),
        feature_struct.alias("answer"),
    )
    request_rows = requests.withColumns(
        {"_at": col("requested_at"), "_is_request": lit(True), "_id": col("request_id")}
    )
    timeline = request_rows.unionByName(
        _prune_history(feature_rows, requests, ttl_seconds), allowMissingColumns=True
    )
    filled = running_max(
        timeline,
        "answer",
        col("answer"),
        order=["_at", "_is_request", "_id"],
        keys=ENTITY_KEYS,
    )
    return filled.filter("_is_request").select(*requests.columns, "answer.*")


def point_in_time_lookup(
    requests: DataFrame, history: DataFrame, ttl_seconds: int = FEATURE_TTL_SECONDS
) -> DataFrame:
    """Add the latest unexpired features as of each request, based on event time."""
    return nullify_expired_features(
        _as_of_join(requests, history, "event_timestamp", ttl_seconds), ttl_seconds
    )


def as_served_lookup(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Add the features that the online store held at request time. No TTL is applied."""
    return _as_of_join(requests, history, "created_timestamp")


def feature_coverage(
    requests: DataFrame, history: DataFrame, ttl_seconds: int = FEATURE_TTL_SECONDS
) -> DataFrame:
    """Return daily counts of requests with fresh, expired or missing features, and the mean age of matched features."""
    served = as_served_lookup(
        requests.select("request_id", "requested_at", *ENTITY_KEYS),
        history.select(
            *ENTITY_KEYS, "event_timestamp", "feature_seq", "created_timestamp"
        ),
    )
    age = times.seconds_between("event_timestamp", "requested_at")
    return served.groupBy(times.utc_date("requested_at").alias("request_date")).agg(
        count("*").alias("requests"),
        count_if(age <= ttl_seconds).alias("fresh_requests"),
        count_if(age > ttl_seconds).alias("expired_requests"),
        count_if(age.isNull()).alias("unknown_requests"),
        avg(when(age < 0, 0.0).otherwise(age)).alias("avg_age_seconds"),
    )
