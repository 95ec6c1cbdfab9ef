"""DuckDB reference SQL for the queries in ``features``."""

from clickmill.queries.ingestion_sql import CDC_AFTER_ROWS
from clickmill.queries.shared_sql import (
    FEATURE_COLUMNS,
    FEATURE_VALUE_COLUMNS,
    feature_rows,
    first_per_key,
    is_zoned_timestamp,
    filter_valid_timestamps,
    utc,
)
from clickmill.queries.validation_sql import DECODED_MESSAGES, VALID_PAYLOADS

_HISTORY = f"""(
    SELECT * REPLACE ({utc("event_timestamp")} AS event_timestamp, {utc("created_timestamp")} AS created_timestamp)
    FROM feature_history)"""
_REQUESTS = f"(SELECT request_id, user_id, product_id, {utc('requested_at')} AS requested_at FROM prediction_requests)"
_LATEST_FIRST_ORDER = "event_timestamp DESC, feature_seq DESC"
_STORED_COLUMNS = f"event_timestamp, user_session, {FEATURE_VALUE_COLUMNS}"


def _join_latest_features(join_condition: str) -> str:
    """Build SQL that left joins each request to its entity's latest feature row matching ``join_condition``."""
    return f"""(
        SELECT requests.*, history.* EXCLUDE (user_id, product_id)
        FROM {_REQUESTS} AS requests LEFT JOIN {_HISTORY} AS history
            ON requests.user_id = history.user_id AND requests.product_id = history.product_id AND {join_condition}
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {_LATEST_FIRST_ORDER}) = 1)"""


BACKFILLED_FEATURES = (
    f"SELECT ingest_seq, {FEATURE_COLUMNS} FROM {feature_rows('shop_events')}"
)

_BATCH_COUNT = ", count(*) OVER (PARTITION BY user_session, floor(epoch_us(received_at) / 4000000)) AS in_batch"
REPLAYED_FEATURES = f"""
SELECT ingest_seq, {FEATURE_COLUMNS}, session_count FROM (
    SELECT * REPLACE (in_batch AS activity_count), activity_count AS session_count
    FROM {feature_rows("shop_events", _BATCH_COUNT)})"""

FEATURES_FROM_VALID_MESSAGES = f"""
WITH events AS (FROM ({DECODED_MESSAGES}) WHERE topic = 'tracking.validated' AND valid = 'VALID')
SELECT message_id, {FEATURE_COLUMNS} FROM {feature_rows("events")}"""

FEATURES_FROM_CDC = f"""
WITH events AS (
    FROM ({CDC_AFTER_ROWS})
    WHERE {is_zoned_timestamp("event_time")} AND (price IS NULL OR isnan(price) OR price > 0)
        AND (event_type IS NULL OR event_type IN ('view', 'cart', 'purchase', 'remove_from_cart')))
SELECT change_seq, {FEATURE_COLUMNS} FROM {feature_rows("events")}"""

LATEST_FEATURES = f"""
SELECT user_id, product_id, feature_seq, {_STORED_COLUMNS}
FROM {first_per_key(_HISTORY, "user_id, product_id", _LATEST_FIRST_ORDER)}"""

MATERIALIZED_FEATURES = f"""
WITH runs AS (
    SELECT first_run, unnest(generate_series(first_run, last_run, INTERVAL 1 HOUR)) AS materialized_at FROM (
        SELECT date_trunc('hour', min(created_timestamp)) + INTERVAL 1 HOUR AS first_run,
            date_trunc('hour', max(created_timestamp)) + INTERVAL 1 HOUR AS last_run FROM {_HISTORY})
), taken AS (
    FROM {_HISTORY} JOIN runs ON created_timestamp < materialized_at AND event_timestamp < materialized_at
        AND event_timestamp >= materialized_at - to_hours(CASE WHEN materialized_at = first_run THEN 24 ELSE 1 END))
SELECT user_id, product_id, feature_seq, {_STORED_COLUMNS}, materialized_at
FROM {first_per_key("taken", "user_id, product_id", _LATEST_FIRST_ORDER)}"""

# For streamed rows, activity_count assumes a single batch, so it is an upper bound on the actual count.
ONLINE_STORE_AFTER_STREAM = f"""
WITH offered AS (FROM ({LATEST_FEATURES}) UNION ALL BY NAME FROM ({FEATURES_FROM_VALID_MESSAGES}))
SELECT user_id, product_id, message_id, {_STORED_COLUMNS}
FROM {first_per_key("offered", "user_id, product_id", "event_timestamp DESC, message_id DESC NULLS LAST")}"""

LATEST_FEATURES_PER_REQUEST = f"""
SELECT request_id, user_id, product_id, {FEATURE_VALUE_COLUMNS}
FROM prediction_requests LEFT JOIN ({LATEST_FEATURES}) USING (user_id, product_id)"""

FEATURES_AT_REQUEST_TIME = f"""
SELECT request_id, user_id, product_id, feature_seq, event_timestamp, {FEATURE_VALUE_COLUMNS}
FROM {_join_latest_features("event_timestamp BETWEEN requested_at - INTERVAL 24 HOUR AND requested_at")}"""

FEATURES_AS_SERVED = f"""
SELECT request_id, feature_seq, event_timestamp, {FEATURE_VALUE_COLUMNS}
FROM {_join_latest_features("created_timestamp <= requested_at")}"""

COVERAGE_PER_DAY = f"""
SELECT requested_at::DATE AS request_date, count(*) AS requests, count(*) FILTER (age <= 86400) AS fresh_requests,
    count(*) FILTER (age > 86400) AS expired_requests, count(*) FILTER (age IS NULL) AS unknown_requests,
    avg(greatest(age, 0)) FILTER (age IS NOT NULL) AS avg_age_seconds
FROM (SELECT *, (epoch_us(requested_at) - epoch_us(event_timestamp)) / 1e6 AS age
      FROM {_join_latest_features("created_timestamp <= requested_at")})
GROUP BY ALL"""

# Distinct events, flagged if any copy arrived on time. The watermark must not drop flagged events.
EVENTS_AND_TIMELINESS = f"""
SELECT product_id, event_time, user_id, event_timestamp,
    bool_or(event_timestamp > newest - INTERVAL 60 SECOND) AS in_time
FROM (SELECT *, max(event_timestamp) OVER (ORDER BY ingest_seq) AS newest FROM {filter_valid_timestamps("shop_events")}
      WHERE product_id IS NOT NULL AND user_id IS NOT NULL)
GROUP BY ALL"""

SESSION_WINDOWS = f"""
WITH gaps AS (
    SELECT user_session, event_timestamp, event_timestamp - INTERVAL 24 HOUR
        > lag(event_timestamp) OVER (PARTITION BY user_session ORDER BY event_timestamp) AS is_new
    FROM {filter_valid_timestamps("shop_events")} WHERE user_session IS NOT NULL)
SELECT user_session, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
    count(*) AS activity_count
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_session ORDER BY event_timestamp) AS stretch
      FROM gaps)
GROUP BY user_session, stretch"""

REQUEST_OUTCOMES = f"""
SELECT request_id, (message_id IS NOT NULL)::INT AS is_purchased, message_id, event_timestamp AS purchased_at
FROM (SELECT * REPLACE ({utc("requested_at")} AS requested_at) FROM live_requests) r
LEFT JOIN (FROM {filter_valid_timestamps(VALID_PAYLOADS)} WHERE event_type = 'purchase') p
    ON r.user_id = p.user_id AND r.product_id = p.product_id
        AND event_timestamp > requested_at AND event_timestamp <= requested_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_timestamp, message_id) = 1"""


def _feature_drift_sql(name: str, is_numeric: bool) -> str:
    freq_diff = "count(*) FILTER (is_new) / any_value(week_rows) - count(*) FILTER (NOT is_new) / any_value(baseline_rows)"
    return f"""
    SELECT week_start, '{name}' AS feature_name, week_rows, baseline_rows,
        {"max(abs(to_value))" if is_numeric else "sum(abs(change)) / 2"} AS distance,
        {"NULL" if is_numeric else "sum(unseen)"}::BIGINT AS unseen_rows
    FROM (
        SELECT week_start, week_rows, baseline_rows, {freq_diff} AS change,
            sum({freq_diff}) OVER (PARTITION BY week_start ORDER BY {name}) AS to_value,
            CASE WHEN bool_and(is_new) THEN count({name}) ELSE 0 END AS unseen
        FROM sides GROUP BY week_start, week_rows, baseline_rows, {name})
    GROUP BY week_start, week_rows, baseline_rows"""


_IS_NUMERIC = dict.fromkeys(
    ["brand", "event_weekday", "category_code_level1", "category_code_level2"], False
)
_IS_NUMERIC |= {"price": True, "activity_count": True}
DRIFT_PER_WEEK = f"""
WITH dated AS (
        SELECT *, date_trunc('week', {utc("created_timestamp")} + INTERVAL 1 DAY) - INTERVAL 1 DAY AS stored_in
        FROM feature_history),
    sides AS (
        SELECT *, stored_in = week_start AS is_new, count(*) FILTER (is_new) OVER week AS week_rows,
            count(*) FILTER (NOT is_new) OVER week AS baseline_rows
        FROM (SELECT DISTINCT stored_in AS week_start FROM dated) JOIN dated ON stored_in <= week_start
        WINDOW week AS (PARTITION BY week_start) QUALIFY baseline_rows > 0)
{" UNION ALL ".join(_feature_drift_sql(name, is_numeric) for name, is_numeric in _IS_NUMERIC.items())}"""
