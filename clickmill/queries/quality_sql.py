"""DuckDB reference SQL for the queries in ``quality``."""

from clickmill.queries.shared_sql import (
    CATEGORY_LEVEL_COLUMNS,
    EVENT_COLUMNS,
    HAS_REQUIRED_FIELDS,
    HOURLY_EVENTS,
    KNOWN_PRICE,
    PRICE_TIER,
    filter_accepted_events,
    parse_timestamp,
    filter_valid_timestamps,
    utc,
)


def _column_profile_sql(name: str) -> str:
    value_expr = KNOWN_PRICE if name == "price" else name
    id_expr = name if name.endswith("_id") else "NULL::BIGINT"
    price_expr = value_expr if name == "price" else "NULL::DOUBLE"
    return f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({value_expr}) AS null_count,
        min({id_expr}) AS min_id, max({id_expr}) AS max_id, min({price_expr}) AS min_price, max({price_expr}) AS max_price
        FROM shop_events"""


COLUMN_PROFILES = " UNION ALL ".join(
    map(_column_profile_sql, EVENT_COLUMNS.split(", "))
)

BRONZE_METRICS_PER_LOAD = f"""
SELECT load_hour, count(*) AS total_records, count(*) FILTER (failed = 0) AS valid_records,
    count(*) FILTER (failed > 0) AS invalid_records, count(*) FILTER (failed = 1) AS missing_event_time,
    count(*) FILTER (failed = 2) AS missing_event_type, count(*) FILTER (failed = 3) AS missing_product_id,
    count(*) FILTER (failed = 4) AS missing_user_id
FROM (SELECT load_hour, CASE WHEN coalesce(event_time, '') = '' THEN 1 WHEN coalesce(event_type, '') = '' THEN 2
        WHEN coalesce(product_id, 0) = 0 THEN 3 WHEN coalesce(user_id, 0) = 0 THEN 4 ELSE 0 END AS failed
      FROM {HOURLY_EVENTS})
GROUP BY ALL"""

SILVER_METRICS_PER_LOAD = f"""
WITH kept AS (
    SELECT *, count(*) OVER same - 1 AS copies FROM {filter_accepted_events(HOURLY_EVENTS)}
    WINDOW same AS (PARTITION BY load_hour, product_id, event_time, user_id)
    QUALIFY ingest_seq = min(ingest_seq) OVER same)
SELECT load_hour, count(*) AS total_records, sum(copies)::BIGINT AS duplicate_records,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT user_session) AS unique_sessions,
    avg(session_size) FILTER (user_session IS NOT NULL) AS avg_session_events,
    count(*) FILTER (tier = 'low') AS tier_low, count(*) FILTER (tier = 'medium') AS tier_medium,
    count(*) FILTER (tier = 'high') AS tier_high, count(*) FILTER (tier = 'luxury') AS tier_luxury
FROM (SELECT *, count(*) OVER (PARTITION BY load_hour, user_session) AS session_size, {PRICE_TIER} AS tier FROM kept)
GROUP BY ALL"""

_LOAD_COUNTS = f"""(
    SELECT load_hour, count(*) AS total, count(*) FILTER (is_valid) AS valid,
        count(DISTINCT (product_id, event_time, user_id)) FILTER (is_valid) AS distinct_valid,
        count(DISTINCT (product_id, event_time, user_id)) FILTER (is_valid AND is_readable) AS distinct_readable
    FROM (SELECT *, {HAS_REQUIRED_FIELDS} AS is_valid, {parse_timestamp("event_time")} IS NOT NULL AS is_readable
          FROM {HOURLY_EVENTS})
    GROUP BY ALL)"""

ROW_COUNT_CHECKS = f"""
WITH loads AS {_LOAD_COUNTS}
SELECT *, observed BETWEEN min_value AND max_value AS success FROM (
    SELECT load_hour, 'raw_data_suite' AS suite, valid AS observed, 0::BIGINT AS min_value,
        1000000::BIGINT AS max_value FROM loads
    UNION ALL SELECT load_hour, 'gold_layer_suite', distinct_readable, 1, 1000000 FROM loads)"""

ALERTS_PER_LOAD = f"""
WITH loads AS {_LOAD_COUNTS}
SELECT load_hour, 'High number of invalid records detected!' AS alert, total - valid AS observed
    FROM loads WHERE total - valid > valid
UNION ALL SELECT load_hour, 'High number of duplicate records detected!', valid - distinct_valid
    FROM loads WHERE valid - distinct_valid > 100
UNION ALL SELECT load_hour, 'Low data volume detected!', total FROM loads WHERE total < 100
UNION ALL SELECT load_hour, 'Unusually high data volume detected!', total FROM loads WHERE total > 1000000"""

DISCARDED_DUPLICATES = f"""
SELECT sha256(product_id || '|' || event_time || '|' || user_id) AS record_hash, kept_seq, kept_type,
    count(*) - 1 AS dropped, count(*) FILTER (event_type <> kept_type) AS dropped_other_type,
    bool_or(event_type = 'purchase' AND kept_type <> 'purchase') AS purchase_lost,
    count(DISTINCT load_hour) AS loads
FROM (SELECT *, first(ingest_seq) OVER same AS kept_seq, first(event_type) OVER same AS kept_type
      FROM {filter_accepted_events(HOURLY_EVENTS)}
      WINDOW same AS (PARTITION BY product_id, event_time, user_id ORDER BY ingest_seq))
GROUP BY ALL HAVING count(*) > 1"""

LATE_EVENTS_PER_LOAD = f"""
SELECT load_hour, count(*) AS event_count, count(*) FILTER (lag >= 60) AS late_events,
    count(*) FILTER (lag >= 60 AND event_type = 'purchase') AS late_purchases, max(lag) AS max_lag_seconds
FROM (SELECT *, greatest(0, date_diff('second', event_timestamp, max(event_timestamp) OVER earlier)) AS lag
      FROM {filter_valid_timestamps(HOURLY_EVENTS)}
      WINDOW earlier AS (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY ALL"""

# Exact reference counts for the two approximate queries.
EXACT_CATEGORY_USERS = f"""
SELECT {CATEGORY_LEVEL_COLUMNS}, count(*) AS row_count, count(DISTINCT user_id) AS users,
    count(DISTINCT user_session) AS sessions
FROM {filter_accepted_events("shop_events")} GROUP BY ALL"""

EXACT_CUMULATIVE_DISTINCT_COUNTS = f"""
WITH events AS (SELECT *, {utc("received_at")}::DATE AS load_date FROM {filter_accepted_events("shop_events")})
SELECT *,
    (SELECT count(DISTINCT user_id) FROM events WHERE load_date <= days.load_date) AS users_to_date,
    (SELECT count(DISTINCT user_session) FROM events WHERE load_date <= days.load_date) AS sessions_to_date
FROM (SELECT load_date, count(*) AS row_count, count(DISTINCT user_id) AS day_users,
        count(DISTINCT user_session) AS day_sessions FROM events GROUP BY ALL) AS days"""
