"""DuckDB reference SQL for the ``warehouse`` queries."""

from clickmill.queries.shared_sql import (
    CATEGORY_LEVEL_COLUMNS,
    FEATURE_COLUMNS,
    HOURLY_EVENTS,
    KNOWN_PRICE,
    PRICE_IN_CENTS,
    PRICE_TIER,
    filter_accepted_events,
    category_view,
    feature_rows,
    first_per_key,
    parse_timestamp,
    kept,
    session_view,
)

_ACCEPTED_EVENTS = filter_accepted_events("shop_events")
_DEDUPLICATED_EVENTS = kept("shop_events")


def _product_dimension_sql(events: str, order_by: str = "ingest_seq") -> str:
    return f"""SELECT product_id, brand, {PRICE_IN_CENTS} AS price, {PRICE_TIER} AS price_tier
        FROM {first_per_key(events, "product_id", order_by)}"""


def _category_dimension_sql(events: str) -> str:
    return f"""SELECT category_id, category_code, {CATEGORY_LEVEL_COLUMNS}
        FROM {first_per_key(events, "category_id", "ingest_seq")} WHERE category_id IS NOT NULL"""


REJECTED_EVENTS = f"""
SELECT ingest_seq, CASE
        WHEN coalesce(event_time, '') = '' THEN 'Missing event_time'
        WHEN coalesce(event_type, '') = '' THEN 'Missing event_type'
        WHEN coalesce(product_id, 0) = 0 THEN 'Missing product_id'
        WHEN coalesce(user_id, 0) = 0 THEN 'Missing user_id'
        WHEN {parse_timestamp("event_time")} IS NULL THEN 'Unreadable event_time' END AS reject_reason,
    event_time, event_type, product_id, user_id
FROM shop_events WHERE reject_reason IS NOT NULL"""

SESSION_METRICS = f"""
SELECT user_session, count(*) AS events_in_session, min(event_timestamp) AS session_start,
    max(event_timestamp) AS session_end, avg({KNOWN_PRICE}) AS avg_price, min({KNOWN_PRICE}) AS min_price,
    max({KNOWN_PRICE}) AS max_price
FROM {_DEDUPLICATED_EVENTS} WHERE user_session IS NOT NULL GROUP BY ALL"""

SILVER_EVENTS = f"""
SELECT ingest_seq, event_type, user_id, product_id, user_session, event_timestamp,
    event_timestamp::DATE AS event_date, hour(event_timestamp)::INT AS event_hour,
    dayname(event_timestamp) AS day_of_week, {PRICE_TIER} AS price_tier, {CATEGORY_LEVEL_COLUMNS},
    events_in_session, session_start, session_end, avg_price, min_price, max_price
FROM {_DEDUPLICATED_EVENTS} LEFT JOIN ({SESSION_METRICS}) USING (user_session)"""

USER_DIMENSION = f"SELECT DISTINCT user_id FROM {_ACCEPTED_EVENTS}"

PRODUCT_DIMENSION = _product_dimension_sql(_ACCEPTED_EVENTS)

CATEGORY_DIMENSION = _category_dimension_sql(_ACCEPTED_EVENTS)

DATE_DIMENSION = f"""
SELECT event_timestamp::DATE AS event_date, hour(event_timestamp)::INT AS event_hour,
    dayname(event_timestamp) AS day_of_week
FROM {first_per_key(_ACCEPTED_EVENTS, "event_timestamp::DATE", "ingest_seq")}"""

MERGED_PRODUCTS = f"""
SELECT product_id, brand, price, price_tier, false AS inserted FROM stored_products
UNION ALL
SELECT *, true FROM ({PRODUCT_DIMENSION}) ANTI JOIN stored_products USING (product_id)"""

# Excludes event_id because its values are arbitrary.
FACTS_FROM_HOURLY_LOADS = f"""
WITH loads AS (
    SELECT *, CASE WHEN user_session IS NOT NULL
        THEN count(*) OVER (PARTITION BY load_hour, user_session) END AS events_in_session
    FROM {first_per_key(filter_accepted_events(HOURLY_EVENTS), "load_hour, product_id, event_time, user_id", "ingest_seq")}
), facts AS {first_per_key("loads", "product_id, event_time, user_id", "load_hour")}
SELECT ingest_seq, event_type, user_id, product_id, category_id, event_timestamp::DATE AS event_date,
    event_timestamp, user_session, events_in_session, products.price AS product_price
FROM facts JOIN ({_product_dimension_sql("facts", "load_hour, ingest_seq")}) AS products USING (product_id)"""

WIDE_FACTS = f"""
WITH facts AS {_DEDUPLICATED_EVENTS}
SELECT ingest_seq, event_timestamp, dayname(event_timestamp) AS day_of_week, event_type, user_id, user_session,
    product_id, products.brand, products.price, price_tier, category_id, category_l1, category_l2, category_l3
FROM facts
JOIN ({_product_dimension_sql("facts")}) AS products USING (product_id)
JOIN ({_category_dimension_sql("facts")}) USING (category_id)"""

WAREHOUSE_FEATURES = f"""
WITH facts AS (SELECT *, count(*) OVER (PARTITION BY user_session) AS events_in_session FROM {_DEDUPLICATED_EVENTS}),
described AS (
    SELECT ingest_seq, event_time, event_type, user_id, product_id, user_session, events_in_session,
        products.brand, products.price::DOUBLE AS price, categories.category_code
    FROM facts
    JOIN ({_product_dimension_sql("facts")}) AS products USING (product_id)
    JOIN ({_category_dimension_sql("facts")}) AS categories USING (category_id))
SELECT ingest_seq, {FEATURE_COLUMNS}
FROM (SELECT * REPLACE (events_in_session AS activity_count) FROM {feature_rows("described")})"""

SESSION_VIEW = session_view(_DEDUPLICATED_EVENTS)

CATEGORY_VIEW = category_view(_DEDUPLICATED_EVENTS, "ingest_seq")

CART_CONVERSIONS = f"""
WITH facts AS {_DEDUPLICATED_EVENTS}
SELECT *, date_diff('second', first_cart_at, purchased_at) AS seconds_to_purchase FROM (
    SELECT *, (SELECT min(event_timestamp) FROM facts
               WHERE event_type = 'purchase' AND facts.user_session = carts.user_session
                   AND facts.product_id = carts.product_id AND event_timestamp >= first_cart_at) AS purchased_at
    FROM (SELECT user_session, product_id, count(*) AS cart_events, min(event_timestamp) AS first_cart_at
          FROM facts WHERE event_type = 'cart' AND user_session IS NOT NULL GROUP BY ALL) AS carts)"""
