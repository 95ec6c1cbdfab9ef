"""DuckDB SQL fragments shared across queries. Timestamps are returned as timezone-naive UTC."""

EVENT_COLUMNS = "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session"
FEATURE_VALUE_COLUMNS = "price, brand, category_code_level1, category_code_level2, event_weekday, activity_count, is_purchased"
FEATURE_COLUMNS = (
    f"event_timestamp, user_id, product_id, user_session, {FEATURE_VALUE_COLUMNS}"
)

_TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_OFFSET_PATTERN = r"[+-]((0\d|1[0-7]):?[0-5]\d|18:?00)"


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def is_zoned_timestamp(text: str) -> str:
    pattern = rf"\d{{4}}-\d\d-\d\d(T{_TIME_OF_DAY_PATTERN}(\.\d{{1,6}})?Z| {_TIME_OF_DAY_PATTERN}(\.\d{{1,6}})?(Z|{_UTC_OFFSET_PATTERN}))"
    return f"coalesce(regexp_full_match({text}, '{pattern}') AND year(TRY_CAST({text}[1:10] AS DATE)) > 0, false)"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses an event time, preserving fractional seconds. Invalid values become NULL."""
    return rf"""CASE
        WHEN {is_zoned_timestamp(text)} THEN {utc(f"TRY_CAST({text} AS TIMESTAMPTZ)")}
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d {_TIME_OF_DAY_PATTERN}( UTC)?') AND {text} NOT LIKE '0000%'
            THEN TRY_CAST({text}[1:19] AS TIMESTAMP) END"""


def is_json(text: str) -> str:
    """Return a SQL predicate for valid JSON that rejects the trailing commas DuckDB's ``json_valid`` allows."""
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', 's', 'g')"""
    return rf"coalesce(json_valid({text}) AND NOT regexp_matches({masked_text}, ',\s*[\]}}]'), false)"


def json_or_null(text: str) -> str:
    return f"CASE WHEN {is_json(text)} THEN {text} END::JSON"


def json_text(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"


def json_event(document: str) -> str:
    """Return a SELECT list that extracts the nine event fields from a JSON object."""

    def extract_field(name: str) -> str:
        json_type = f"json_type({document}, '$.{name}')"
        text = f"json_extract_string({document}, '$.{name}')"
        if name.endswith("_id"):
            return f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) END"
        if name == "price":
            return f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) END"
        return json_text(document, f"$.{name}")

    return ", ".join(
        f"{extract_field(name)} AS {name}" for name in EVENT_COLUMNS.split(", ")
    )


def filter_valid_timestamps(events: str) -> str:
    return f"""(SELECT * FROM (
        SELECT *, date_trunc('second', {parse_timestamp("event_time")}) AS event_timestamp FROM {events})
        WHERE event_timestamp IS NOT NULL)"""


HAS_REQUIRED_FIELDS = "coalesce(event_time <> '' AND event_type <> '' AND product_id <> 0 AND user_id <> 0, false)"


def filter_accepted_events(events: str) -> str:
    return (
        f"(SELECT * FROM {filter_valid_timestamps(events)} WHERE {HAS_REQUIRED_FIELDS})"
    )


def first_per_key(relation: str, keys: str, order_by: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def kept(events: str, order_by: str = "ingest_seq") -> str:
    return first_per_key(
        filter_accepted_events(events), "product_id, event_time, user_id", order_by
    )


def feature_rows(events: str, extra_columns: str = "") -> str:
    """Return SQL that adds feature columns to the events, treating them as a single batch."""
    return f"""(SELECT * FROM (
        SELECT * REPLACE (CASE WHEN price IS NULL OR isnan(price) THEN 0 ELSE price END AS price),
            replace(split_part(category_code, '.', 1), 'null', '') AS category_code_level1,
            replace(regexp_extract(category_code, '(?s)[.](.*)', 1), 'null', '') AS category_code_level2,
            dayofweek(event_timestamp)::INT AS event_weekday,
            count(*) OVER (PARTITION BY user_session) AS activity_count,
            CASE WHEN lower(event_type) = 'purchase' THEN 1 ELSE 0 END AS is_purchased
            {extra_columns}
        FROM {filter_valid_timestamps(events)})
        WHERE user_id > 0 AND product_id > 0 AND price >= 0
            AND trim(user_session, ' ') <> '' AND trim(brand, ' ') <> ''
            AND trim(category_code_level1, ' ') <> '' AND trim(category_code_level2, ' ') <> '')"""


HOURLY_EVENTS = f"(SELECT *, date_trunc('hour', {utc('received_at')}) AS load_hour FROM shop_events)"
KNOWN_PRICE = "CASE WHEN NOT isnan(price) THEN price END"
PRICE_IN_CENTS = "TRY_CAST(price::VARCHAR AS DECIMAL(10, 2))"
PRICE_TIER = """CASE WHEN price < 50 THEN 'low' WHEN price < 250 THEN 'medium'
    WHEN price < 1000 THEN 'high' ELSE 'luxury' END"""
CATEGORY_LEVEL_COLUMNS = """string_split(category_code, '.')[1] AS category_l1,
    string_split(category_code, '.')[2] AS category_l2, string_split(category_code, '.')[3] AS category_l3"""


def category_view(facts: str, order_by: str) -> str:
    return f"""
    WITH facts AS {facts}
    SELECT category_l1, category_l2, category_l3, count(*) AS view_count,
        count(DISTINCT user_id) AS unique_users, sum(cents)::DOUBLE / count(cents) AS avg_price
    FROM facts
    JOIN (SELECT product_id, {PRICE_IN_CENTS} AS cents FROM {first_per_key("facts", "product_id", order_by)})
        USING (product_id)
    JOIN (SELECT category_id, {CATEGORY_LEVEL_COLUMNS} FROM {first_per_key("facts", "category_id", order_by)})
        USING (category_id)
    GROUP BY ALL"""


def session_view(facts: str) -> str:
    return f"""
    SELECT user_id, user_session, count(*) AS event_count, min(event_timestamp) AS session_start,
        max(event_timestamp) AS session_end, count(DISTINCT product_id) AS unique_products_viewed
    FROM {facts} GROUP BY ALL"""
