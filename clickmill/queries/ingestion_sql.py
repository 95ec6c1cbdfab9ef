"""DuckDB reference SQL for the queries in ``ingestion``."""

from clickmill.queries.shared_sql import (
    EVENT_COLUMNS,
    KNOWN_PRICE,
    parse_timestamp,
    json_event,
    json_or_null,
    json_text,
    utc,
)

# Split CSV data lines into a list ``f`` of unquoted values, keeping only lines with exactly nine fields.
_SPLIT_CSV_LINES = f"""(
    SELECT line_id, [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '') FOR x IN raw] AS f
    FROM (SELECT line_id, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
          FROM dump_lines WHERE line_text NOT IN ('', '{EVENT_COLUMNS.replace(" ", "")}'))
    WHERE len(raw) = 9)"""


def _parse_bigint(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN TRY_CAST({expr} AS BIGINT) END"


def _parse_double(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def _parse_micros_or_timestamp(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d+') AND TRY_CAST({expr} AS BIGINT) < 253402300800000000
        THEN make_timestamp(TRY_CAST({expr} AS BIGINT)) ELSE {parse_timestamp(expr)} END"""


TYPED_EXPORT_LINES = f"""
SELECT {EVENT_COLUMNS} FROM (
    SELECT f, f[1] AS event_time, f[2] AS event_type, {_parse_bigint("f[3]")} AS product_id,
        {_parse_bigint("f[4]")} AS category_id, f[5] AS category_code, f[6] AS brand, {_parse_double("f[7]")} AS price,
        {_parse_bigint("f[8]")} AS user_id, f[9] AS user_session
    FROM {_SPLIT_CSV_LINES})
WHERE (f[3] IS NULL OR product_id IS NOT NULL) AND (f[4] IS NULL OR category_id IS NOT NULL)
    AND (f[7] IS NULL OR price IS NOT NULL) AND (f[8] IS NULL OR user_id IS NOT NULL)"""

NORMALIZED_EXPORT_LINES = rf"""
SELECT * REPLACE (CASE WHEN price < 0 THEN 0 ELSE price END AS price) FROM (
    SELECT line_id,
        {_parse_micros_or_timestamp("f[1]")} AS event_timestamp,
        f[2] AS event_type, {_parse_bigint("trim(f[3], ' ')")} AS product_id, {_parse_bigint("trim(f[4], ' ')")} AS category_id,
        f[5] AS category_code, f[6] AS brand, {_parse_double("trim(f[7], ' ')")} AS price,
        {_parse_bigint("trim(f[8], ' ')")} AS user_id, f[9] AS user_session
    FROM {_SPLIT_CSV_LINES})"""

FIRST_EVENTS = (
    f"SELECT ingest_seq, {EVENT_COLUMNS} FROM shop_events ORDER BY ingest_seq LIMIT 20"
)

EVENTS_AS_STORED = f"SELECT * REPLACE ({utc('received_at')} AS received_at, {KNOWN_PRICE} AS price) FROM shop_events"

CDC_AFTER_ROWS = """
SELECT change_seq, after_row.* FROM change_records
WHERE source_table = 'public.events' AND op IN ('c', 'r', 'u') AND after_row IS NOT NULL"""

PUBLISHED_CDC_AFTER_ROWS = f"""
SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM ({CDC_AFTER_ROWS})"""

TABLE_AFTER_CHANGES = """
SELECT after_row.*, change_seq FROM (
    SELECT *, CASE WHEN op = 'd' THEN before_row.event_time ELSE after_row.event_time END AS row_key
    FROM change_records
    WHERE source_table = 'public.events' AND op IN ('c', 'r', 'u', 'd') AND row_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY change_seq DESC) = 1)
WHERE op <> 'd'"""

FIRST_VALID_ROW_PER_TIMESTAMP = f"""
SELECT {_parse_micros_or_timestamp("event_time")} AS event_timestamp, ingest_seq, event_type, product_id, category_id,
    category_code, brand, CASE WHEN price < 0 THEN 0 ELSE {KNOWN_PRICE} END AS price, user_id, user_session
FROM shop_events
WHERE event_timestamp IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND user_id IS NOT NULL
    AND coalesce(length(event_type), 0) <= 50
    AND coalesce(greatest(length(category_code), length(brand), length(user_session)), 0) <= 255
QUALIFY row_number() OVER (PARTITION BY event_timestamp ORDER BY ingest_seq) = 1"""

FORMATTED_TIMESTAMPS = f"""
SELECT source_table, row_id, time_column, moment::VARCHAR AS event_timestamp, moment::DATE::VARCHAR AS event_date,
    hour(moment)::INT AS event_hour, dayname(moment) AS day_of_week,
    CASE WHEN user_session IS NOT NULL THEN min(moment) OVER session END::VARCHAR AS session_start,
    CASE WHEN user_session IS NOT NULL THEN max(moment) OVER session END::VARCHAR AS session_end
FROM (
    SELECT 'shop_events' AS source_table, ingest_seq AS row_id, 'event_time' AS time_column, user_session,
        date_trunc('second', {parse_timestamp("event_time")}) AS moment FROM shop_events
    UNION ALL
    SELECT 'feature_history', feature_seq, 'event_timestamp', user_session,
        date_trunc('second', {utc("event_timestamp")}) FROM feature_history)
WINDOW session AS (PARTITION BY source_table, user_session)"""

CDC_MESSAGE_KINDS = f"""
WITH contents AS (
        SELECT message_id, body, CASE WHEN json_type(document) = 'OBJECT' AND 'payload' IN json_keys(document)
            THEN coalesce(json_extract(document, '$.payload'), 'null') ELSE document END AS content
        FROM (SELECT *, {json_or_null("body")} AS document FROM change_messages)),
    changes AS (
        SELECT message_id, op, source_table, change_seq, {json_event("image")} FROM (
            SELECT message_id, {json_text("content", "$.op")} AS op,
                {json_text("content", "$.source.schema")} || '.' || {json_text("content", "$.source.table")}
                    AS source_table,
                CASE WHEN json_type(content, '$.source.lsn') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(content ->> '$.source.lsn' AS BIGINT) END AS change_seq,
                json_extract(content, CASE op WHEN 'd' THEN '$.before' ELSE '$.after' END) AS image
            FROM contents)
        WHERE op IN ('c', 'r', 'u', 'd') AND source_table IS NOT NULL AND change_seq IS NOT NULL
            AND json_type(image) = 'OBJECT')
SELECT message_id, CASE WHEN op IS NOT NULL THEN 'change'
        WHEN body IS NULL OR json_type(content) = 'NULL' THEN 'tombstone' ELSE 'unreadable' END AS kind,
    op, source_table, change_seq, {EVENT_COLUMNS}
FROM contents LEFT JOIN changes USING (message_id)"""
