"""DuckDB reference SQL for the ``validation`` queries."""

from clickmill.queries.shared_sql import (
    is_zoned_timestamp,
    json_event,
    json_or_null,
    json_text,
    utc,
)

# Raw messages with payload and validation result. Schema fields are unnested into rows and validated independently.
VALIDATED_MESSAGES = f"""(
WITH messages AS (
    SELECT *, json_extract(document, '$.payload') AS payload, json_extract(document, '$.schema.fields') AS fields
    FROM (SELECT message_id, topic, received_at, {json_or_null("body")} AS document FROM raw_messages)
), declarations AS (
    SELECT message_id, payload, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(fields, '$[*]') AS items FROM messages WHERE json_type(fields) = 'ARRAY')
), described AS (
    SELECT message_id, place,
        coalesce(nullif({json_text("item", "$.field")}, ''), {json_text("item", "$.name")}) AS name,
        coalesce(json_extract(item, '$.optional')::VARCHAR = 'true', false) AS is_optional,
        coalesce(json_type(item, '$.type') = 'ARRAY', false) AS is_union,
        json_extract_string(item, '$.type[*]') AS members,
        CASE WHEN starts_with(json_extract_string(item, '$.name'), 'io.debezium.time.')
                THEN 'logical ' || json_extract_string(item, '$.name')[18:]
            WHEN is_union THEN [m FOR m IN members IF m IS DISTINCT FROM 'null'][1]
            ELSE json_extract_string(item, '$.type') END AS expected,
        '/' || replace(replace(name, '~', '~0'), '/', '~1') AS pointer,
        json_type(payload, pointer) AS kind,
        json_extract_string(payload, pointer) AS text,
        kind IN ('BIGINT', 'UBIGINT', 'BOOLEAN') AS is_integer,
        CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::INT
            WHEN is_integer OR kind = 'DOUBLE' THEN text::DOUBLE END AS number
    FROM declarations
), checked AS (
    SELECT message_id, place, name, CASE
        WHEN kind IS NULL THEN CASE WHEN NOT is_optional THEN 'Field ' || name || ' is required' END
        WHEN NOT CASE
            WHEN kind = 'NULL' THEN CASE WHEN is_union THEN list_contains(members, 'null') ELSE is_optional END
            WHEN expected = 'string' THEN kind = 'VARCHAR'
            WHEN expected IN ('long', 'int64') THEN is_integer
            WHEN expected = 'double' THEN number IS NOT NULL
            WHEN expected = 'boolean' THEN kind = 'BOOLEAN'
            WHEN expected IN ('logical MicroTimestamp', 'logical Timestamp') THEN is_integer AND number >= 0
            WHEN expected = 'logical ZonedTimestamp' THEN kind = 'VARCHAR' AND {is_zoned_timestamp("text")}
            ELSE true END THEN 'Field ' || name || ' has invalid type'
        WHEN kind = 'NULL' THEN NULL
        WHEN name = 'price' AND number IS NULL THEN 'unprocessable'
        WHEN name = 'price' AND number <= 0 THEN 'Price should be greater than 0'
        WHEN name = 'event_type' AND text NOT IN ('view', 'cart', 'purchase', 'remove_from_cart')
            THEN 'Event type should be one of: view, cart, purchase, remove_from_cart'
        END AS failure
    FROM described
), outcomes AS (
    SELECT message_id, CASE WHEN bool_or(name IS NULL) THEN 'unprocessable'
        ELSE arg_min(failure, place) FILTER (failure IS NOT NULL) END AS failure
    FROM checked GROUP BY message_id
)
SELECT message_id, topic, received_at, payload,
    CASE WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' OR json_type(fields) IS DISTINCT FROM 'ARRAY'
            OR failure = 'unprocessable' THEN 'PROCESSING_ERROR'
        WHEN failure IS NOT NULL THEN 'SCHEMA_VALIDATION_ERROR' END AS error_type,
    CASE WHEN error_type = 'SCHEMA_VALIDATION_ERROR' THEN failure END AS error_message,
    CASE WHEN error_type IS NULL THEN 'VALID' ELSE 'INVALID' END AS valid
FROM messages LEFT JOIN outcomes USING (message_id))"""

VALID_PAYLOADS = f"(SELECT message_id, {json_event('payload')} FROM {VALIDATED_MESSAGES} WHERE valid = 'VALID')"

MESSAGE_VALIDATION_RESULTS = (
    f"SELECT message_id, valid, error_type, error_message FROM {VALIDATED_MESSAGES}"
)

VALIDATION_COUNTS_PER_SECOND = f"""
SELECT date_trunc('second', {utc("received_at")}) AS second_start, count(*) AS total,
    count(*) FILTER (valid = 'VALID') AS success, count(*) FILTER (valid = 'INVALID') AS failure
FROM {VALIDATED_MESSAGES} GROUP BY ALL"""

ERRORS_PER_DAY_AND_TOPIC = f"""
SELECT received_date, topic, error_type, error_message, count(*) AS messages,
    count(*) / any_value(traffic) AS traffic_share, min(message_id) AS first_message_id
FROM (SELECT *, {utc("received_at")}::DATE AS received_date,
        count(*) OVER (PARTITION BY received_date, topic) AS traffic FROM {VALIDATED_MESSAGES})
WHERE valid = 'INVALID' GROUP BY ALL"""

INVALID_MESSAGE_ALERTS = f"""
SELECT message_id,
    CASE WHEN NOT readable THEN 'LOW' WHEN contains(lower(given_type), 'schema') THEN 'HIGH'
        ELSE 'MEDIUM' END AS severity,
    CASE WHEN readable THEN coalesce(given_type, 'UNKNOWN') ELSE 'PROCESSING_ERROR' END AS error_type,
    CASE WHEN NOT readable THEN NULL WHEN json_type(document, '$.error_message') IS NULL THEN 'No error message'
        ELSE {json_text("document", "$.error_message")} END AS error_message,
    CASE WHEN NOT readable THEN body END AS raw_event
FROM (
    SELECT message_id, body, {json_or_null("body")} AS document,
        {json_text("document", "$.error_type")} AS given_type,
        coalesce(json_type(document) = 'OBJECT', false)
            AND coalesce(json_type(document, '$.error_type'), 'VARCHAR') = 'VARCHAR' AS readable
    FROM routed_messages WHERE topic = 'tracking.invalid')"""

DECODED_MESSAGES = f"""
SELECT message_id, topic, {json_event("payload")}, {json_text("document", "$.valid")} AS valid,
    {json_text("document", "$.metadata.processed_at")} AS processed_at
FROM (SELECT *, {json_or_null("body")} AS document, json_extract(document, '$.payload') AS payload
      FROM routed_messages)"""
