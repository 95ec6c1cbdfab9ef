"""DuckDB reference SQL for the queries in ``lake``."""

from clickmill.queries.shared_sql import (
    EVENT_COLUMNS,
    HAS_REQUIRED_FIELDS,
    category_view,
    json_event,
    json_or_null,
    json_text,
    kept,
    utc,
)

# One row per line of each lake object. ``records`` holds the parsed records, or null if the line is malformed.
_LINES = rf"""(
    SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN [document]
        WHEN json_type(document) = 'ARRAY' AND len([1 FOR t IN json_type(document, '$[*]') IF t <> 'OBJECT']) = 0
            THEN json_extract(document, '$[*]') END AS records
    FROM (SELECT *, {json_or_null("line")} AS document FROM (
        SELECT object_key, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (SELECT *, string_split(regexp_replace(body, '^' || chr(65279), ''), chr(10)) AS lines
              FROM lake_objects))))"""

_RECORDS = f"""(
    SELECT object_key, modified_at, line_number, place, {json_event("event")},
        {json_text("record", "$.valid")} AS valid, {json_text("record", "$.metadata.processed_at")} AS processed_at
    FROM (
        SELECT *, CASE WHEN json_type(record, '$.payload') = 'OBJECT' THEN json_extract(record, '$.payload')
            ELSE record END AS event
        FROM (SELECT object_key, modified_at, line_number, unnest(records) AS record,
                generate_subscripts(records, 1) AS place FROM {_LINES})))"""

MESSAGES_PER_FOLDER = f"""
SELECT CASE topic WHEN 'tracking.validated' THEN 'validated-events-bucket'
        ELSE 'invalidated-events-bucket' END AS bucket_name,
    'topics/' || topic || strftime({utc("received_at")}, '/year=%Y/month=%m/day=%d/hour=%H') AS folder,
    count(*) FILTER (is_object) AS archived,
    count(*) FILTER (is_object AND {json_text("document", "$.valid")} = 'VALID') AS marked_valid,
    count(*) FILTER (NOT is_object) AS set_aside
FROM (SELECT *, {json_or_null("body")} AS document, coalesce(json_type(document) = 'OBJECT', false) AS is_object
      FROM routed_messages WHERE topic IN ('tracking.validated', 'tracking.invalid'))
GROUP BY ALL"""

RECORDS_AND_BAD_LINES = rf"""
SELECT object_key,
    try_strptime(regexp_extract(object_key, 'year=.*/hour=\d\d'), 'year=%Y/month=%m/day=%d/hour=%H') AS folder_hour,
    {EVENT_COLUMNS}, valid, processed_at, bad_line
FROM (FROM {_RECORDS} UNION ALL BY NAME
      SELECT object_key, line AS bad_line FROM {_LINES} WHERE records IS NULL AND regexp_matches(line, '\S'))"""

FILES_PER_RUN = f"""
SELECT run_hour, count(*) FILTER (records > 0) AS processed_files, count(*) FILTER (records = 0) AS error_files,
    coalesce(sum(processed_files) OVER (ORDER BY run_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        0)::BIGINT AS skipped_files,
    sum(records)::BIGINT AS record_count, coalesce(sum(size) FILTER (records > 0), 0)::BIGINT AS bytes_processed
FROM (
    SELECT date_trunc('hour', {utc("modified_at")}) AS run_hour, strlen(body) AS size, coalesce(found, 0) AS records
    FROM lake_objects LEFT JOIN (SELECT object_key, count(*) AS found FROM {_RECORDS} GROUP BY ALL) USING (object_key))
GROUP BY run_hour"""

BRONZE_EVENTS = f"""
SELECT object_key, {EVENT_COLUMNS}, sha256(product_id || '|' || event_time || '|' || user_id) AS record_hash
FROM {_RECORDS} WHERE {HAS_REQUIRED_FIELDS}"""

_FILE_ORDER = "modified_at, object_key, line_number, place"
CATEGORY_VIEW_FROM_LAKE = category_view(kept(_RECORDS, _FILE_ORDER), _FILE_ORDER)

_FOLDER = "regexp_extract(object_key, '(?s)(.*)/', 1) AS folder"
CONTENT_PER_FOLDER = rf"""
SELECT folder, source_files, coalesce(bad_lines, 0) AS bad_lines, coalesce(record_count, 0) AS record_count,
    coalesce(unique_users, 0) AS unique_users, coalesce(ceil(record_count / 100000), 0)::BIGINT AS compacted_files
FROM (SELECT {_FOLDER}, count(*) AS source_files FROM lake_objects GROUP BY ALL)
LEFT JOIN (SELECT {_FOLDER}, count(*) AS bad_lines FROM {_LINES}
           WHERE records IS NULL AND regexp_matches(line, '\S') GROUP BY ALL) USING (folder)
LEFT JOIN (SELECT {_FOLDER}, count(*) AS record_count, count(DISTINCT user_id) AS unique_users
           FROM {_RECORDS} GROUP BY ALL) USING (folder)"""
