"""DuckDB SQL equivalents of the queries in ``queries``, limited to results that do not depend on a fitted model."""

import string


def _lowercase_sql(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _split_words_sql(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"


URL_RULE_VERDICTS_SQL = f"""
WITH rules(verdict, domain, prefix) AS (VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
    parts AS (
        SELECT page_id, {_lowercase_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

BASE_QUALITY_COUNTS_SQL = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, {_split_words_sql("text")} AS words FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
            unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS content
        FROM texts),
    repeated AS (
        SELECT doc_id, count(DISTINCT covered) AS n_repeat_words FROM (
            SELECT doc_id, unnest(range(place, place + 3)) AS covered
            FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1))
        GROUP BY ALL)
SELECT * EXCLUDE lines, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeated USING (doc_id))"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
    words AS (
        SELECT doc_id, len(list) AS total, unnest(list) AS word, generate_subscripts(list, 1) AS place
        FROM (SELECT doc_id, {_split_words_sql(_lowercase_sql("text"))} AS list FROM documents)),
    shingles AS (
        SELECT DISTINCT doc_id,
            string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
                AS shingle
        FROM words QUALIFY place = 1 OR place + 4 <= total),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    links AS (
        SELECT one, other FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links ON one = doc_id)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest, CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisits THEN largest END AS refers_to
FROM (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS largest,
        payload_bytes >= 1000 AND page_id < largest AS revisits
    FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
          FROM pages))"""
