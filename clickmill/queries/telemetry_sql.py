"""DuckDB reference SQL for the ``telemetry`` queries."""

from clickmill.queries.shared_sql import utc

_BOUNDS_MS = "[0.1, 1, 2, 6, 10, 50, 100, 250, 500, 1000, 1400, 2000, 5000, 10000, 20000, 40000, 60000]"
_SPANS = f"(SELECT *, {utc('started_at')} AS started, greatest(coalesce(duration_ns, 0), 0) AS ns FROM trace_spans)"
_CPU_SAMPLES = f"""(
    SELECT DISTINCT host_name, {utc("sampled_at")} AS sampled_at, gauge_value FROM metric_points
    WHERE metric_name = 'system_cpu_load_average_1m' AND NOT isnan(gauge_value))"""

SPAN_TOTALS_PER_MINUTE = f"""
SELECT * EXCLUDE (durations),
    [len([1 FOR d IN durations IF d <= bound * 1000000]) FOR bound IN {_BOUNDS_MS}] || [calls] AS bucket_counts
FROM (
    SELECT date_trunc('minute', started) AS minute_start, service_name, span_name, span_kind, status_code,
        coalesce(resource_attrs.service_namespace, 'default') AS service_namespace,
        coalesce(resource_attrs.deployment_environment, 'default') AS deployment_environment,
        resource_attrs.service_version AS service_version, resource_attrs.host_name AS host_name,
        count(*) AS calls, sum(ns)::DOUBLE / 1e6 AS total_ms, list(ns) AS durations
    FROM {_SPANS} GROUP BY ALL)"""


def _interpolate_quantile(q: float) -> str:
    rank = f"{q}::DOUBLE * calls"
    estimate = f"low + (high - low) * (({rank} - below) / (within - below))"
    return f"coalesce(arg_min({estimate}, high) FILTER (within >= {rank}), 60000)"


LATENCY_PER_HOUR = f"""
WITH buckets AS (
    SELECT date_trunc('hour', started) AS hour_start, service_name, span_name, bound::DOUBLE AS high,
        count(*) AS calls, count(*) FILTER (status_code = 'ERROR') / count(*) AS error_rate,
        count(*) FILTER (ns <= bound * 1000000) AS within
    FROM (SELECT *, unnest({_BOUNDS_MS}) AS bound FROM {_SPANS}) GROUP BY ALL)
SELECT hour_start, service_name, span_name, calls, error_rate,
    {_interpolate_quantile(0.5)} AS p50_ms, {_interpolate_quantile(0.9)} AS p90_ms, {_interpolate_quantile(0.99)} AS p99_ms
FROM (SELECT *, lag(high, 1, 0) OVER rising AS low, lag(within, 1, 0) OVER rising AS below FROM buckets
      WINDOW rising AS (PARTITION BY hour_start, service_name, span_name ORDER BY high))
GROUP BY ALL"""

# Tolerance bounds: the exact durations (ms) at 0.5 percentile points below and above each estimated percentile.
LATENCY_QUANTILE_BOUNDS = f"""
SELECT service_name, span_name, count(*) AS calls,
    quantile_disc(ns / 1e6, [0.495, 0.895, 0.985]) AS lows, quantile_disc(ns / 1e6, [0.505, 0.905, 0.995]) AS highs
FROM {_SPANS} GROUP BY ALL"""

HISTOGRAM_PERCENTILES = f"""
WITH points AS (
    SELECT *, row_number() OVER (ORDER BY host_name, metric_name, sampled_at) AS point
    FROM (SELECT DISTINCT * FROM metric_points WHERE bucket_bounds IS NOT NULL)
), summed AS (
    SELECT point, bound, sum(seen) AS seen FROM (
        SELECT point, unnest(bucket_bounds) AS bound, unnest(bucket_counts) AS seen FROM points
        WHERE len(bucket_bounds) = len(bucket_counts)
            AND len([1 FOR x IN bucket_bounds || bucket_counts IF x IS NULL OR isnan(x)]) = 0)
    GROUP BY ALL
), raised AS (
    SELECT point, bound, max(seen) OVER rising AS within, row_number() OVER rising AS place,
        max(seen) OVER whole AS total, count(*) OVER whole AS size, max(bound) OVER whole AS top
    FROM summed WINDOW whole AS (PARTITION BY point), rising AS (PARTITION BY point ORDER BY bound)
), buckets AS (
    SELECT *, lag(bound, 1, 0) OVER rising AS low, lag(within, 1, 0) OVER rising AS below
    FROM raised WINDOW rising AS (PARTITION BY point ORDER BY bound)
), estimates AS (
    SELECT point, percent_point, CASE
        WHEN top <> 'inf'::DOUBLE OR size < 2 OR total = 0 THEN 'nan'::DOUBLE
        WHEN place = size THEN low
        WHEN place = 1 AND bound <= 0 THEN bound
        ELSE low + (bound - low) * ((percent_point / 100 * total - below) / (within - below)) END AS quantile_value
    FROM (SELECT *, unnest([50, 90, 99]) AS percent_point FROM buckets)
    WHERE within >= percent_point / 100 * total OR place = size
    QUALIFY place = min(place) OVER (PARTITION BY point, percent_point))
SELECT host_name, metric_name, {utc("sampled_at")} AS sampled_at, percent_point, quantile_value
FROM (SELECT *, unnest([50, 90, 99]) AS percent_point FROM points) LEFT JOIN estimates USING (point, percent_point)"""

HIGH_CPU_SAMPLES = f"""
SELECT host_name, sampled_at, 'HighCpuLoad' AS alert_name, 'warning' AS severity, gauge_value
FROM {_CPU_SAMPLES} WHERE gauge_value > 0.1::DOUBLE"""

HIGH_CPU_EPISODES = f"""
SELECT host_name, min(sampled_at) AS fired_at, resolved_at,
    CASE WHEN resolved_at IS NULL THEN 'firing' ELSE 'resolved' END AS alert_status,
    count(*) AS samples, max(gauge_value) AS peak_value
FROM (SELECT *, min(sampled_at) FILTER (gauge_value <= 0.1::DOUBLE)
        OVER (PARTITION BY host_name ORDER BY sampled_at DESC) AS resolved_at FROM {_CPU_SAMPLES})
WHERE gauge_value > 0.1::DOUBLE GROUP BY host_name, resolved_at"""

_SYSLOG_LINE_PATTERN = (
    r"(?s)^<\d+>\d+ (\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d+)?(?:[Zz]|([+-])([01]\d|2[0-3]):?([0-5]\d)?)?"
    r" (\S+) (\S+) \d+ - -(.*)"
)
LOG_ENTRIES = f"""
SELECT line_id,
    CASE WHEN clock[12:13] < '24' AND clock[1:4] > '0000' AND shift <= 18 * 60
        THEN TRY_CAST(clock || fraction[1:7] AS TIMESTAMP)
            - to_minutes(CASE WHEN sign = '-' THEN -shift ELSE shift END) END AS logged_at,
    nullif(id, '') AS container_id, nullif(name, '') AS container_name,
    CASE WHEN name = '' THEN line_text WHEN rest LIKE ' %' THEN rest[2:] END AS body
FROM (SELECT *, ('0' || hours)::INT * 60 + ('0' || minutes)::INT AS shift FROM (
    SELECT line_id, line_text, unnest(regexp_extract(line_text, '{_SYSLOG_LINE_PATTERN}',
        ['clock', 'fraction', 'sign', 'hours', 'minutes', 'id', 'name', 'rest'])) FROM container_lines))
WHERE NOT regexp_matches(
    name, '^signoz-(logspout|frontend|alertmanager|query-service|otel-collector|clickhouse|zookeeper)')"""
