from math import inf, nan

import pytest

from clickmill.operators import host_metrics, logs, traces
from clickmill.queries import telemetry
from clickmill.sources.datasets import SCHEMAS
from clickmill.sources.tables import AppendTable
from clickmill.streaming.telemetry import alert_on_metrics, get_metric_alerts_table
from tests.builders import at, make_df, plain
from tests.comparison import (
    assert_same_rows,
    sort_rows,
    open_tables,
    collect_sorted_rows,
)

SPAN_LINKS_SCHEMA = (
    "trace_id string, span_id string, parent_span_id string, span_name string"
)


def sample(minute, value, metric="system_cpu_load_average_1m"):
    return {
        "host_name": "h",
        "metric_name": metric,
        "sampled_at": at(minutes=minute),
        "gauge_value": value,
    }


def brute_force_depths(links):
    spans = {
        (trace_id, span_id): (parent_id, name)
        for trace_id, span_id, parent_id, name in links
    }

    def find_root(trace_id, current_id):
        for depth in range(len(spans)):
            parent_id, name = spans[trace_id, current_id]
            if (trace_id, parent_id) not in spans:
                return (
                    "rooted" if parent_id is None else "orphaned",
                    current_id,
                    name,
                    depth,
                )
            current_id = parent_id
        return "looped", None, None, None

    return sort_rows(
        (trace_id, span_id, *find_root(trace_id, span_id))
        for trace_id, span_id in spans
    )


def test_call_depths_match_brute_force_traversal(spark, data_dir):
    links = open_tables(data_dir).sql(
        "SELECT trace_id, span_id, parent_span_id, span_name FROM trace_spans"
    )
    assert collect_sorted_rows(
        telemetry.trace_call_depth(spark, data_dir)
    ) == brute_force_depths(links.fetchall())


def test_call_depths_handle_deep_chains_long_cycles_and_high_fan_out(
    spark, without_broadcasts
):
    chain = [("t", f"c{n}", f"c{n - 1}" if n else None, "call") for n in range(300)]
    cycle = [("t", f"l{n}", f"l{(n + 1) % 70}", "call") for n in range(90)]
    fan_out = [("t", f"f{n}", "c2", "call") for n in range(2_500)]
    edge_cases = [
        ("t", "self", "self", "call"),
        ("u", "c1", "c0", "lost"),
        ("u", "c2", "c1", "call"),
    ]
    links = chain + cycle + fan_out + edge_cases * 2
    assert collect_sorted_rows(
        traces.call_depths(make_df(spark, SPAN_LINKS_SCHEMA, links))
    ) == brute_force_depths(links)


@pytest.mark.parametrize(
    "bounds, counts, q, expected",
    [
        ([1, 2, 4, 8, 16], [1, 5, 8, 10, 14], 0.9, nan),
        ([1, 2, 4, 8, inf], [1, 5, 8, 10, 14], 0.5, 10 / 3),
        ([1, 2, 4, 8, inf], [1, 5, 8, 10, 14], 0.05, 0.7),
        ([1, 2, 4, 8, inf], [1, 5, 8, 10, 14], 0.9, 8.0),
        ([1, 2, 4, inf], [4, 3, 8, 8], 0.75, 3.0),
        ([1, 1, 2, inf], [1, 1, 4, 4], 0.25, 0.5),
        ([-1, 2, inf], [3, 4, 4], 0.5, -1.0),
        ([1, 2, inf], [0, 4, 4], 0, nan),
        ([1, inf], [0, 0], 0.5, nan),
        ([1, inf], [1, 2], -0.1, -inf),
        ([1, inf], [1, 2], 1.1, inf),
        ([1, inf], [1, 2], nan, nan),
        ([1, inf], [1], 0.5, None),
    ],
)
def test_histogram_quantile(spark, bounds, counts, q, expected):
    points_df = make_df(
        spark,
        "metric_points",
        [{**sample(0, None), "bucket_bounds": bounds, "bucket_counts": counts}],
    )
    assert_same_rows(
        collect_sorted_rows(
            host_metrics.histogram_quantiles(points_df, [q]).select("quantile_value")
        ),
        [(expected,)],
    )


def test_alert_episodes_skip_missing_samples_and_report_unresolved_as_firing(spark):
    values = [0.1, 0.3, nan, None, 0.2, 0.1, 0.0, 0.4]
    points_df = make_df(
        spark,
        "metric_points",
        [sample(minute, value) for minute, value in enumerate(values)] * 2,
    )
    assert collect_sorted_rows(host_metrics.alert_episodes(points_df)) == [
        ("h", plain(at(minutes=1)), plain(at(minutes=5)), "resolved", 2, 0.3),
        ("h", plain(at(minutes=7)), None, "firing", 1, 0.4),
    ]


def test_sample_redelivered_days_later_alerts_once_per_rule(spark, tmp_path):
    rules = [
        host_metrics.HIGH_CPU_LOAD,
        host_metrics.ThresholdRule("FullMemory", "memory", 0.9, "critical"),
    ]
    source = AppendTable(spark, str(tmp_path / "inbox"), SCHEMAS["metric_points"])
    alerts = get_metric_alerts_table(spark, str(tmp_path / "alerts"))
    for points in (
        [sample(0, 0.5), sample(9_000, 0.95, "memory")],
        [sample(0, 0.5), sample(-1, 0.2)],
    ):
        source.append(
            make_df(spark, "metric_points", [*points, sample(1, 0.5, "memory")])
        )
        alert_on_metrics(source.stream(), alerts, rules).drain(
            str(tmp_path / "checkpoint")
        )
    assert collect_sorted_rows(
        alerts.read().select("alert_name", "severity", "gauge_value")
    ) == [
        ("FullMemory", "critical", 0.95),
        ("HighCpuLoad", "warning", 0.2),
        ("HighCpuLoad", "warning", 0.5),
    ]


def test_syslog_timestamps_are_parsed_and_truncated_to_microseconds(spark):
    raw_lines = [
        "<14>1 2025-01-20T05:30:00.123456789+0530 id1 serving 7 - -  two words",
        "<14>1 2025-01-20T00:00:00 id2 signoz-frontend-1 7 - - dropped",
        "no head",
    ]
    lines_df = make_df(
        spark,
        "container_lines",
        ((seq, at(), line) for seq, line in enumerate(raw_lines)),
    )
    assert collect_sorted_rows(logs.parse_syslog(lines_df)) == [
        (0, plain(at(microseconds=123_456)), "id1", "serving", " two words"),
        (2, None, None, None, "no head"),
    ]
