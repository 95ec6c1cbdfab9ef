"""Container logs in syslog format: ``<PRIORITY>VERSION TIME CONTAINER_ID CONTAINER_NAME PID - - TEXT``."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    length,
    lit,
    regexp_substr,
    rtrim,
    split,
    substr,
    when,
)

from clickmill.operators.keyed import with_expensive_column
from clickmill.schemas import LONG, STRING, TIMESTAMP, record

LOG_ENTRY_SCHEMA = record(
    line_id=LONG,
    logged_at=TIMESTAMP,
    container_id=STRING,
    container_name=STRING,
    body=STRING,
)

# Name prefixes of the monitoring stack's own containers, excluded to prevent a logging feedback loop.
MONITORING_CONTAINERS = (
    "signoz-logspout",
    "signoz-frontend",
    "signoz-alertmanager",
    "signoz-query-service",
    "signoz-otel-collector",
    "signoz-clickhouse",
    "signoz-zookeeper",
)

_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):?(?:[0-5]\d)?"
_TIMESTAMP_PATTERN = (
    rf"\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:[Zz]|{_UTC_OFFSET_PATTERN})?"
)
_SYSLOG_HEADER_PATTERN = rf"\A<\d+>\d+ {_TIMESTAMP_PATTERN} \S+ \S+ \d+ - -"


def parse_syslog(
    lines: DataFrame, ignored_prefixes: Sequence[str] = MONITORING_CONTAINERS
) -> DataFrame:
    """Parse lines into log entries, skipping containers whose name starts with one of ``ignored_prefixes``.

    Timestamps without a time zone are read as UTC. Invalid timestamps and those with a UTC offset over
    18 hours become null. A line without a syslog header keeps its full text as ``body``.
    """
    line, header = col("line_text"), col("_head")
    raw_time, container_id, container_name = (
        split(header, " ")[index] for index in (1, 2, 3)
    )
    trimmed = rtrim(raw_time, lit("Zz:"))
    zoned_time = when(raw_time.rlike(f"T.*{_UTC_OFFSET_PATTERN}"), trimmed).otherwise(
        concat(trimmed, lit("Z"))
    )
    remainder = substr(line, length(header) + 1)
    entries = with_expensive_column(
        lines, "_head", regexp_substr(line, lit(_SYSLOG_HEADER_PATTERN))
    ).select(
        "line_id",
        when(~raw_time.startswith("0000"), zoned_time.try_cast("timestamp")).alias(
            "logged_at"
        ),
        container_id.alias("container_id"),
        container_name.alias("container_name"),
        when(header.isNull(), line)
        .when(remainder.startswith(" "), substr(remainder, lit(2)))
        .alias("body"),
    )
    is_ignored = reduce(
        or_,
        (col("container_name").startswith(prefix) for prefix in ignored_prefixes),
        lit(False),
    )
    return entries.filter(isnull("container_name") | ~is_ignored)
