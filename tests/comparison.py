"""Helpers for comparing DataFrames with DuckDB query results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clickmill.sources.datasets import SCHEMAS


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype


def _normalize_table(table: pa.Table) -> pa.Table:
    return table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes."""
    return sort_rows(_to_tuples(_normalize_table(df.toArrow())))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point rounding cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (1, value) if value is not None and not isinstance(value, float) else (0,)
            for value in row
        ]
        return exact_values, [
            f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-12
        )
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n got {actual_row}\nwant {expected_row}"
    assert len(actual) == len(expected), f"got {len(actual)} rows, want {len(expected)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the query result."""
    actual = _normalize_table(df.toArrow())
    expected = _normalize_table(connection.sql(sql).to_arrow_table())
    assert (
        actual.schema == expected.schema
    ), f"\n got {actual.schema}\nwant {expected.schema}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
