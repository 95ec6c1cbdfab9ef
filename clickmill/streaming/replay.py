"""Replay historical data through streaming jobs for backfills and testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_seconds,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from clickmill.sources.tables import AppendTable
from clickmill.streaming.job import StreamJob

DEFAULT_NUM_CHUNKS = 3


def compute_split_points(
    df: DataFrame, arrival_col: Column, num_chunks: int = DEFAULT_NUM_CHUNKS
) -> list[int]:
    """Return approximate quantiles of the integer ``arrival_col`` that give up to ``num_chunks`` similar-sized chunks."""
    quantiles = [index / num_chunks for index in range(1, num_chunks)]
    if not quantiles:
        return []
    return sorted(
        set(df.agg(percentile_approx(arrival_col, quantiles, 100)).first()[0] or [])
    )


def split_at_boundaries(
    df: DataFrame, arrival_col: Column, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split ``df`` into consecutive chunks. Boundaries are inclusive upper bounds, and the last chunk has none."""
    chunks = []
    for lower, upper in zip([None, *boundaries], [*boundaries, None]):
        chunk = df if lower is None else df.filter(arrival_col > lower)
        chunks.append(chunk if upper is None else chunk.filter(arrival_col <= upper))
    return chunks


def split_into_chunks(
    df: DataFrame, arrival_col: Column, num_chunks: int = DEFAULT_NUM_CHUNKS
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_chunks`` consecutive chunks. Rows with equal arrival values share a chunk."""
    return split_at_boundaries(
        df, arrival_col, compute_split_points(df, arrival_col, num_chunks)
    )


def filter_by_arrival_time(
    df: DataFrame, arrival_col: str, start: int | None, end: int
) -> DataFrame:
    """Filter to arrival times in ``[start, end)``, in Unix seconds. Null times are included if ``start`` is None.

    The column is compared directly so that Parquet predicate pushdown can skip row groups outside the range.
    """
    arrival_ts = col(arrival_col)
    end_ts = timestamp_seconds(lit(end))
    if start is None:
        return df.filter(arrival_ts.isNull() | (arrival_ts < end_ts))
    return df.filter(
        (arrival_ts >= timestamp_seconds(lit(start))) & (arrival_ts < end_ts)
    )


def repartition_across_cores(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition ``df`` evenly into one partition per core.

    Messages are small on disk but expensive to parse, so size-based file splits put all the work on a few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, id_column)


def replay(
    df: DataFrame,
    arrival_col: str,
    work_dir: str,
    job_factory: Callable[[DataFrame], StreamJob],
) -> list[StreamingQuery]:
    """Replay ``df`` through a job in chunks. The job stops after each chunk and resumes from its checkpoint."""
    source_table = AppendTable(df.sparkSession, f"{work_dir}/inbox", df.schema)
    job = job_factory(source_table.stream())
    queries = []
    for chunk in split_into_chunks(df, col(arrival_col)):
        source_table.append(chunk)
        queries.append(job.drain(f"{work_dir}/checkpoint"))
    return queries


def split_into_aligned_chunks(
    *sources: tuple[DataFrame, str]
) -> list[tuple[DataFrame, ...]]:
    """Split each ``(df, arrival_col)`` source at the same time boundaries, computed from the first source."""
    boundaries = compute_split_points(sources[0][0], unix_micros(sources[0][1]))
    return list(
        zip(
            *(
                split_at_boundaries(df, unix_micros(arrival_col), boundaries)
                for df, arrival_col in sources
            )
        )
    )
