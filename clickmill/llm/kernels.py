"""Running NumPy and Arrow kernels inside Spark tasks, on batches of bounded size."""

import io
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.llm import arrays
from clickmill.operators.keyed import estimate_size_bytes
from clickmill.runtime import work_folder
from clickmill.sources import files

# A kernel needs some dozens of times the memory of its batch. A longer text is a batch of its own.
BATCH_BYTES = 1 << 20
# Spark reads less than this per core with fewer tasks than there are cores.
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]

_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Send the library to the executors, once per application, so that they need not have it installed."""
    package = Path(__file__).parents[1]
    name = f"{package.name}.zip"
    with _distribution_lock:
        if not package.is_dir() or any(
            path.endswith(f"/{name}") for path in spark.sparkContext.listFiles
        ):
            return
        content = io.BytesIO()
        with ZipFile(content, "w", strict_timestamps=False) as archive:
            for module in package.rglob("*.py"):
                archive.write(module, module.relative_to(package.parent))
        path = f"{work_folder(spark, 'code')}/{name}"
        files.write_bytes(spark, path, content.getvalue())
        spark.sparkContext.addPyFile(path)


def sanitize_text(name: str = "text") -> Column:
    """A text column as kernels take it: null is empty, and broken UTF-8 is U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Deal a small input out to all cores. A large one already fills them, and is not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(rows) < cores * _SMALL_INPUT_BYTES_PER_CORE
        and 0 < len(rows.inputFiles()) < cores
    ):
        return rows.repartition(cores)
    return rows


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches with at most ``max_bytes`` in the column ``text``."""
    for batch in batches:
        yield from (
            batch[part] for part in _iter_batch_slices(batch["text"], max_bytes)
        )


def map_arrow_partitions(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: StructType,
) -> DataFrame:
    """The rows that ``kernel`` makes from the batches of each task."""
    distribute_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    run.__name__ = kernel.__name__
    return rows.mapInArrow(run, schema)


def with_kernel_columns(
    rows: DataFrame,
    kernel: Callable[[pa.Array], Columns],
    text: Column,
    schema: StructType,
    max_bytes: int = BATCH_BYTES,
    max_rows: int = sys.maxsize,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from batches of ``text``, replacing any of the same names.

    Only ``text`` leaves the JVM.
    """
    distribute_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in _iter_batch_slices(texts, max_bytes, max_rows):
                yield pa.RecordBatch.from_pydict(
                    kernel(texts[part]), arrow_schema
                ).to_struct_array()

    run.__name__ = kernel.__name__
    # Catalyst would copy a deterministic call into every later filter on its result.
    call = arrow_udf(run, schema).asNondeterministic()
    result = unique_column_name(rows, "computed")
    fields = {name: col(result)[name] for name in schema.names}
    return rows.withColumn(result, call(text)).withColumns(fields).drop(result)


def _iter_batch_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = sys.maxsize
) -> Iterator[slice]:
    bounds = arrays.sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        stop = min(max(start + 1, fitting), start + max_rows)
        yield slice(start, stop)
        start = stop
