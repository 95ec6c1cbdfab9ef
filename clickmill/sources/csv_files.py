"""Read and write CSV event exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.operators.exports import CSV_DIALECT
from clickmill.schemas import EVENT_FIELDS
from clickmill.sources import files

SAMPLE_ROWS = 20


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream ``file_path`` and ``line_text`` from the plain or gzipped files under ``input_dir``."""
    lines = spark.readStream.options(**files.ALL_FILES_OPTIONS).text(input_dir)
    return lines.select("_metadata.file_path", col("value").alias("line_text"))


def restore_exports(lines: DataFrame, output_dir: str) -> None:
    """Write export lines as gzip files, partitioned by ``file_name``.

    Gzip is not splittable, so a large export is range-partitioned into consecutive part files.
    """
    sorted_lines = lines.repartitionByRange(
        "file_name", "line_id"
    ).sortWithinPartitions("file_name", "line_id")
    writer = (
        sorted_lines.select("file_name", "line_text")
        .write.partitionBy("file_name")
        .option("compression", "gzip")
    )
    files.write_once(lines.sparkSession, output_dir, writer.text)


def export_sample(
    events: DataFrame, output_dir: str, num_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Write the first ``num_rows`` ingested events to a single CSV file in a new directory, and return them."""
    sample = (
        events.select("ingest_seq", *EVENT_FIELDS).orderBy("ingest_seq").limit(num_rows)
    )
    single_partition = (
        sample.coalesce(1).sortWithinPartitions("ingest_seq").drop("ingest_seq")
    )
    single_partition.write.options(**CSV_DIALECT).csv(output_dir, header=True)
    return sample
