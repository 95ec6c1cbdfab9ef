"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last are filters that leave retained documents
unchanged. Null IDs and arbitrary extra columns pass through, exact duplicate rows are removed during
near-deduplication, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from clickmill.llm import (
    decontamination,
    language_id,
    near_duplicates,
    packing,
    quality,
    queries,
)
from clickmill.runtime import scratch_scope, work_folder
from clickmill.sources import files


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or whose tokenizer fertility is an outlier for their language."""
    metrics_df = queries.measure_quality(_select_with_row_struct(docs, "lang", "text"))
    return (
        quality.apply_quality_rules(metrics_df.drop("text"))
        .filter("kept")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or do not closely match any language labelled in the corpus."""
    predictions = language_id.predict_language(
        _select_with_row_struct(docs, "text"), language_id.fit(docs)
    )
    return predictions.filter(~col("rejected")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8). Texts with no words are always kept."""
    return near_duplicates.deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain an item from the ``benchmark`` table, even with up to 20% of its words edited."""
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token IDs and position in a 2,048-token sequence. Null text becomes a single EOS token."""
    return packing.pack_chunks(queries.build_training_chunks(docs))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Outputs are retained until the application exits."""
    return run_pipeline(spark, sf_dir, work_folder(spark, "corpus"))


def run_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Write each stage's output as Parquet under ``folder`` and read it back as input to the next stage.

    Outputs are committed atomically. Rerunning with the same folder resumes after the last completed stage.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{folder}/{name}"
        if not files.exists(spark, output_path):
            with scratch_scope(spark):
                writer = stage(spark, docs, sf_dir).write.options(
                    **files.TASK_COMMIT_OPTIONS
                )
                files.write_once(spark, output_path, writer.parquet)
        docs = spark.read.parquet(output_path)
    return docs


def _select_with_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus a ``row`` struct of all columns, avoiding collisions with columns an operator adds."""
    return docs.select(*input_cols, struct("*").alias("row"))
