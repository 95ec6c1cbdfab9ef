"""Predefined queries that run each operator on a directory of ``documents``, ``pages`` and ``benchmark`` tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    inline_outer,
    length,
    lit,
    sha1,
    size,
    substring_index,
    when,
)

from clickmill.llm import (
    decontamination,
    language_id,
    language_model,
    licenses,
    near_duplicates,
    packing,
    quality,
    sharding,
    url_filter,
    warc,
)
from clickmill.llm.url_filter import ALLOW, BLOCK, Rule
from clickmill.llm.vocabularies import vocabulary_path
from clickmill.runtime import work_folder

PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "word_bpe_49k.json"

SHARDS = 8
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def measure_quality(docs: DataFrame) -> DataFrame:
    """Run ``quality.compute_quality_metrics`` with the two standard vocabularies."""
    return quality.compute_quality_metrics(
        docs, vocabulary_path(PIECE_VOCABULARY), vocabulary_path(BYTE_VOCABULARY)
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Run ``packing.tokenize_and_chunk`` with the training vocabulary, and add a token id checksum, ``ids_crc32``."""
    chunks = packing.tokenize_and_chunk(
        docs, vocabulary_path(TRAINING_VOCABULARY), by_word=True
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=10)
    model = language_model.train(docs.filter(~is_held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards with equal row counts, stratified by source."""
    content = coalesce(col("text").cast("binary"), lit(b""))
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return sharding.assign_shards(digests, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the longest matching rule, falling back to a classifier trained on all pages."""
    pages = read_table(spark, data_dir, "pages")
    classified = url_filter.classify_urls(
        pages.select("page_id", "url"), url_filter.train_from_seeds(pages), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "log_odds")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences, and return each chunk's placement."""
    return packing.pack_chunks(
        build_training_chunks(read_table(spark, data_dir, "documents")).drop(
            "token_ids"
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, tokenizer fertility metrics and quality filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return quality.apply_quality_rules(measure_quality(docs).drop("text")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejected_by", "script", *quality.TOLERANCE_BANDS),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice. Documents without a notice get one row with a null license."""
    scanned = licenses.scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    notices = scanned.select("doc_id", inline_outer("notices"))
    return notices.withColumn("differences", array_join("differences", "; "))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.85."""
    return near_duplicates.cluster_documents(
        read_table(spark, data_dir, "documents"),
        near_duplicates.NearDuplicateConfig(threshold=0.85),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and closest match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    closest_match_cols = (
        get("leaks", 0)[name].alias(name)
        for name in ("item_id", "edits", "start", "end")
    )
    n_items = size("leaks").cast("long")
    return scanned.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        *closest_match_cols,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    predictions = language_id.predict_language(
        docs.select("doc_id", "text"), language_id.fit(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *language_id.PREDICTION_SCHEMA.names
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives. A response's size and digest come from its stored payload."""
    archive_dir = f"{work_folder(spark, 'warc')}/archives"
    warc.write_pages(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    is_revisit = col("record_type") == "revisit"
    declared_bytes = warc.field("Content-Length", "http_header").cast("long")
    declared_digest = substring_index(warc.field("WARC-Payload-Digest"), ":", -1)
    return warc.read_records(spark, archive_dir).select(
        warc.field("Page-ID").cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        warc.field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check fold membership by CRC32 of ``doc_id``, so other systems can reproduce the split. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
