"""Command-line entry points for corpus jobs: ``python -m clickmill.llm JOB --setting VALUE ...``.

Tables are stored as Parquet, and the ``output`` directory must not already exist. A ``model`` is trained once
and can then be applied to any number of crawls.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from clickmill.llm import (
    decontamination,
    language_id,
    language_model,
    licenses,
    near_duplicates,
    packing,
    quality,
    queries,
    sharding,
    url_filter,
    warc,
)


def write_archives(spark: SparkSession, *, pages: str, output: str) -> None:
    """Write pages as gzip WARC archives, deduplicating large payloads."""
    warc.write_pages(spark.read.parquet(pages), output, datetime.now(UTC))


def read_archives(spark: SparkSession, *, archives: str, output: str) -> None:
    """Read gzip WARC archives of any size in parallel, into a table with one row per record."""
    warc.read_records(spark, archives).write.parquet(output)


def train_url_filter(
    spark: SparkSession,
    *,
    pages: str,
    model: str,
    seeds: Sequence[str] = url_filter.SEED_WORDS,
) -> None:
    """Train a word-based classifier for unwanted URLs, using hosts whose names contain a seed word as examples."""
    url_filter.train_from_seeds(spark.read.parquet(pages), seeds).save(spark, model)


def judge_urls(
    spark: SparkSession,
    *,
    pages: str,
    model: str,
    output: str,
    rules: Sequence[str] = (),
) -> None:
    """Add a verdict on each page's URL. Rules such as block:example.org/es/ go before the model."""
    parsed_rules = [url_filter.Rule.parse(rule) for rule in rules]
    url_filter.classify_urls(
        spark.read.parquet(pages),
        url_filter.Classifier.load(spark, model),
        parsed_rules,
    ).write.parquet(output)


def judge_quality(spark: SparkSession, *, documents: str, output: str) -> None:
    """Annotate each document with fertility metrics, a keep flag and any rejection reason."""
    quality.apply_quality_rules(
        queries.measure_quality(spark.read.parquet(documents))
    ).write.parquet(output)


def train_language_id(
    spark: SparkSession, *, documents: str, model: str, label: str = "lang"
) -> None:
    """Train a language identification model on labelled documents."""
    language_id.fit(spark.read.parquet(documents), label).save(spark, model)


def identify_languages(
    spark: SparkSession,
    *,
    documents: str,
    model: str,
    output: str,
    margin: float = language_id.REJECTION_MARGIN,
) -> None:
    """Predict each document's language and flag documents that are too far from every known language."""
    classifier = language_id.Classifier.load(spark, model)
    language_id.predict_language(
        spark.read.parquet(documents), classifier, margin
    ).write.parquet(output)


def scan_licenses(spark: SparkSession, *, documents: str, output: str) -> None:
    """Annotate each document with its license notices, including their positions and modified words."""
    licenses.scan(spark.read.parquet(documents)).write.parquet(output)


def deduplicate(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    threshold: float = near_duplicates.NearDuplicateConfig.threshold,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    settings = near_duplicates.NearDuplicateConfig(threshold=threshold)
    near_duplicates.deduplicate(spark.read.parquet(documents), settings).write.parquet(
        output
    )


def decontaminate(
    spark: SparkSession,
    *,
    documents: str,
    benchmark: str,
    output: str,
    max_edit_share: float = decontamination.DecontaminationConfig.max_edit_share,
) -> None:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    docs = spark.read.parquet(documents)
    items = spark.read.parquet(benchmark)
    decontamination.decontaminate(
        docs, items, decontamination.DecontaminationConfig(max_edit_share)
    ).write.parquet(output)


def train_language_model(
    spark: SparkSession,
    *,
    documents: str,
    model: str,
    rows: int = language_model.LanguageModelConfig.rows,
    steps: int = language_model.LanguageModelConfig.steps,
) -> None:
    """Train a language model with the given number of hashed weight rows and gradient steps."""
    settings = language_model.LanguageModelConfig(rows=rows, steps=steps)
    language_model.train(spark.read.parquet(documents), settings).save(spark, model)


def score_texts(
    spark: SparkSession, *, documents: str, model: str, output: str
) -> None:
    """Write each document's log10 probability under a language model."""
    trained_model = language_model.LanguageModel.load(spark, model)
    language_model.score(spark.read.parquet(documents), trained_model).write.parquet(
        output
    )


def pack_sequences(
    spark: SparkSession,
    *,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    capacity: int = packing.SEQUENCE_CAPACITY,
) -> None:
    """Tokenize documents with a public tokenizer file, and pack them into training sequences."""
    chunks = packing.tokenize_and_chunk(
        spark.read.parquet(documents), tokenizer, capacity, end_id
    )
    packing.assemble_sequences(packing.pack_chunks(chunks, capacity)).write.parquet(
        output
    )


def write_shards(
    spark: SparkSession,
    *,
    documents: str,
    shards: int,
    output: str,
    stratum: str = "source",
    seed: int = 0,
) -> None:
    """Shuffle documents into equal-sized, stratified shards that preserve the corpus's source distribution."""
    sharding.write_shards(
        sharding.assign_shards(
            spark.read.parquet(documents), shards, stratum, seed=seed
        ),
        output,
    )


ALL_JOBS = (
    write_archives,
    read_archives,
    train_url_filter,
    judge_urls,
    judge_quality,
    train_language_id,
    identify_languages,
    scan_licenses,
    deduplicate,
    decontaminate,
    train_language_model,
    score_texts,
    pack_sequences,
    write_shards,
)
