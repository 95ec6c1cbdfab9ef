"""Test quality counts against SQL, fertility against the tokenizer, and verdicts against labels."""

import math
from collections import Counter
from random import Random

import duckdb
import pytest
import sentencepiece
from pyspark.sql.functions import avg, col, lit

from clickmill.llm import quality, queries, queries_sql
from clickmill.llm.vocabularies import vocabulary_path
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    LABELLED_DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    generate_text,
    add_passthrough_columns,
    words_of,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def assert_base_counts_match(result_df, docs_df):
    conn = duckdb.connect()
    conn.register("documents", docs_df.toArrow())
    assert_matches_sql(
        result_df.select(*BASE_COLUMNS), conn, queries_sql.BASE_QUALITY_COUNTS_SQL
    )


def test_base_counts_match_sql_on_edge_case_texts(spark):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "A ", "\n", "#<", "é"], k=rng.randrange(90)))
        for _ in range(80)
    ]
    half_repeated = " ".join([*map(str, range(25)), *["x"] * 25])
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        half_repeated,
        half_repeated + " x",
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(1, 50),
    ]
    docs_df = make_df(
        spark,
        LABELLED_DOCS_SCHEMA,
        ((doc_id, text, None) for doc_id, text in enumerate(texts)),
    )
    result_df = quality.apply_quality_rules(
        queries.measure_quality(
            add_passthrough_columns(docs_df, "kept", "n_words", "peers", "_metadata")
        )
    )
    assert_base_counts_match(result_df, docs_df)
    assert result_df.filter(
        "kept = base_failed"
    ).isEmpty() and preserves_passthrough_columns(result_df)


def test_fertility_metrics_match_tokenizer(spark):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(queries.PIECE_VOCABULARY)
    )
    script_by_text = {
        generate_text(1, 60, "de"): "Latin",
        generate_text(1, 60, "ru"): "Cyrillic",
        "ᚠᚢᚦ ᚨ a": "Other",
        "1 + 1": None,
    }
    expected = [(None, None, 0.0, 0.0, 0.0)]
    for text, script in script_by_text.items():
        token_ids = tokenizer.encode(text)
        entropy = -sum(
            count / len(token_ids) * math.log2(count / len(token_ids))
            for count in Counter(token_ids).values()
        )
        fallback_share = sum(map(tokenizer.is_byte, token_ids)) / len(token_ids)
        expected.append(
            (
                text,
                script,
                len("".join(words_of(text))) / len(token_ids),
                fallback_share,
                entropy,
            )
        )
    metrics_df = queries.measure_quality(
        make_df(spark, "text string", (row[:1] for row in expected))
    )
    columns = ("text", "script", "chars_per_piece", "fallback_share", "token_entropy")
    assert_same_rows(collect_sorted_rows(metrics_df.select(*columns)), expected)


def test_bands_use_language_with_script_fallback_and_are_robust_to_duplicates(
    spark, without_broadcasts
):
    rng = Random(0)
    # Synthetic texts with intentionally low quality.
    noise = " ".join("".join(rng.choices("qxzjkv0123456789", k=7)) for _ in range(100))
    runic_text = " ".join(word + "ᚠ" for word in generate_text("runes", 100).split())
    low_entropy_text = " ".join(
        "".join(rng.choices(["tion", "ing"], k=rng.randint(1, 6))) for _ in range(100)
    )
    clean_rows = [
        (generate_text(seed, 100, lang), lang)
        for seed in range(30)
        for lang in ("en", "ru")
    ]
    expected_kept = {
        (noise, "en"): False,
        (noise, None): False,
        (noise, "rare"): False,
        (runic_text, "en"): False,
        (low_entropy_text, "en"): False,
        (generate_text("unlabelled", 100), None): True,
        (generate_text("unlabelled", 100, "ru"), "rare"): True,
        (" ".join(f"λ{i}" for i in range(100)), "el"): True,
    }
    rows = [*clean_rows, *expected_kept, *[(noise, "en")] * 100]
    result_df = quality.apply_quality_rules(
        queries.measure_quality(make_df(spark, "text string, lang string", rows))
    )
    verdict_counts = Counter(
        collect_sorted_rows(result_df.select("text", "lang", "kept"))
    )
    assert verdict_counts == Counter(
        (*row, expected_kept.get(row, True)) for row in rows
    )


@pytest.mark.parametrize(
    "value, outside", [(7.9, True), (8.0, False), (12.0, False), (99.0, False)]
)
def test_band_includes_boundary_and_unbounded_side(spark, value, outside):
    is_excluded = quality.ToleranceBand(share=0.2, above=False).excludes(
        lit(value), lit([10.0, 10.0, 10.0])
    )
    assert spark.range(1).select(is_excluded).first()[0] is outside


def test_empty_input_returns_no_verdicts(spark):
    assert quality.apply_quality_rules(
        queries.measure_quality(make_df(spark, LABELLED_DOCS_SCHEMA, []))
    ).isEmpty()


def test_query_keeps_high_quality_and_rejects_most_low_quality_documents(
    spark, sample_dir
):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert_base_counts_match(
        result_df, queries.read_table(spark, sample_dir, "documents")
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.4
