"""Test benchmark leak detection against exact edit distances between items and documents."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.llm import decontamination, edit_hashing, queries
from clickmill.llm.decontamination import DecontaminationConfig
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    substring_edit_distance,
    preserves_passthrough_columns,
    generate_text,
    add_passthrough_columns,
)

BENCHMARK_ITEMS_SCHEMA = "item_id long, text string"


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["other"], ["more", words[position]]]
        )
    return " ".join(words)


@pytest.fixture
def leaks_in(spark):
    def collect_leaks(texts, items, **overrides):
        docs_df = make_df(spark, DOCS_SCHEMA, enumerate(texts))
        benchmark_df = make_df(spark, BENCHMARK_ITEMS_SCHEMA, items)
        leaks_df = decontamination.find_leaks(
            docs_df, benchmark_df, DecontaminationConfig(**overrides)
        )
        return [row.leaks for row in leaks_df.orderBy("doc_id").collect()]

    return collect_leaks


def test_embedding_preserves_symbol_order_and_maps_few_edits_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    symbols, hash_seeds = (
        rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1
        for shape in (81, (200, 80))
    )
    windows = np.array([symbols[:40], np.delete(symbols[:41], 10), symbols[41:]])
    original, edited, unrelated = edit_hashing.embed(windows, hash_seeds).transpose(
        2, 0, 1
    )
    for embedding in original:
        visited = list(dict.fromkeys(embedding[embedding != edit_hashing.PADDING]))
        assert visited == list(symbols[: len(visited)])
    assert (
        np.median((original != edited).sum(axis=1)) < 15
        and np.median((original != unrelated).sum(axis=1)) > 70
    )


def test_finds_edited_items_at_target_recall_with_exact_edit_distance(leaks_in):
    rng = Random(0)
    items = [
        generate_text(size, size)
        for size in (5, 9, 15, 19, 23, 31, 39, 47, 63, 65, 140)
    ]
    cases = [
        (item_id, edit_rate)
        for item_id in range(len(items))
        for edit_rate in [0, 0.1, 0.3, *[0.2] * 25]
    ]
    texts = [
        f"{generate_text(seed, seed % 7)} {apply_random_edits(items[item_id], int(edit_rate * len(items[item_id].split())), rng)} tail"
        for seed, (item_id, edit_rate) in enumerate(cases, 1_000)
    ]
    num_found = num_missed = 0
    for (item_id, edit_rate), text, leaks in zip(
        cases, texts, leaks_in(texts, enumerate(items)), strict=True
    ):
        item_words = items[item_id].split()
        distance = substring_edit_distance(item_words, text.split())
        within_threshold = distance <= len(item_words) // 5
        assert [(leak.item_id, leak.edits) for leak in leaks] in (
            [(item_id, distance)] * within_threshold,
            [],
        )
        assert all(
            substring_edit_distance(item_words, text[leak.start : leak.end].split())
            == distance
            for leak in leaks
        )
        assert leaks or edit_rate
        num_found = num_found + len(leaks)
        num_missed = num_missed + (within_threshold and not leaks)
    assert num_found > 290 and num_missed <= 0.01 * num_found


@pytest.mark.parametrize("block_chars", [DecontaminationConfig.block_chars, 250])
def test_finds_leaks_regardless_of_case_punctuation_document_length_and_block_size(
    leaks_in, block_chars
):
    first_item = generate_text(1, 20, "de")
    second_item = generate_text(2, 30, "ru")
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, "日本語のテキスト"),
        (3, None),
        (4, ""),
        (5, "one two three"),
    ]
    halves = first_item.split()[:10], first_item.split()[10:]
    reformatted_item = "!! ".join(first_item.upper().split())
    texts = [
        f"é {reformatted_item}\n{second_item} {first_item}",
        generate_text(3, 40_000) + " " + second_item,
        *map(" ".join, halves),
        *EDGE_CASE_TEXTS,
    ]
    multi_item_leaks, long_doc_leaks, *other_leaks = leaks_in(
        texts, items, block_chars=block_chars
    )
    assert [tuple(leak) for leak in multi_item_leaks] == [
        (0, 2, 2 + len(reformatted_item), 1),
        (0, multi_item_leaks[0].end + 1, multi_item_leaks[1].end, 2),
    ]
    assert [(leak.item_id, leak.end) for leak in long_doc_leaks] == [(2, len(texts[1]))]
    assert [tuple(leak) for leaks in other_leaks for leak in leaks] == [(0, 0, 8, None)]


def test_decontaminate_returns_clean_rows_unchanged(spark):
    item = generate_text(1, 20)
    docs_df = add_passthrough_columns(
        make_df(
            spark, DOCS_SCHEMA, [(1, item), (2, None), (None, "clean"), (None, "clean")]
        ),
        "leaks",
    )
    clean_df = decontamination.decontaminate(
        docs_df,
        add_passthrough_columns(
            make_df(spark, BENCHMARK_ITEMS_SCHEMA, [(1, item)]), "doc_id"
        ),
    )
    assert collect_sorted_rows(clean_df.select("doc_id", "leaks")) == [
        (None, "clutter"),
        (None, "clutter"),
        (2, "clutter"),
    ]
    assert clean_df.columns == docs_df.columns and preserves_passthrough_columns(
        clean_df
    )


def test_multi_block_search_flags_all_duplicates_without_materializing_text(
    spark, without_broadcasts, monkeypatch
):
    original_materialize = decontamination.materialize
    materialized_columns = set()
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_columns.update(df.columns) or original_materialize(df),
    )
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(4)]
    docs = [
        *((doc_id, f"{items[0][1]} {items[3][1]}") for doc_id in range(1_500)),
        (None, None),
        (None, "clean"),
    ]
    docs_df = add_passthrough_columns(
        make_df(spark, DOCS_SCHEMA, docs), "digest", "salt", "leaks"
    )
    leaks_df = decontamination.find_leaks(
        docs_df,
        make_df(spark, BENCHMARK_ITEMS_SCHEMA, items),
        DecontaminationConfig(block_chars=200),
    )
    assert collect_sorted_rows(leaks_df.groupBy(F.size("leaks")).count()) == [
        (0, 2),
        (2, 1_500),
    ]
    assert (
        materialized_columns == {"digest", "leaks"}
        and leaks_df.columns == docs_df.columns
        and preserves_passthrough_columns(leaks_df)
    )


def test_empty_benchmark_or_corpus_produces_no_leaks(leaks_in):
    assert leaks_in([generate_text(1, 20), None], []) == [[], []]
    assert leaks_in([], [(1, generate_text(1, 20))]) == []


def test_query_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    def read_normalized_texts(table, id_column):
        rows = collect_sorted_rows(
            queries.read_table(spark, sample_dir, table).select(id_column, "text")
        )
        return [
            (row_id, re.sub(r"\W+", " ", f" {text} ".lower())) for row_id, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, sum(item in text for _, item in items))
        for doc_id, text in read_normalized_texts("documents", "doc_id")
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir).select("doc_id", "n_items")
        )
        == expected
    )
    assert any(count for _, count in expected)
