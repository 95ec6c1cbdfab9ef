"""Test the pipeline on a synthetic corpus with targeted cases for each stage."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from clickmill.runtime import materialize
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    LABELLED_DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    generate_text,
    add_passthrough_columns,
    replace_words,
)

BENCHMARK_TEXT = generate_text("item", 30)


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return tmp_path


def test_each_stage_drops_only_expected_documents(spark, folder):
    rng = Random(0)
    clean_docs = {
        doc_id: (generate_text(doc_id, 100, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 30)
    }
    clean_docs |= {
        60: (generate_text("unlabelled", 100), None),
        61: (generate_text("long", 9_000), "en"),
        None: (generate_text("no id", 100), "en"),
    }
    unknown_language_text = " ".join(
        "".join(rng.choices("αβγδεζηθικλμ", k=5)) for _ in range(100)
    )
    expected_drops = [
        {100: (None, "en"), 101: ("", None), 102: ("spam " * 100, "en")},
        {200: (unknown_language_text, None)},
        {300: clean_docs[0], 301: (replace_words(clean_docs[1][0], 50), "de")},
        {
            400: (
                f"{generate_text('host', 70)} {replace_words(BENCHMARK_TEXT, 9)}",
                "en",
            )
        },
    ]
    rows = [
        (doc_id, *row)
        for cases in [clean_docs, {2: clean_docs[2]}, *expected_drops]
        for doc_id, row in cases.items()
    ]
    stage_dfs = [
        add_passthrough_columns(
            make_df(spark, LABELLED_DOCS_SCHEMA, rows),
            "kept",
            "rejected",
            "score",
            "leaks",
            "length",
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(folder))))

    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted_rows(df.select("doc_id"))}
        for df in stage_dfs
    ]
    assert [before - after for before, after in pairwise(ids_by_stage)] == [
        *map(set, expected_drops),
        set(),
    ]
    assert all(
        df.dtypes == stage_dfs[0].dtypes and preserves_passthrough_columns(df)
        for df in stage_dfs[:-1]
    )
    assert (
        stage_dfs[-2].count()
        == stage_dfs[-1].filter("piece = 0").count()
        == len(clean_docs)
    )


@pytest.mark.parametrize(
    "name, left",
    [
        ("quality_rules", 0),
        (
            "language_id",
            2 * sum(any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS),
        ),
        ("near_dedup", len(EDGE_CASE_TEXTS) + 1),
        ("decontamination", 2 * len(EDGE_CASE_TEXTS) + 1),
        ("packing", 2 * len(EDGE_CASE_TEXTS) + 1),
    ],
)
def test_each_stage_handles_edge_cases_and_duplicates_in_isolation(
    spark, folder, name, left
):
    rows = [
        (doc_id, text, f"lang{doc_id}" if doc_id % 2 else None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_df(spark, LABELLED_DOCS_SCHEMA, [*rows, *rows, ()]), str(folder)
    )
    assert (
        result_df.filter("piece = 0") if name == "packing" else result_df
    ).count() == left


def test_failed_run_resumes_after_last_completed_stage(spark, folder, monkeypatch):
    started_stages = []

    def run_with_filters(**conditions):
        def make_stage(name):
            return lambda _spark, docs_df, _folder: started_stages.append(
                name
            ) or docs_df.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(name, make_stage(name)) for name in conditions]
        )
        return corpus_pipeline.run_pipeline(spark, str(folder), str(folder / "stages"))

    make_df(
        spark, LABELLED_DOCS_SCHEMA, [(doc_id,) for doc_id in range(4)]
    ).write.parquet(str(folder / "documents.parquet"))
    with pytest.raises(PySparkException):
        run_with_filters(first="doc_id > 0", second="1 / (3 - doc_id) > 0")
    assert collect_sorted_rows(
        run_with_filters(first="doc_id > 0", second="doc_id < 3").select("doc_id")
    ) == [(1,), (2,)]
    assert started_stages == ["first", "second", "second"]


def test_empty_input_produces_no_chunks(spark, folder):
    make_df(spark, LABELLED_DOCS_SCHEMA, []).write.parquet(
        str(folder / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(folder)).isEmpty()
