"""Test the language model's token counts (against brute force), gradient and held-out likelihood."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import language_model, queries
from clickmill.llm.language_model import LanguageModelConfig
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    add_passthrough_columns,
    words_of,
)

# Broadcast only the most frequent tokens so that most count lookups exercise the join.
SMALL_MODEL_SETTINGS = LanguageModelConfig(
    width=8, rows=2_048, steps=2, common_tokens=200
)
TRAINING_TEXTS = [
    generate_text(seed, 150, language)
    for seed in range(30)
    for language in ("en", "de")
] + EDGE_CASE_TEXTS[:-1]


def tokenize(text):
    return [*words_of(text, lower=True), None]


def compute_unigram_scores(training_texts, docs):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )


@pytest.fixture(scope="module")
def model(spark):
    return language_model.train(
        add_passthrough_columns(
            make_df(spark, DOCS_SCHEMA, enumerate(TRAINING_TEXTS)).coalesce(2), "token"
        ),
        SMALL_MODEL_SETTINGS,
    )


def test_unigram_scores_are_exact_for_edge_cases_and_duplicates(
    spark, model, without_broadcasts
):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text("new", 300)]),
        (None, TRAINING_TEXTS[0]),
        (99, TRAINING_TEXTS[1]),
        (99, TRAINING_TEXTS[1]),
    ]
    scored_df = language_model.score(
        add_passthrough_columns(make_df(spark, DOCS_SCHEMA, docs), "score", "rare"),
        model,
    )
    assert_same_rows(
        collect_sorted_rows(scored_df.drop("score")),
        compute_unigram_scores(TRAINING_TEXTS, docs),
    )
    assert all(
        -math.inf < score < 0
        for (score,) in collect_sorted_rows(scored_df.select("score"))
    )


def test_cell_probabilities_sum_to_one_for_any_context(model):
    cells = np.flatnonzero(model.softmaxes.cell_mass)
    for context in ([], [40], [3, 60, 17]):
        sequences = np.array([[*context, cell] for cell in cells])
        log_probs = model.softmaxes.log10_chances(
            sequences.ravel(), np.arange(len(cells) + 1) * sequences.shape[1]
        )
        assert (10 ** log_probs.reshape(sequences.shape)[:, -1]).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_score_sums_cell_and_within_cell_log_probabilities(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    vocabulary = [token for token in counts if token]
    vocabulary_cells = model.softmaxes.cells(
        language_model.tokenize(pa.array([" ".join(vocabulary)]), SMALL_MODEL_SETTINGS)
    )
    cell_totals = np.bincount(
        vocabulary_cells, [counts[token] + 0.1 for token in [*vocabulary, None]]
    )
    cell_totals[: SMALL_MODEL_SETTINGS.shared_cells] += 0.1
    text = generate_text("new", 40, "de") + " unheard"
    tokens = language_model.tokenize(pa.array([text]), SMALL_MODEL_SETTINGS)
    token_cells = model.softmaxes.cells(tokens)
    within_cell_probs = [
        (counts[token] + 0.1) / cell_totals[cell]
        for token, cell in zip(tokenize(text), token_cells)
    ]
    expected = (
        model.softmaxes.log10_chances(token_cells, tokens.bounds).sum()
        + np.log10(within_cell_probs).sum()
    )
    assert language_model.score(
        make_df(spark, DOCS_SCHEMA, [(1, text)]), model
    ).first().score == pytest.approx(expected)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded_model = language_model.LanguageModel.load(spark, str(tmp_path))
    docs_df = make_df(spark, DOCS_SCHEMA, enumerate([generate_text("new", 60), None]))
    assert loaded_model.softmaxes.settings == SMALL_MODEL_SETTINGS
    assert_same_rows(
        collect_sorted_rows(language_model.score(docs_df, loaded_model)),
        collect_sorted_rows(language_model.score(docs_df, model)),
    )


def test_log_likelihood_gradient_matches_finite_difference(model):
    tokens = language_model.tokenize(pa.array(TRAINING_TEXTS[:2]), SMALL_MODEL_SETTINGS)
    softmaxes = model.softmaxes
    cells = model.softmaxes.cells(tokens)
    totals = np.zeros((2, *softmaxes.weights.shape), np.float32)
    softmaxes.add_totals(totals, cells, tokens.bounds)
    perturbation = (
        np.random.default_rng(0)
        .normal(0, 0.005, softmaxes.weights.shape)
        .astype(np.float32)
    )
    log_likelihood_plus, log_likelihood_minus = (
        replace(softmaxes, weights=softmaxes.weights + step)
        .log10_chances(cells, tokens.bounds)
        .sum()
        * math.log(10)
        for step in (perturbation, -perturbation)
    )
    assert (log_likelihood_plus - log_likelihood_minus) / 2 == pytest.approx(
        ((totals[0] - totals[1]) * perturbation).sum(), rel=0.01
    )


def test_train_and_score_handle_empty_input(spark):
    empty_df = make_df(spark, DOCS_SCHEMA, [])
    untrained_model = language_model.train(
        empty_df, replace(SMALL_MODEL_SETTINGS, steps=1)
    )
    assert language_model.score(empty_df, untrained_model).isEmpty()
    scored_rows = collect_sorted_rows(
        language_model.score(make_df(spark, DOCS_SCHEMA, [(1, "a b")]), untrained_model)
    )
    assert scored_rows == [
        (
            1,
            3,
            0,
            pytest.approx(0),
            pytest.approx(-3 * math.log10(SMALL_MODEL_SETTINGS.shared_cells)),
        )
    ]


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    docs = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    training_texts = [
        text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 10
    ]
    scored_rows = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        (
            (row.doc_id, row.n_tokens, row.n_known, row.base_score)
            for row in scored_rows
        ),
        compute_unigram_scores(training_texts, docs),
    )
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokenize(text)) for text in training_texts)
    }
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert len(held_out_rows) == len(docs) - len(training_texts)
    assert (
        sum(row.score - row.base_score for row in held_out_rows)
        / sum(row.n_tokens for row in held_out_rows)
        > 0.15
    )
