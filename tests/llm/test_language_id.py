"""Test language identification on held-out texts in synthetic languages."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import avg, col, count_if, expr

from clickmill.llm import language_id, queries
from clickmill.llm.language_id import LanguageIdConfig
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    LABELLED_DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    generate_text,
    add_passthrough_columns,
)

# The label "two" simulates a language written in two scripts.
LABELS = {"en": "one", "de": "two", "ru": "two"}
SAMPLED_SETTINGS = LanguageIdConfig(examples_per_language=100)


@pytest.fixture(scope="module")
def labelled(spark):
    examples = [
        (generate_text(seed, 3 + 2 * seed, lang), label)
        for seed in range(90)
        for lang, label in LABELS.items()
    ]
    examples += [(None, "none"), ("123", "none"), (generate_text(0, 50), None)]
    return make_df(
        spark,
        LABELLED_DOCS_SCHEMA,
        ((doc_id, *row) for doc_id, row in enumerate(examples)),
    )


@pytest.fixture(scope="module")
def classifier(labelled):
    return language_id.fit(
        add_passthrough_columns(labelled, "language", "place"),
        settings=SAMPLED_SETTINGS,
    )


@pytest.fixture
def identify(spark, classifier):
    def predict(texts, model=classifier):
        predictions_df = language_id.predict_language(
            make_df(spark, DOCS_SCHEMA, enumerate(texts)), model
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                predictions_df.select("doc_id", "lang_pred", "rejected", "score")
            )
        ]

    return predict


def test_classifies_and_accepts_held_out_texts_of_any_length(identify):
    cases = [
        (generate_text(-size, size, lang), label)
        for size in (8, 30, 200, 20_000)
        for lang, label in LABELS.items()
    ]
    predictions = identify(text for text, _ in cases)
    assert [row[:2] for row in predictions] == [(label, False) for _, label in cases]
    # A single centroid averaged over two scripts could not score this high on either.
    assert all(0.9 < score <= 1 for *_, score in predictions[-3:])


def test_unknown_languages_are_rejected_but_assigned_nearest_label(identify):
    rng = Random(0)
    random_text = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(100)
    )
    for label, rejected, _ in identify(
        [random_text, "αυτό είναι ένα κείμενο στα ελληνικά " * 5]
    ):
        assert rejected and label in ("one", "two")


def test_only_texts_without_letters_are_undetermined_and_scores_are_batch_independent(
    spark, classifier, identify
):
    predictions = identify(EDGE_CASE_TEXTS)
    for text, prediction in zip(EDGE_CASE_TEXTS, predictions):
        assert (prediction == ("und", True, 0)) == (
            not any(map(str.isalpha, text or ""))
        )
    batch_scores = classifier.predict(pa.array(EDGE_CASE_TEXTS[::-1] * 6), margin=0.35)[
        "score"
    ]
    assert batch_scores == pytest.approx(
        [score for *_, score in predictions[::-1]] * 6, abs=1e-4
    )
    assert preserves_passthrough_columns(
        language_id.predict_language(
            add_passthrough_columns(
                make_df(spark, DOCS_SCHEMA, [(None, "a")]), "score"
            ),
            classifier,
        )
    )


def test_model_is_independent_of_partitioning(labelled, classifier):
    retrained_model = language_id.fit(
        labelled.repartition(3), settings=SAMPLED_SETTINGS
    )
    assert retrained_model.languages == classifier.languages == ["one", "two"]
    assert (
        np.array_equal(retrained_model.centroids, classifier.centroids)
        and len(retrained_model.centroids) > 2
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(
    spark, classifier, identify, tmp_path
):
    classifier.save(spark, str(tmp_path))
    with pytest.raises(Py4JJavaError, match="already exists"):
        classifier.save(spark, str(tmp_path))
    assert identify(
        EDGE_CASE_TEXTS, language_id.Classifier.load(spark, str(tmp_path))
    ) == identify(EDGE_CASE_TEXTS)


def test_fits_single_example_and_untrained_model_rejects_only_texts_without_letters(
    spark, identify
):
    single_example_model = language_id.fit(
        make_df(spark, LABELLED_DOCS_SCHEMA, [(None, generate_text(0, 40), "one")])
    )
    assert identify([generate_text(1, 40)], single_example_model)[0][:2] == (
        "one",
        False,
    )
    untrained_model = language_id.fit(make_df(spark, LABELLED_DOCS_SCHEMA, []))
    assert identify(["word", None], untrained_model) == [
        ("und", False, 0),
        ("und", True, 0),
    ]
    assert identify([]) == []


def test_fit_raises_on_too_many_labels(labelled):
    with pytest.raises(ValueError, match="more than 100"):
        language_id.fit(labelled, "doc_id", LanguageIdConfig(max_languages=100))


def test_query_classifies_held_out_documents_without_false_rejections(
    spark, sample_dir
):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions_df = (
        queries.language_predictions(spark, sample_dir)
        .join(docs_df, "doc_id")
        .join(labels_df, "doc_id", "left")
    )
    accuracy_expr = avg((col("lang_pred") == col("lang")).cast("int"))
    accuracy, false_rejections = (
        predictions_df.filter("held_out")
        .agg(accuracy_expr, count_if(expr("rejected AND quality = 1")))
        .first()
    )
    assert accuracy >= 0.99 and false_rejections == 0
