"""Test the array helpers shared by all kernels."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from clickmill.llm import arrays, kernels
from clickmill.llm.alignment import find_best_match
from clickmill.llm.texts import split_terms, split_words
from clickmill.schemas import LONG, record
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, substring_edit_distance, words_of


@settings(max_examples=200)
@given(
    st.lists(
        st.none()
        | st.text("ab é\n\x00\u00a0", max_size=40)
        | st.sampled_from(EDGE_CASE_TEXTS[:-1]),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_window_hashes_are_order_sensitive_and_stop_at_text_boundaries():
    first, second, third, fourth, fifth = split_words(
        pa.array(["a b", "b a b"])
    ).window_hashes(2)
    assert first == fourth and second == fifth and len({first, second, third}) == 3


def test_terms_ignore_case_and_punctuation_and_split_unspaced_scripts():
    terms = split_terms(pa.array(["«Größe» 12,x", "GRÖßE 12 X!!", "日本a"]))
    assert terms.bounds.tolist() == [0, 3, 6, 9] and terms.starts[:3].tolist() == [
        1,
        8,
        11,
    ]
    assert terms.hashes[:3].tolist() == terms.hashes[3:6].tolist()


def test_empty_rows_sum_to_zero():
    assert arrays.row_sums(
        np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 3, 0, 4, 0]


def test_rebatching_limits_batch_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aaa", "bbb", None, "c" * 20, "d"]})
    assert [
        len(sub_batch)
        for sub_batch in kernels.rebatch_by_text_size([batch], max_bytes=6)
    ] == [3, 1, 1]


def test_kernel_receives_sanitized_utf8_and_is_evaluated_once_when_filtered(spark):
    def count_characters(texts):
        return {"characters": [len(text) for text in texts.to_pylist()]}

    # Synthetic text with intentionally invalid UTF-8.
    input_df = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    counts_df = kernels.with_kernel_columns(
        input_df, count_characters, kernels.sanitize_text(), record(characters=LONG)
    )
    filtered_df = counts_df.filter("characters > 0").select("characters")
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert collect_sorted_rows(filtered_df) == [(3,)]


@settings(max_examples=300)
@given(st.text("abc", max_size=12), st.text("abcd", max_size=30))
def test_best_match_minimizes_edit_distance(passage, sequence):
    distance, start, end = find_best_match(passage, sequence)
    assert (
        distance
        == substring_edit_distance(passage, sequence)
        == substring_edit_distance(passage, sequence[start:end])
    )
    assert (
        start == end
        or substring_edit_distance(passage, sequence[start + 1 : end]) > distance
    )
