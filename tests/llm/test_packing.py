"""Test packing plans against bounds and known optima, and check that packed sequences round-trip exactly."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickmill.llm import packing, packing_plan, queries, vocabularies
from clickmill.llm.packing_plan import GroupingConfig, plan_layouts
from clickmill.llm.texts import split_words
from clickmill.llm.vocabularies import vocabulary_path
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    generate_text,
    add_passthrough_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.TRAINING_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sequences(layouts):
    return sum(layout.count for layout in layouts)


def validate_and_count_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=150)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**12)),
    st.integers(1, 30),
)
def test_plan_assigns_each_chunk_once_within_capacity(histogram, num_groups):
    layouts = plan_layouts(histogram, 60, GroupingConfig(num_groups, small_share=0.1))
    assigned_counts = Counter()
    for layout in layouts:
        assert (
            0
            <= layout.room
            == 60 - sum(length * num_chunks for length, num_chunks in layout.contents)
            and layout.count > 0
        )
        for length, num_chunks in layout.contents:
            assigned_counts[length] += layout.count * num_chunks
    assert assigned_counts == histogram


def test_groups_have_equal_cardinality_and_are_rounded_up():
    groups = packing_plan.build_linear_groups({9: 1, 8: 4, 7: 2, 5: 2}, 3)
    assert {size: list(length_counts) for size, length_counts in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 2), (7, 1)],
        7: [(7, 1), (5, 2)],
    }


def test_plan_is_optimal_where_best_fit_needs_eleven_ninths_of_optimum():
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert (
        sequences(packing_plan.pack_best_fit_decreasing([], histogram, 100)) == 11_000
    )
    assert (
        sequences(
            plan_layouts(histogram, 100, GroupingConfig(groups=5, small_share=0.2))
        )
        == 9_000
    )


@settings(max_examples=100)
@given(st.lists(st.integers(1, 20)))
def test_histogram_best_fit_matches_per_chunk_best_fit(lengths):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit_capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=20,
        )
        if best_fit_capacity < 20:
            remaining_capacities.remove(best_fit_capacity)
        remaining_capacities.append(best_fit_capacity - length)
    layouts = packing_plan.pack_best_fit_decreasing([], Counter(lengths), 20)
    assert [layout.room for layout in layouts for _ in range(layout.count)] == sorted(
        remaining_capacities
    )


@settings(max_examples=150)
@given(
    st.lists(
        st.text()
        | st.text("aΣ's 1\u0301\n\x1c<|>")
        | st.sampled_from(EDGE_CASE_TEXTS[:-2]),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(path, ids_of, monkeypatch, texts):
    monkeypatch.setattr(vocabularies, "_MAX_REMEMBERED_IDS", 500)
    token_ids, offsets = vocabularies.load_vocabulary(path).encode_words(
        split_words(pa.array(texts, pa.string()))
    )
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == list(map(ids_of, texts))


@pytest.mark.parametrize("by_word", [False, True])
def test_edge_case_documents_round_trip_through_packed_sequences(
    spark, path, ids_of, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    chunks_df = packing.tokenize_and_chunk(
        add_passthrough_columns(make_df(spark, DOCS_SCHEMA, enumerate(texts)), "piece"),
        path,
        64,
        by_word=by_word,
    )
    packed_df = packing.pack_chunks(chunks_df, 64)
    validate_and_count_sequences(packed_df, 64)
    tokens_by_sequence = dict(
        collect_sorted_rows(
            packing.assemble_sequences(packed_df).select("sequence_id", "token_ids")
        )
    )
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(tokens_by_doc[row.doc_id]) == 64 * row.piece
        tokens_by_doc[row.doc_id] += np.frombuffer(
            tokens_by_sequence[row.sequence_id], "<u4"
        )[row.offset :][: row.length].tolist()
    assert tokens_by_doc == {
        doc_id: [*ids_of(text), 0] for doc_id, text in enumerate(texts)
    }


def test_packing_handles_duplicate_rows_null_ids_and_skewed_lengths(spark, uncoalesced):
    rows = (
        [(doc_id, 0, 30) for doc_id in range(900)]
        + [(None, 0, 10)] * 150
        + [(7, 0, 10)] * 150
    )
    packed_df = packing.pack_chunks(
        add_passthrough_columns(
            make_df(spark, PIECES_SCHEMA, rows), "offset", "copies"
        ),
        100,
    )
    assert (
        validate_and_count_sequences(packed_df, 100) == 300
        and packed_df.count() == 1_200
        and preserves_passthrough_columns(packed_df)
    )


def test_packing_handles_empty_input_and_raises_on_invalid_lengths(spark):
    assert packing.pack_chunks(
        queries.build_training_chunks(make_df(spark, DOCS_SCHEMA, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_chunks(
            make_df(
                spark,
                PIECES_SCHEMA,
                [(1, 0, None), (2, 0, 0), (3, 0, 101), (4, 0, 100)],
            ),
            100,
        )


def test_query_packs_within_one_percent_of_lower_bound(spark, sample_dir, ids_of):
    packed_df = queries.packed_pieces(spark, sample_dir)
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    ):
        token_ids = np.array([*ids_of(text), 0], "<u4")
        chunks = np.split(token_ids, range(2_048, len(token_ids), 2_048))
        expected += [
            (doc_id, chunk_index, len(chunk), zlib.crc32(chunk))
            for chunk_index, chunk in enumerate(chunks)
        ]
    assert (
        collect_sorted_rows(packed_df.select("doc_id", "piece", "length", "ids_crc32"))
        == expected
    )
    assert validate_and_count_sequences(packed_df, 2_048) <= 1.01 * math.ceil(
        sum(row[2] for row in expected) / 2_048
    )
