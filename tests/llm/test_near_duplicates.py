"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import near_duplicates, queries, queries_sql, shingles
from clickmill.llm.components import find_connected_components
from clickmill.llm.near_duplicates import NearDuplicateConfig
from tests.builders import make_df
from tests.comparison import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    generate_text,
    add_passthrough_columns,
    replace_words,
    words_of,
)


def build_shingle_set(text):
    words = words_of(text, lower=True)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def components(ids, edges):
    component_by_id = {id_: {id_} for id_ in ids}
    for src, dst in edges:
        merged = component_by_id[src] | component_by_id[dst]
        component_by_id.update(dict.fromkeys(merged, merged))
    return {id_: min(component) for id_, component in component_by_id.items()}


def brute_force_near_duplicates(docs, threshold_percent):
    shingle_sets = {doc_id: build_shingle_set(text) for doc_id, text in docs}
    pairs = combinations((doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    cluster_ids = components(shingle_sets, edges)
    return sort_rows(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id, _ in docs
    )


def make_near_duplicate_corpus():
    """Build two similar groups of near-duplicates straddling the threshold, a transitive chain, and texts sharing a passage."""
    rng = Random(0)
    base_text = generate_text("base", 120)
    variant_text = replace_words(base_text, 20, 50, 80)
    texts = [
        replace_words(
            text, *rng.sample(range(120), rng.choice([1, 1, 1, 2, 3])), mark=i
        )
        for i, text in enumerate([base_text] * 120 + [variant_text] * 40)
    ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(seed, seed)}"
        for seed in range(40)
    ] + [base_text] * 30
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_sketches_estimate_jaccard_similarity_and_trees_reach_target_recall():
    num_pairs = 3_000
    for intersection_size, union_size in ((17, 20), (425, 500)):
        hashes = np.random.default_rng(union_size).integers(
            1 << 64, size=(num_pairs, union_size), dtype=np.uint64
        )
        sketches = [
            shingles.sketch(
                shingles.ShingleSets(
                    hashes[:, :size].ravel(), np.arange(num_pairs + 1) * size
                )
            )
            for size in (intersection_size, union_size)
        ]
        assert (sketches[0] == sketches[1]).mean() == pytest.approx(0.85, abs=0.005)
        num_trees = shingles.num_trees_for_recall(0.85, depth=12, recall=0.95)
        roots = (
            np.tile(np.arange(num_trees), num_pairs),
            np.arange(num_pairs + 1) * num_trees,
        )
        (left_nodes, offsets), (right_nodes, _) = (
            shingles.find_descendant_nodes(*roots, sketch, 12, 0.85)
            for sketch in sketches
        )
        shares_node = np.logical_or.reduceat(
            np.isin(left_nodes, right_nodes), offsets[:-1]
        )
        assert 0.94 <= shares_node.mean() < 1


def test_blockwise_jaccard_clustering_matches_brute_force(monkeypatch):
    monkeypatch.setattr(shingles, "_ROWS_PER_PRODUCT", 50)
    monkeypatch.setattr(shingles, "_CELLS_PER_PRODUCT", 10_000)
    texts = [text for _, text in make_near_duplicate_corpus()] + EDGE_CASE_TEXTS * 2
    cluster_ids = shingles.cluster_by_jaccard(
        shingles.build_shingle_sets(pa.array(texts), 5), 0.85
    )
    assert cluster_ids.tolist() == [
        row[2] for row in brute_force_near_duplicates(list(enumerate(texts)), 85)
    ]


def test_clustering_with_oversized_nodes_matches_brute_force(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", 0)
    small_leaf_config = NearDuplicateConfig(threshold=0.85, leaf_size=12, depths=(2, 4))
    assert collect_sorted_rows(
        near_duplicates.cluster_documents(
            make_df(spark, DOCS_SCHEMA, make_near_duplicate_corpus()), small_leaf_config
        )
    ) == brute_force_near_duplicates(make_near_duplicate_corpus(), 85)


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    template = generate_text("template", 110)
    docs = list(
        enumerate([f"{template} {generate_text(seed, 15)}" for seed in range(250)])
    )
    docs += [(1_000 + doc_id, f"{text} more") for doc_id, text in docs[:3]]
    original_compare = near_duplicates._compare
    candidate_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_compare",
        lambda candidates_df, *args: candidate_counts.append(candidates_df.count())
        or original_compare(candidates_df, *args),
    )
    clustered_df = near_duplicates.cluster_documents(
        make_df(spark, DOCS_SCHEMA, docs),
        NearDuplicateConfig(threshold=0.85, leaf_size=12),
    )
    assert collect_sorted_rows(clustered_df) == brute_force_near_duplicates(docs, 85)
    assert candidate_counts[-1] < 10 * len(docs)


def test_clustering_handles_edge_cases_duplicate_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    prefixes = [
        " ".join(words[:24]),
        " ".join(words[:21]),
        " ".join(words),
        " ".join(words[:88]),
    ]
    docs = (
        list(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    *EDGE_CASE_TEXTS,
                    "A  B",
                    "a\nb",
                    "a b c",
                    "É",
                    "é",
                    *prefixes,
                ]
            )
        )
        * 2
    )
    docs_df = add_passthrough_columns(
        make_df(spark, DOCS_SCHEMA, [*docs, (None, "a b")]), "kept", "node", "sketch"
    )
    clustered_rows = collect_sorted_rows(
        near_duplicates.cluster_documents(docs_df, NearDuplicateConfig(threshold=0.85))
    )
    assert clustered_rows == [
        (None, 1, None, True),
        *brute_force_near_duplicates(docs, 85),
    ]
    assert [is_kept for *_, is_kept in clustered_rows[-8::2]] == [
        True,
        False,
        True,
        True,
    ]


def test_deduplicate_keeps_one_complete_row_per_cluster(spark):
    text = generate_text(0, 100)
    docs = [
        (3, text),
        (3, text),
        (4, replace_words(text, 50)),
        (5, None),
        (6, None),
        (None, "x"),
        (7, "y"),
    ]
    docs_df = add_passthrough_columns(make_df(spark, DOCS_SCHEMA, docs), "kept", "rows")
    deduplicated_df = near_duplicates.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns and preserves_passthrough_columns(
        deduplicated_df
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (3,),
        (5,),
        (6,),
        (7,),
    ]


def test_deduplicate_handles_empty_input(spark):
    assert near_duplicates.deduplicate(make_df(spark, DOCS_SCHEMA, [])).isEmpty()


def test_finds_connected_components_in_path_star_and_random_graphs(spark):
    rng = Random(0)
    edges = (
        [(n, n + 1) for n in range(40)] + [(999, n) for n in range(100, 400)] + [(7, 7)]
    )
    edges += [(rng.randrange(-90, 0), rng.randrange(-90, 0)) for _ in range(70)]
    expected = components({id_ for edge in edges for id_ in edge}, edges)
    components_df = find_connected_components(
        make_df(spark, "a long, b long", [*edges, (None, 5)])
    )
    assert collect_sorted_rows(components_df) == sorted(
        (id_, component_id)
        for id_, component_id in expected.items()
        if id_ != component_id
    )


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.register(
        "documents", queries.read_table(spark, sample_dir, "documents").toArrow()
    )
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_dir),
        connection,
        queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    )
