"""Near-duplicate detection using the Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Documents with identical shingle sets are deduplicated first. The rest are recursively partitioned in many
independent trees, where each node splits its documents on a few MinHash values. Similar documents are likely
to share a node in at least one tree, while dissimilar ones separate quickly. Small nodes are compared by brute
force on their full shingle sets.

A large cluster of near-duplicates never separates, so documents in oversized nodes are first compared with a
central pivot. An oversized node is split further only while many of its documents remain unlinked to its
majority cluster; otherwise just the minority is compared with all other members, in blocks. Pages that share a
template also separate slowly, but most have too many unique shingles to match each other.
Tasks emit at most one edge per document instead of all similar pairs, which is enough for connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    min_by,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from clickmill.llm import arrays, kernels, shingles
from clickmill.llm.components import find_connected_components
from clickmill.operators.keyed import first_per_key, lookup_join
from clickmill.runtime import materialize
from clickmill.schemas import BINARY, LONG, record

# Maximum number of ids to broadcast when filtering the corpus. Larger id sets use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000

# A document adds one unit to a node's load, plus one more for every this many bytes of text.
_BYTES_PER_LOAD_UNIT = 1 << 15
_LEAVES_PER_WORK_UNIT = 3

_SKETCH_SCHEMA = record(n_shingles=LONG, fingerprint=BINARY, sketch=BINARY)
_SHINGLE_LIST_SCHEMA = record(shingles=ArrayType(LONG), total=LONG)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and search parameters for near-duplicate detection.

    Documents match when their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. The number of trees is chosen so that a pair exactly at the threshold is found with probability
    ``recall`` even at the maximum depth; recall is much higher for more similar pairs and for smaller nodes. Node
    sizes are checked at each of ``depths``, and a node with up to ``leaf_size`` documents becomes a leaf. Nodes
    that are still oversized at the last depth are compared in blocks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 256
    depths: tuple[int, ...] = (4, 8, 12)

    def __post_init__(self) -> None:
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie from 0.3 to 1, and the recall between 0 and 1"
            )


def cluster_documents(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``
    for each input row.

    Text is split on whitespace with A-Z lowercased, and a text shorter than the shingle size forms one shingle.
    Every match is verified on the full shingle sets, and the threshold is inclusive. Null or blank texts never
    match. Rows with a null id never match either; they are kept with a null component. Duplicate rows get
    identical results, but an id must not map to two different texts. Other columns are ignored, and empty input
    produces empty output.
    """
    docs = docs.select("doc_id", kernels.sanitize_text())
    load = expr(f"CAST(1 + octet_length(text) DIV {_BYTES_PER_LOAD_UNIT} AS INT)")
    sketches = materialize(
        _with_sketch(kernels.repartition_if_small(docs), settings)
        .withColumn("load", load)
        .drop("text")
    )
    is_matchable = (col("n_shingles") > 0) & isnotnull("doc_id")
    by_fingerprint = sketches.filter(is_matchable).groupBy(
        "fingerprint", "n_shingles", "sketch"
    )
    representative_aggs = (
        F.min("doc_id").alias("doc_id"),
        min_by("load", "doc_id").alias("load"),
    )
    unique_sets = materialize(
        by_fingerprint.agg(*representative_aggs, count("*").alias("copies"))
    )

    components = find_connected_components(
        _build_similarity_edges(docs, unique_sets, settings)
    )
    clusters = unique_sets.join(components, col("doc_id") == col("id"), "left")
    clusters = clusters.filter((col("copies") > 1) | isnotnull("smallest"))
    clusters = materialize(
        clusters.select("fingerprint", coalesce("smallest", "doc_id").alias("smallest"))
    )
    joined = lookup_join(
        sketches.drop("sketch"), clusters, ["fingerprint"], spread_by="doc_id"
    )
    component_id = when(is_matchable, coalesce("smallest", "doc_id")).otherwise(
        col("doc_id")
    )
    is_representative = component_id.eqNullSafe(col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def deduplicate(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows kept by ``cluster_documents`` with all their columns, one row per non-null ``doc_id``."""
    by_doc_id = (
        cluster_documents(docs, settings).filter(isnotnull("doc_id")).groupBy("doc_id")
    )
    duplicate_ids = by_doc_id.agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    ).filter("NOT kept OR rows > 1")
    duplicate_ids = materialize(duplicate_ids)
    unique_docs = docs.join(
        _broadcast_ids_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select(docs["*"])
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    duplicate_rows = docs.join(
        _broadcast_ids_if_small(duplicate_ids.filter("kept")), "doc_id", "left_semi"
    )
    deduplicated = first_per_key(
        duplicate_rows.select("doc_id", struct("*").alias("row")),
        ["doc_id"],
        "row.text",
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def _with_sketch(docs: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> kernels.Columns:
        shingle_sets = shingles.build_shingle_sets(texts, settings.shingle_words)
        row_offsets = np.arange(len(texts) + 1)
        hash_sums = [
            arrays.row_sums(hashes, shingle_sets.bounds)
            for hashes in (
                shingle_sets.hashes,
                arrays.hash_integers(shingle_sets.hashes),
            )
        ]
        return {
            "n_shingles": np.diff(shingle_sets.bounds),
            "fingerprint": arrays.to_binary_array(
                np.column_stack(hash_sums).ravel(), len(hash_sums) * row_offsets
            ),
            "sketch": arrays.to_binary_array(
                shingles.sketch(shingle_sets).ravel(),
                shingles.SKETCH_SIZE * row_offsets,
            ),
        }

    return kernels.with_kernel_columns(docs, sketch_texts, col("text"), _SKETCH_SCHEMA)


def _build_similarity_edges(
    docs: DataFrame, unique_sets: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Return (``doc_id``, ``linked_to``) edges that connect similar shingle sets."""
    members = materialize(_find_shared_nodes(unique_sets, settings))
    candidates = docs.join(
        _broadcast_ids_if_small(materialize(members.select("doc_id").distinct())),
        "doc_id",
        "left_semi",
    )
    texts = materialize(first_per_key(candidates, ["doc_id"], "text"))

    is_leaf = col("node_load") <= settings.leaf_size
    leaves = [
        members.filter(is_leaf).select(
            xxhash64("leader").alias("family"), "node", "doc_id", "load"
        )
    ]
    edges = []
    oversized = members.filter(~is_leaf)
    if not oversized.isEmpty():
        edges.append(
            materialize(
                _compare(_build_pivot_work_units(oversized, settings), texts, settings)
            )
        )
        labelled = oversized.join(edges[0], "doc_id", "left").withColumn(
            "label", coalesce("linked_to", "doc_id")
        )
        leaves += _split_oversized_nodes(
            labelled.select("node", "doc_id", "load", "label"),
            unique_sets,
            texts,
            settings,
        )
    edges.append(
        _compare(
            _merge_overlapping_leaves(reduce(DataFrame.union, leaves), settings),
            texts,
            settings,
        )
    )
    return reduce(DataFrame.union, edges)


def _find_shared_nodes(
    unique_sets: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Return the members of multi-document nodes at the first depth, with each node's load and ``leader`` (minimum id)."""
    num_trees = shingles.num_trees_for_recall(
        settings.threshold, settings.depths[-1], settings.recall
    )
    roots = unique_sets.select(
        "doc_id", "load", "sketch", expr(f"sequence(1L, {num_trees}L)").alias("nodes")
    )
    members = _explode_descendant_nodes(
        kernels.repartition_if_small(roots), settings.depths[0], settings
    )
    node_aggs = (
        count("*").alias("size"),
        F.sum("load").alias("node_load"),
        F.min("doc_id").alias("leader"),
    )
    node_stats = materialize(members.groupBy("node").agg(*node_aggs).filter("size > 1"))
    return lookup_join(
        members, node_stats, ["node"], "doc_id", "inner", row_count="size"
    ).drop("size")


def _explode_descendant_nodes(
    doc_nodes: DataFrame, levels: int, settings: NearDuplicateConfig
) -> DataFrame:
    """Descend ``levels`` from each document's ``nodes`` using its ``sketch``, and emit one row per ``node`` reached."""

    def descend_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[kernels.Columns]:
        for batch in batches:
            sketches = (
                arrays.from_binary_array(batch["sketch"])[0]
                .view(np.uint16)
                .reshape(-1, shingles.SKETCH_SIZE)
            )
            nodes = batch["nodes"].flatten().to_numpy()
            node_counts = batch["nodes"].value_lengths().to_numpy()
            descendants = shingles.find_descendant_nodes(
                nodes,
                arrays.sizes_to_offsets(node_counts),
                sketches,
                levels,
                settings.threshold,
            )
            yield dict(zip(batch.schema.names, batch.columns)) | {
                "nodes": arrays.to_list_array(*descendants)
            }

    doc_descendants = kernels.map_arrow_partitions(
        doc_nodes, descend_trees, doc_nodes.drop("sketch").schema.toNullable()
    )
    return doc_descendants.withColumn("node", explode("nodes")).drop("nodes")


def _build_pivot_work_units(
    oversized: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Build work units that pair each document with the most common pivot among its oversized nodes.

    A node's pivot is the member with the highest total node load, a proxy for similarity to the other members.
    """
    with_centrality = oversized.withColumn(
        "centrality", F.sum("node_load").over(Window.partitionBy("doc_id"))
    )
    pivot = F.max(struct("centrality", "doc_id"))["doc_id"]
    pivots = materialize(
        with_centrality.groupBy("node").agg(
            pivot.alias("pivot"), count("*").alias("size")
        )
    )
    candidate_pivots = lookup_join(
        oversized, pivots, ["node"], "doc_id", "inner", row_count="size"
    )
    assignment_aggs = (
        mode("pivot", deterministic=True).alias("pivot"),
        F.max("load").alias("load"),
    )
    assignments = materialize(candidate_pivots.groupBy("doc_id").agg(*assignment_aggs))
    pivot_stats = assignments.groupBy("pivot").agg(
        count("*").alias("size"), _block_count(F.sum("load"), settings).alias("blocks")
    )
    unit_id = xxhash64("pivot", pmod(xxhash64("doc_id"), "blocks")).alias("unit")
    joined = lookup_join(
        assignments, pivot_stats, ["pivot"], "doc_id", "inner", row_count="size"
    )
    unit_members = joined.select(
        unit_id, "pivot", explode(array("doc_id", "pivot")).alias("doc_id")
    )
    return unit_members.select(
        "unit", "doc_id", (col("doc_id") == col("pivot")).alias("leads")
    ).distinct()


def _split_oversized_nodes(
    members: DataFrame,
    unique_sets: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateConfig,
) -> Iterator[DataFrame]:
    """Yield comparison tiles for the oversized nodes at each depth. Members sharing a ``label`` need no comparison."""
    for depth, next_depth in pairwise(settings.depths):
        members = materialize(_with_majority_label(members))
        is_leaf = col("minority_load") <= settings.leaf_size
        yield _build_comparison_tiles(members.filter(is_leaf), settings)
        members = members.filter(~is_leaf).select("node", "doc_id", "load", "label")
        if members.isEmpty():
            return
        if depth == settings.depths[0]:
            members = _prune_by_overlap_bound(members, texts, settings)
        doc_nodes = members.groupBy("doc_id", "load", "label").agg(
            collect_list("node").alias("nodes")
        )
        doc_nodes = doc_nodes.join(unique_sets.select("doc_id", "sketch"), "doc_id")
        members = materialize(
            _explode_descendant_nodes(doc_nodes, next_depth - depth, settings)
        )
    yield _build_comparison_tiles(_with_majority_label(members), settings)


def _prune_by_overlap_bound(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Drop members that cannot match any other, and set a null label on those that cannot match each other.

    A shingle unique to one member is in no intersection but in every union with that member, which gives an
    upper bound on its Jaccard similarity.
    """

    def extract_shingles(batch: pa.Array) -> kernels.Columns:
        hashes, offsets = shingles.build_shingle_sets(batch, settings.shingle_words)
        return {
            "shingles": arrays.to_list_array(hashes.view(np.int64), offsets),
            "total": np.diff(offsets),
        }

    member_texts = texts.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    doc_shingles = kernels.with_kernel_columns(
        member_texts, extract_shingles, col("text"), _SHINGLE_LIST_SCHEMA
    )
    by_shingle = doc_shingles.select(
        "doc_id", "total", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        count("*").alias("holders"),
        *(F.min(name).alias(name) for name in ("doc_id", "total")),
    )
    unique_counts = materialize(
        by_shingle.filter("holders = 1")
        .groupBy("doc_id", "total")
        .agg(count("*").alias("own"))
    )

    can_match_any = expr("(total - own) / total") >= settings.threshold
    can_match_equally_unique = (
        expr("(total - own) / (total + own)") >= settings.threshold
    )
    label = when(
        isnull("own") | can_match_equally_unique | (col("label") != col("doc_id")),
        col("label"),
    )
    candidates = members.join(unique_counts, "doc_id", "left").filter(
        isnull("own") | can_match_any
    )
    return candidates.withColumn("label", label).select(members.columns)


def _with_majority_label(members: DataFrame) -> DataFrame:
    """Add each node's majority label (by load), total load and minority load. Single-label nodes are dropped."""
    label_loads = members.groupBy("node", "label").agg(F.sum("load").alias("load"))
    node_stats = label_loads.groupBy("node").agg(
        F.max(struct("load", "label"))["label"].alias("majority"),
        F.sum("load").alias("node_load"),
        (F.sum("load") - F.max("load")).alias("minority_load"),
    )
    mixed_nodes = materialize(node_stats.filter("minority_load > 0"))
    return lookup_join(
        members, mixed_nodes, ["node"], "doc_id", "inner", row_count="node_load"
    )


def _build_comparison_tiles(
    members: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Hash-partition each node into blocks, and pair each minority block with every other block to form tiles."""
    minority_blocks = _block_count(col("minority_load"), settings)
    majority_blocks = _block_count(col("node_load") - col("minority_load"), settings)
    in_majority = col("label").eqNullSafe(col("majority"))
    doc_hash = xxhash64("doc_id")
    block_pairs = members.select(
        *("node", "doc_id", "load"),
        xxhash64("majority", minority_blocks, majority_blocks).alias("cut"),
        when(in_majority, minority_blocks + pmod(doc_hash, majority_blocks))
        .otherwise(pmod(doc_hash, minority_blocks))
        .alias("own"),
        explode(
            sequence(
                lit(0),
                minority_blocks + when(in_majority, 0).otherwise(majority_blocks) - 1,
            )
        ).alias("other"),
    )
    tile_key = xxhash64("cut", least("own", "other"), greatest("own", "other"))
    return block_pairs.filter("own <> other").select(
        tile_key.alias("family"), "node", "doc_id", "load"
    )


def _merge_overlapping_leaves(
    leaves: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Merge leaves with the same ``family`` key, which mostly overlap, into one work unit unless it would be too large."""
    family_docs = leaves.select("family", "doc_id", "load").distinct()
    family_loads = family_docs.groupBy("family").agg(F.sum("load").alias("family_load"))
    oversized = materialize(
        family_loads.filter(
            col("family_load") > _LEAVES_PER_WORK_UNIT * settings.leaf_size
        )
    )
    unit_id = xxhash64("family", when(isnotnull("family_load"), col("node")))
    joined = lookup_join(
        leaves, oversized, ["family"], "doc_id", row_count="family_load"
    )
    return joined.select(
        unit_id.alias("unit"), "doc_id", lit(False).alias("leads")
    ).distinct()


def _block_count(load: Column, settings: NearDuplicateConfig) -> Column:
    """Return the number of blocks for ``load``, rounded up to a power of two.

    Rounding partitions similar nodes in different trees the same way, so their tiles can be merged.
    """
    return F.pow(2, ceil(log2(ceil(load / settings.leaf_size)))).cast("long")


def _compare(
    units: DataFrame, texts: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Cluster the texts in each ``unit``, linking each to its cluster's pivot (``leads``) or else its minimum id."""

    def compare_unit(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by([("leads", "descending"), ("doc_id", "ascending")])
        shingle_sets = shingles.build_shingle_sets(
            unit["text"].combine_chunks(), settings.shingle_words
        )
        representatives = shingles.cluster_by_jaccard(shingle_sets, settings.threshold)
        duplicate_indices = np.flatnonzero(
            representatives != np.arange(len(representatives))
        )
        return pa.table(
            {
                "doc_id": unit["doc_id"].take(duplicate_indices),
                "linked_to": unit["doc_id"].take(representatives[duplicate_indices]),
            }
        )

    id_type = texts.schema["doc_id"].dataType
    unit_texts = lookup_join(materialize(units), texts, ["doc_id"], "unit", "inner")
    return unit_texts.groupBy("unit").applyInArrow(
        compare_unit, record(doc_id=id_type, linked_to=id_type)
    )


def _broadcast_ids_if_small(stored: DataFrame) -> DataFrame:
    ids = stored.select("doc_id")
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
