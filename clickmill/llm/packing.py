"""Sequence packing: fit tokenized documents into a small number of fixed-capacity training sequences.

``tokenize_and_chunk`` splits documents into token chunks, ``pack_chunks`` assigns each chunk a sequence and
offset, and ``assemble_sequences`` builds the sequences.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    when,
)

from clickmill.llm import arrays, kernels, ranks
from clickmill.llm.packing_plan import GroupingConfig, Layout, plan_layouts
from clickmill.llm.texts import split_words
from clickmill.llm.vocabularies import load_vocabulary
from clickmill.runtime import materialize
from clickmill.schemas import BINARY, INT, LONG, record

SEQUENCE_CAPACITY = 2048

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_token_id``, and split into chunks of ``capacity`` plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (little-endian uint32). ``by_word`` is several times faster and produces the same ids if
    the tokenizer discards whitespace. A null or empty text yields one chunk containing only ``eos_token_id``.
    Every row is treated as a document, even if its id is null or duplicated. Other columns are ignored, and
    empty input produces empty output.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[kernels.Columns]:
        for batch in kernels.rebatch_by_text_size(batches, 2 * kernels.BATCH_BYTES):
            vocabulary = load_vocabulary(tokenizer_path)
            texts = batch["text"]
            token_ids, token_offsets = (
                vocabulary.encode_words(split_words(texts))
                if by_word
                else vocabulary.encode(texts.tolist())
            )
            doc_lengths = np.diff(token_offsets) + 1
            chunk_offsets = arrays.sizes_to_offsets(-(-doc_lengths // capacity))
            doc_indices = arrays.owners(chunk_offsets)
            chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
            chunk_lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * capacity, capacity
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices,
                "start": chunk_indices * capacity,
                "length": chunk_lengths,
                "token_ids": arrays.to_binary_array(
                    np.insert(token_ids, token_offsets[1:], eos_token_id),
                    arrays.sizes_to_offsets(chunk_lengths),
                ),
            }

    schema = record(
        doc_id=docs.schema["doc_id"].dataType,
        piece=INT,
        start=LONG,
        length=LONG,
        token_ids=BINARY,
    )
    return kernels.map_arrow_partitions(
        kernels.repartition_if_small(docs).select("doc_id", kernels.sanitize_text()),
        tokenize,
        schema,
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    grouping: GroupingConfig = GroupingConfig(),
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to chunks with ``doc_id``, ``piece`` and ``length``.

    A single packing plan is computed from the length histogram of the whole corpus. The n-th chunk of a given
    length, in seeded random order, is assigned the plan's n-th slot of that length. Duplicate rows each get
    their own slot. Existing ``sequence_id`` and ``offset`` columns are overwritten, and other columns pass
    through. Empty input produces empty output. Raises ``ValueError`` unless every length is between 1 and
    ``capacity``.
    """
    chunks = materialize(chunks, bulky=True)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    placements = _build_placements(
        chunks.sparkSession, plan_layouts(histogram, capacity, grouping)
    )

    sort_key = ranks.hash_to_fraction(seed, "doc_id", "piece")
    shuffled = chunks.select(
        struct("*").alias("row"), "length", sort_key.alias("fraction")
    )
    bucket_counts = ranks.compute_bucket_counts(shuffled, ["length"])
    ranked = ranks.with_rank(
        shuffled, bucket_counts, ["length"], ranks.tie_breakers(chunks, "row")
    )
    matched = ranked.join(broadcast(placements), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    packed_row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV copies")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % copies * length")
        )
    )
    return matched.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``token_ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _build_placements(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup table from chunk length and rank range to sequence and offset.

    As with the plan, the bound on its size depends on the capacity rather than on the corpus.
    """
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.contents:
            first_rank = assigned_counts[length]
            assigned_counts[length] += layout.count * copies
            rows.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    copies,
                    first_sequence,
                    offset,
                )
            )
            offset += length * copies
        first_sequence += layout.count
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_PLACEMENT_COLUMNS, columns))))
