"""Call tree reconstruction from parent span IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from clickmill.operators.keyed import lookup_join, prune_to_keys
from clickmill.runtime import materialize


def call_depths(spans: DataFrame) -> DataFrame:
    """Return each span's topmost ancestor, depth and chain status: ``rooted``, ``orphaned`` or ``looped``.

    Uses pointer doubling. Each span tracks the highest ancestor reached so far and that ancestor's
    parent, ``next_id``. Each iteration merges in the state of span ``next_id``, doubling the distance
    covered, so a chain of n calls takes log2(n) joins and no trace has to fit in a single task.
    While any acyclic chain is unresolved, every iteration resolves at least one span. Once an
    iteration resolves none, all remaining spans are in a cycle or descend from one.
    """
    is_unresolved = isnull("chain_status")
    initial_state = spans.select(
        "trace_id",
        "span_id",
        when(isnull("parent_span_id"), "rooted").alias("chain_status"),
        col("span_id").alias("top_span_id"),
        col("span_name").alias("top_span_name"),
        lit(0).alias("call_depth"),
        col("parent_span_id").alias("next_id"),
    )
    state = materialize(initial_state.distinct())
    resolved = state.filter(~is_unresolved)
    while True:
        unresolved = state.filter(is_unresolved)
        state = materialize(
            _jump_to_ancestors(unresolved, resolved.unionByName(unresolved))
        )
        resolved = resolved.unionByName(state.filter(~is_unresolved))
        num_unresolved, num_newly_resolved = state.agg(
            count_if(is_unresolved), count_if(~is_unresolved)
        ).first()
        if not (num_unresolved and num_newly_resolved):
            break
    looped = state.filter(is_unresolved).select(
        "trace_id", "span_id", lit("looped").alias("chain_status")
    )
    return resolved.drop("next_id").unionByName(looped, allowMissingColumns=True)


def _jump_to_ancestors(unresolved: DataFrame, all_spans: DataFrame) -> DataFrame:
    state_columns = (
        "chain_status",
        "top_span_id",
        "top_span_name",
        "call_depth",
        "next_id",
    )
    ancestors = all_spans.select(
        "trace_id",
        struct(*state_columns).alias("above"),
        col("span_id").alias("next_id"),
    )
    join_keys = ["trace_id", "next_id"]
    joined = lookup_join(
        unresolved,
        prune_to_keys(ancestors, unresolved, join_keys),
        join_keys,
        spread_by="span_id",
    )
    ancestor_state = col("above")
    next_state = ancestor_state.withField(
        "call_depth", col("call_depth") + 1 + ancestor_state["call_depth"]
    )
    orphaned_state = struct(lit("orphaned").alias("chain_status"), *state_columns[1:])
    return joined.select(
        "trace_id", "span_id", inline(array(coalesce(next_state, orphaned_state)))
    )
