"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    posexplode,
    when,
)

from clickmill.operators.keyed import lookup_join
from clickmill.runtime import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to the ``smallest`` id in its connected component.

    The smallest id of each component has no output row. Null ids and self-loops are ignored. Every step is
    materialized, and the number of steps is roughly logarithmic in the size of the largest component.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("id"),
        least(*edge_list.columns).alias("smallest"),
    )
    edges = materialize(edges.filter("id > smallest").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(
        F.min("smallest").alias("least"), count("*").alias("neighbours")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).select(
        col("id").alias("smallest"), "least"
    )
    joined = lookup_join(edges, min_neighbours, ["smallest"], spread_by="id")
    return joined.select("id", coalesce("least", "smallest").alias("smallest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges,
        _find_min_neighbours(edges),
        ["id"],
        "smallest",
        "inner",
        row_count="neighbours",
    )
    larger_endpoint = when(col("smallest") == col("least"), col("id")).otherwise(
        col("smallest")
    )
    return joined.select(
        larger_endpoint.alias("id"), col("least").alias("smallest")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("smallest", "id")).alias("is_upper", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(expr("max(is_upper) = 1 AND count(*) > 1").alias("inner"))
        .filter("inner")
        .isEmpty()
    )
