"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Each edge points from a `node` to a smaller `parent`. Both steps preserve connectivity and redirect
edges to smaller parents until every component is a star rooted at its minimum node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import record
from parcelscope.llm.groups import with_group_minimum
from parcelscope.llm.steps import stage_with_shuffle_cleanup


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each connected `node` with its minimum reachable node as `component`.

    The two columns of `raw_edges` are the endpoints of an undirected edge; duplicates are allowed.
    The minimum node of each component has no output row. Self-loops and edges with a null endpoint
    are ignored.
    """
    src_col, dst_col = raw_edges.columns
    edges = stage_with_shuffle_cleanup(
        raw_edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("parent"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = stage_with_shuffle_cleanup(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component of `node_col` as `output_col`, defaulting to the node itself."""
    lookup = components.select(
        F.col("node").alias(node_col), F.col("component").alias("_component")
    )
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(output_col, F.coalesce("_component", node_col)).drop(
        "_component"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = record(node="node", neighbour="parent"), record(
        node="parent", neighbour="node"
    )
    return edges.select(F.inline(F.array(*directions)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    return (
        with_group_minimum(_symmetrize_edges(edges), "node", "neighbour", "smallest")
        .filter(F.col("neighbour") > F.col("node"))
        .select(
            F.col("neighbour").alias("node"),
            F.least("node", "smallest").alias("parent"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        with_group_minimum(edges, "node", "parent", "smallest")
        .select(child.alias("node"), F.col("smallest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("edges"))
        .filter((F.col("smallest") < F.col("node")) & (F.col("edges") > 1))
        .isEmpty()
    )
