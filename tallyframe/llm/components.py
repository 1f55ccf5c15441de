"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from tallyframe.operators.joins import join_lookup
from tallyframe.runtime import materialize_to_parquet


def _with_min_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add a ``lowest`` column with the minimum parent of the node in ``endpoint_col``, or null if it has no parent."""
    min_parents = materialize_to_parquet(
        edges.groupBy(col("node").alias(endpoint_col)).agg(
            F.min("parent").alias("lowest")
        )
    )
    return join_lookup(edges, min_parents, [endpoint_col])


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    node_stats = endpoints.groupBy("id").agg(
        bool_or("is_child").alias("is_child"), count("*").alias("edges")
    )
    return node_stats.filter("is_child AND edges > 1").count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, root) for a two-column edge list, where ``root`` is the lowest id in the node's component.

    Roots themselves are omitted. Each step reattaches nodes to the lowest id in their neighbourhood, so a chain
    converges in a logarithmic number of steps. No task collects a node's adjacency list, regardless of its degree.
    """
    directed_edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("parent")
    )
    edges = materialize_to_parquet(directed_edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        large_star = _with_min_parent(edges, "parent").select(
            "node", coalesce("lowest", "parent").alias("parent")
        )
        small_star = _with_min_parent(large_star, "node").selectExpr(
            "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        )
        edges = materialize_to_parquet(small_star.distinct())
    return edges.withColumnRenamed("parent", "root")
