"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014).

Each operation is a partially aggregated minimum followed by a join that adaptive query execution can split on skew, so
the neighbours of a high-degree node are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.shuffles import broadcast_if_few_rows, aggregate_for_skew_join, step


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component, given edges between ``one`` and ``other``.

    Root nodes are omitted from the result.
    """
    edges = pairs.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    edges = step(edges.filter(F.col("node") != F.col("root")).distinct())
    # Neither operation increases the edge count, so this remains an upper bound.
    max_edges = edges.count()
    while not _is_star_forest(edges):
        edges = step(_small_star(_large_star(edges, max_edges), max_edges))
    return broadcast_if_few_rows(edges, max_edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one edge and never appears as a ``root``."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "end", "is_node"
        )
    )
    not_converged = F.bool_or("is_node") & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _min_root_per_node(edges: DataFrame, max_edges: int) -> DataFrame:
    return broadcast_if_few_rows(
        aggregate_for_skew_join(edges, ["node"], F.min("root").alias("lowest")),
        max_edges,
    )


def _large_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_roots = _min_root_per_node(edges, max_edges).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges = edges.join(_min_root_per_node(edges, max_edges), "node")
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.select(node.alias("node"), F.col("lowest").alias("root")).distinct()
