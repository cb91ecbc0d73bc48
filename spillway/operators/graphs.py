"""Find tree roots and connected components in a logarithmic number of iterations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from spillway.operators.skew import salted_join
from spillway.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the `root` and `depth` (starting at 1) of each `node` in a forest of `(node, parent)` edges.

    Uses pointer jumping: each iteration points every unresolved node at its ancestor's ancestor, doubling the
    distance covered. Resolved nodes are not materialized again.
    """
    current = materialize(
        edges.select(
            "node",
            col("parent").alias("root"),
            lit(1).alias("depth"),
            lit(False).alias("done"),
        )
    )
    resolved: list[DataFrame] = []
    while not (unresolved := current.filter(~col("done"))).isEmpty():
        all_nodes = reduce(DataFrame.unionByName, resolved, current)
        ancestors = all_nodes.select(
            col("node").alias("root"), struct("root", "depth", "done").alias("above")
        )
        resolved.append(current.filter("done"))
        current = materialize(
            salted_join(unresolved, ancestors, ["root"], "left").select(
                "node",
                coalesce("above.root", "root").alias("root"),
                (col("depth") + coalesce("above.depth", lit(0))).alias("depth"),
                coalesce("above.done", lit(True)).alias("done"),
            )
        )
    return reduce(DataFrame.unionByName, resolved, current).drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for undirected `(one, other)` edges, omitting each component's smallest node.

    The component ID is its smallest node. Each node with a smaller neighbour takes the smallest as its parent,
    the resulting trees are contracted to their roots, and the edges between roots are processed recursively.
    Every two rounds at least halve the number of nodes that still have an edge.
    """
    oriented_edges = edges.select(
        greatest("one", "other").alias("one"), least("one", "other").alias("other")
    )
    oriented_edges = materialize(
        oriented_edges.filter(col("one") != col("other")).distinct()
    )
    if oriented_edges.isEmpty():
        return oriented_edges.toDF("node", "component")

    parent_edges = oriented_edges.groupBy(col("one").alias("node")).agg(
        F.min("other").alias("parent")
    )
    trees = find_roots(parent_edges).select("node", col("root").alias("component"))
    contracted_edges = _map_to_components(
        _map_to_components(oriented_edges, "one", trees),
        "other",
        trees,
        sample_from=oriented_edges,
    )
    root_components = connected_components(contracted_edges)
    if root_components.isEmpty():
        return trees
    return materialize(
        _map_to_components(trees, "component", root_components)
    ).unionByName(root_components)


def _map_to_components(
    df: DataFrame,
    column: str,
    components: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in `column` with its component ID, leaving unmatched nodes unchanged."""
    component_lookup = components.select(
        col("node").alias(column), col("component").alias("_name")
    )
    joined = salted_join(df, component_lookup, [column], "left", sample_from)
    return joined.withColumn(column, coalesce("_name", column)).select(*df.columns)
