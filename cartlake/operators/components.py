"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
relabels the edges. The graph shrinks by a constant factor per iteration, so chains of any length
converge in a logarithmic number of iterations, each cheaper than the last.

Every join has materialized tables on both sides and its duplicate keys on the left. This lets
adaptive query execution (AQE) split a high-degree node's skewed partition across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.sources.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node``, its ``component`` (the smallest node in it) and the ``component_size``.

    Args:
        nodes: One column of distinct, non-null node IDs. An isolated node is its own component.
        edges: Two columns of IDs from ``nodes``. Direction, duplicates and self-loops are ignored.
    """
    node_roots = find_component_roots(edges)
    component_stats = materialize(
        node_roots.groupBy("root").agg(
            F.min("node").alias("component"), F.count("*").alias("component_size")
        )
    )
    return (
        nodes.toDF("node")
        .join(node_roots.join(component_stats, "root"), "node", "left")
        .select(
            "node",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("component_size", F.lit(1)).alias("component_size"),
        )
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to its component's ``root``, an arbitrary member."""
    mappings = []
    remaining = _normalize_edges(edges.toDF("a", "b"))
    while not remaining.isEmpty():
        mappings.append(_choose_targets(remaining, seed=len(mappings)))
        remaining = _normalize_edges(_relabel_edges(remaining, mappings[-1]))
    return (
        materialize(_resolve_final_targets(mappings)) if mappings else remaining
    ).toDF("node", "root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    ordered = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct())


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the ``target`` with the lowest hash among itself and its neighbours."""
    a, b = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.least(a, b).alias("offer"), F.explode(F.array("a", "b")).alias("node")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return joined.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))


def _resolve_final_targets(mappings: list[DataFrame]) -> DataFrame:
    """Resolve each original node's final ``target``, in reverse so each mapping is joined once."""
    resolved = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = mapping.join(resolved.toDF("target", "further"), "target", "left")
        resolved = joined.select(
            "node", F.coalesce("further", "target").alias("target")
        )
    return resolved
