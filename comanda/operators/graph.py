"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from comanda.operators.joins import skew_join
from comanda.session import materialize, materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node linked to another node by an edge ``(a, b)``.

    Each component is identified by one of its nodes. Each iteration merges every node toward its
    lowest-hash neighbour, which removes a roughly constant fraction of the nodes even on a long
    path. The number of iterations is therefore logarithmic, and the graph shrinks with each one.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not mappings or not edges.isEmpty():
        mappings.append(_merge_targets(edges, seed=len(mappings)))
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, mappings[-1], "a"), mappings[-1], "b")
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(_relabel_nodes(mapping, components, "component"))
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize_as_table(
        edges.filter(col("a") != col("b")).select(*endpoints).distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its merge target by following two parent pointers.

    A node's parent is the node with the lowest hash among itself and its neighbours.
    """
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints).alias("offer")
    )
    parents = candidates.groupBy("node").agg(F.min("offer")["name"].alias("component"))
    return materialize(_relabel_nodes(parents, parents, "component"))


def _relabel_nodes(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its merge target from ``mapping``, if it has one."""
    targets = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined = skew_join(df, targets, [column], "left")
    return joined.withColumn(column, coalesce("_target", column)).select(*df.columns)
