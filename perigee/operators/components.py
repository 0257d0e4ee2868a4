"""Connected components by local contraction.

Follows Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions"
(2018). Each iteration merges every node into its neighbour of lowest pseudo-random priority, which
shrinks even a long chain by a constant factor. Iteration stops when no edges remain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from perigee.operators.joins import size_aware_lookup
from perigee.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected edge list with BIGINT columns `a` and `b`.

    Returns `node` and `component`, the id of a representative node shared by the whole
    component. Nodes that only have self-loops are omitted.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mappings.append(materialize(_choose_merge_targets(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop() if mappings else edges.toDF("node", "host")
    for mapping in reversed(mappings):
        labels = materialize(_relabel_nodes(mapping, "host", labels))
    return labels.select("node", F.col("host").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    candidates = [
        struct(xxhash64(col, lit(seed)), F.col(col).alias("node")) for col in "ab"
    ]
    node_candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*candidates).alias("offer")
    )
    return node_candidates.groupBy("node").agg(F.min("offer")["node"].alias("host"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return _normalize_edges(
        _relabel_nodes(materialize(_relabel_nodes(edges, "a", mapping)), "b", mapping)
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their merge targets, leaving unmapped nodes unchanged."""
    lookup = mapping.select(F.col("node").alias(column), F.col("host").alias("_moved"))
    joined = size_aware_lookup(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_moved", column)).drop("_moved")
