"""Connected components by randomised contraction.

Each iteration merges every node into the lowest-hash node among itself and its neighbours. The
graph shrinks by a constant factor each time, so even a long chain needs only O(log n) iterations,
each cheaper than the last (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from touchline.operators.skew import skew_join
from touchline.scratch import ScratchTable, limit_partitions, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` labels for ``edges``, given as two columns of 64-bit node ids.

    A component's label is the id of one of its nodes. Nodes with only self-loops are omitted.
    Partial aggregation ensures that a high-degree node's neighbours are never gathered in one task.
    """
    graph = ScratchTable(_deduplicate_edges(edges.toDF("a", "b")))
    mappings = []
    while graph.count or not mappings:
        representatives = _find_min_priority_neighbours(graph.rows, seed=len(mappings))
        mapping = materialize(limit_partitions(representatives, 2 * graph.count))
        mappings.append(mapping)
        contracted = _relabel(_relabel(graph.rows, "a", mapping), "b", mapping)
        previous_graph = graph
        graph = ScratchTable(
            limit_partitions(_deduplicate_edges(contracted), graph.count)
        )
        previous_graph.discard()

    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels.select("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _find_min_priority_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def get_priority(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_endpoint = when(get_priority("a") < get_priority("b"), col("a")).otherwise(
        col("b")
    )
    return (
        edges.select(
            min_endpoint.alias("candidate"), explode(array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(min_by("candidate", get_priority("candidate")).alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = skew_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
