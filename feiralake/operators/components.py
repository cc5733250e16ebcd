"""Connected components of a graph represented as an edge list.

Implements the alternating large-star / small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never increases, and a path of length n
converges in O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from feiralake.operators.joins import lookup_join
from feiralake.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the smallest node in it.

    `edge_list` has two non-null columns. The smallest node of each component is omitted.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialize(edges.where(col("high") != col("low")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = lookup_join(edges, min_neighbors, "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, min_neighbors, "high")
        .select(new_high, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("neighbours")
    )
    return degrees.where((col("side") == 0) & (col("neighbours") > 1)).isEmpty()
