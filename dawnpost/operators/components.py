"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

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

from dawnpost import scratch
from dawnpost.skew import join_aggregated


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` to each `node` in an edge list (`node`, `neighbour`).

    Each component is identified by its minimum node. Nodes with only a self-loop are omitted.

    Each iteration redirects edges toward lower nodes without increasing the edge count, until
    every component is a star. Dense components converge in one or two iterations, and a path of
    n nodes in about log(n).
    """
    endpoint_cols = "node", "neighbour"
    edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = scratch.stage(edges.where(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = scratch.stage(_small_star(_large_star(edges)).distinct())
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    is_unconverged = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def _with_min_lower_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(endpoint_col)).agg(
        F.min("low").alias("lowest")
    )
    return join_aggregated(edges, min_neighbours, [endpoint_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    return _with_min_lower_neighbour(edges, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _with_min_lower_neighbour(edges, "high")
        .select(high, "lowest")
        .toDF("high", "low")
    )
