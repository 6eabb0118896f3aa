"""Distributed connected components, computed without collecting the graph to the driver."""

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
    when,
)

from purser.operators.skew import HotKeys
from purser.workspace import release_staged, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with the smallest id in its `component`, given an edge list of two id columns.

    The smallest node of each component is omitted from the result.

    Edges point from the larger id to the smaller. In each iteration, a node's edge to its minimum neighbour is
    shortcut to that neighbour's own minimum, and its other edges are reassigned to the minimum neighbour (based on
    Liu and Tarjan, 2019). Path lengths halve until only star graphs remain. To handle skew, high-degree nodes are
    partially aggregated within each task and their joins are split across tasks.
    """
    edges = _build_directed_edges(links.toDF("a", "b").withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        min_neighbours = edges.groupBy("node").agg(F.min("target").alias("lowest"))
        hot_keys = HotKeys.of(
            edges.select(explode(array("node", "target")).alias("node")), ["node"]
        )
        joined = hot_keys.join(edges, min_neighbours, ["target"])
        joined = HotKeys(("target",), hot_keys.parts).join(
            joined, min_neighbours.toDF("target", "onward"), ["node"], "left"
        )
        is_min_edge = col("target") == col("lowest")
        previous_edges = edges
        edges = _build_directed_edges(
            joined.select(
                when(is_min_edge, col("node")).otherwise(col("lowest")).alias("a"),
                coalesce("onward", "target").alias("b"),
                (~is_min_edge | col("onward").isNotNull()).alias("moved"),
            )
        )
        release_staged(previous_edges)
    return edges.select("node", col("target").alias("component"))


def _build_directed_edges(pairs: DataFrame) -> DataFrame:
    directed = pairs.filter("a != b").groupBy(
        greatest("a", "b").alias("node"), least("a", "b").alias("target")
    )
    return stage(directed.agg(F.max("moved").alias("moved")))
