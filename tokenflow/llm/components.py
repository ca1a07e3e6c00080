"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.llm.tables import saved


def _to_least_neighbour(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").filter("other > node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _below_least(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", "least")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``high`` > ``low``) except the
    least of its component to that least node, as ``node`` and ``component_id``.

    Alternates two star rewritings until the edges no longer change; the
    number of passes grows with the logarithm of a component's width, and no
    edge or label leaves the executors.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    edges = saved(edges.select("high", "low").distinct(), "components")
    before = None
    while (now := edges.agg(state).first()[0]) != before:
        before = now
        edges = saved(_below_least(_to_least_neighbour(edges)), "components")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component_id"))
