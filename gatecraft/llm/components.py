"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecraft.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (the smallest node that it reaches).

    ``links`` has two bigint columns, ``a`` and ``b``. Only nodes with a link to
    another node are returned. Each turn points every node at its smallest
    neighbour, follows the pointers once more and merges what they join, so the
    remaining graph shrinks quickly. Every step is a written table.
    """
    def simple(edges: DataFrame) -> DataFrame:
        return stored(edges.where("a <> b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")

    edges = simple(links)
    labels = None
    while not edges.isEmpty():
        ends = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = stored(ends.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("up")), "nearest")
        top = stored(near.join(
            near.select(F.col("node").alias("up"), F.col("up").alias("top")), "up"
        ).select("node", "top"), "top")
        labels = top.withColumnRenamed("top", "component") if labels is None else stored(
            labels.join(top.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("top", "component").alias("component")), "components")
        edges = simple(
            edges.join(top.select(F.col("node").alias("a"), F.col("top").alias("x")), "a")
            .join(top.select(F.col("node").alias("b"), F.col("top").alias("y")), "b")
            .select(F.col("x").alias("a"), F.col("y").alias("b")))
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
