"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murai.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (a, b: long).

    In each round every node points to the smallest of its neighbours and itself, and the links move to where their ends
    point. Every round takes at least one node out of each group that still has links; chains and stars around a small
    number shrink much faster. Nothing is gathered in one place.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        points = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).select(F.col("a").alias("node"), "to"),
                        "points")
        if labels is None:
            labels = points.withColumnRenamed("to", "component")
        else:
            moved = points.select(F.col("node").alias("component"), "to")
            labels = (labels.join(moved, "component", "left")
                      .select("node", F.coalesce("to", "component").alias("component")))
        labels = stored(labels, "labels")
        start, end = (points.select(F.col("node").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        links = stored(links.join(start, "a").join(end, "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
                       .where("a <> b").distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
