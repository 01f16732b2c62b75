"""Connected components of a large graph by repeated star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneflow.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component.

    ``links`` has columns ``a`` and ``b`` (long); nulls and links of a node to
    itself are ignored.  Returns ``node`` and ``component`` for every node that
    has a link.  Alternating steps hang a node's larger neighbours, then its
    smaller ones, on the smallest neighbour, until every component is a star.
    That takes about log(n) passes.  Links stay in shared storage between the
    passes; only a count and a checksum reach the driver.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    edges, seen = checkpointed(edges.distinct()), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = edges.union(edges.select("low", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("first"))
        edges = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("first").alias("low"))
        lowest = edges.groupBy("node").agg(F.min("low").alias("first"))
        hung = edges.join(lowest, "node").select(F.col("low").alias("node"), F.col("first").alias("low"))
        edges = checkpointed(hung.where("node <> low").union(lowest).distinct())
    stars = edges.select("node", F.col("low").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
