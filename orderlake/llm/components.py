"""Connected components of a table of links, without a step that gathers a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.staging import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour of ``node`` to the smallest of them, or to ``node`` itself if that is smaller."""
    smallest = links.groupBy("node").agg(F.min("other").alias("smallest"))
    return links.join(smallest, "node").withColumn("smallest", F.least("node", "smallest"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of a link (``node``, ``other``); component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Every component
    ends as a star around its smallest node, after a number of rounds that grows
    with the logarithm of its width.
    """
    flip = lambda df: df.select(F.col("other").alias("node"), F.col("node").alias("other"))
    downward = lambda df: df.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    links = staged(downward(links), "links")
    state = None
    while True:
        larger = _to_smallest(links.union(flip(links))).where("other > node").select("other", "smallest")
        links = downward(larger.toDF("node", "other"))
        smaller = _to_smallest(links)
        links = staged(downward(
            smaller.select(F.col("other").alias("node"), F.col("smallest").alias("other"))
            .union(smaller.select("node", F.col("smallest").alias("other")))), "links")
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return links.select("node", F.col("other").alias("component")).union(
        links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
