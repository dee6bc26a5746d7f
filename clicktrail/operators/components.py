"""Connected components of a list of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clicktrail.sources.storage import shared_dir


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node on one side of it to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    moved = near.where("b > a") if larger else near
    joined = moved.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        joined = joined.unionByName(least.select("a", F.col("root").alias("b")))
    return joined.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the smallest node that it is connected to.

    Each round stores its links in the checkpoint folder, so a lost executor
    costs at most one round. Links of a node to itself and repeated links do
    not matter. Rounds go on until nothing changes.
    """
    shared_dir(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = _stars(_stars(links, larger=True), larger=False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
