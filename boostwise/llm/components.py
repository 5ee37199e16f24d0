"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boostwise.llm.shared import Scratch


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The smallest reachable node (``root``) of every node in ``links`` (a, b) that isn't the smallest itself.

    Every round points each node's larger neighbours, then its smaller ones, to
    the smallest node beside it. All steps are grouped minima and joins on small
    rows, and the written table of each round replaces the lineage before it.
    """
    edges = scratch.save(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), f"{name}-0")
    state, step = None, 0
    while True:
        # Larger neighbours of each node go to the smallest node next to it.
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("low", "node").alias("low"))
        larger = edges.select(F.col("root").alias("node"), F.col("node").alias("far")).join(least, "node")
        large = larger.select(F.col("far").alias("node"), F.col("low").alias("root")).distinct()
        # Then each node and its smaller neighbours go to the smallest of these.
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(F.explode(F.array(
            F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e"))
        step += 1
        edges = scratch.save(small.select("e.*").where("node <> root").distinct(), f"{name}-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        scratch.drop(f"{name}-{step - 1}")
        if now == state:
            return edges
        state = now
