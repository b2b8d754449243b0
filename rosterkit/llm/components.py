"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rosterkit.sources import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); the component is its smallest node.

    Each round hangs every neighbour of a node below the smallest one it sees, first among
    its larger neighbours and then among its smaller ones, until all components are stars.
    The number of rounds grows with the logarithm of a component's size. Links with a null
    end and links from a node to itself add nothing.
    """
    hung = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"),
                        (F.col("a") != F.col("b")).alias("real")).where("real").select("node", "to")
    state = None
    while True:
        both = hung.unionByName(hung.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        larger = (both.where("to > node").join(lowest, "node")
                  .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "node").where("to != low")
        hung = cut_lineage(smaller.select(F.col("to").alias("node"), F.col("low").alias("to"))
                           .unionByName(lowest.withColumnRenamed("low", "to")).distinct())
        before, state = state, hung.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            break
    stars = hung.select("node", F.col("to").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
