"""What is linked with each other, directly or by a chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_linked(links: DataFrame, work: str) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``); ``root`` is the lowest node that a chain of links reaches.

    In each round a node and its present root take the lowest root among the
    node's neighbours, then everyone takes their root's root, which halves long
    chains.  Rounds are written below ``work``, a folder on shared storage.
    """
    spark = links.sparkSession
    links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct().write.parquet(f"{work}/links")
    both = spark.read.parquet(f"{work}/links")
    state, n = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("root")), 0
    while True:
        state.write.parquet(f"{work}/round-{n}")
        state = spark.read.parquet(f"{work}/round-{n}")
        low = both.join(state.select(F.col("node").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("low"))
        offers = state.join(low.withColumnRenamed("a", "node"), "node").select(F.explode(F.array("node", "root")).alias("node"), "low")
        if state.join(low.withColumnRenamed("a", "node"), "node").filter("low < root").isEmpty():
            return state
        taken = state.join(offers.groupBy("node").agg(F.min("low").alias("low")), "node").select("node", F.least("root", "low").alias("root"))
        state = taken.join(taken.select(F.col("node").alias("root"), F.col("root").alias("next")), "root").select("node", F.col("next").alias("root"))
        n += 1
