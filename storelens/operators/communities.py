"""Communities of friends, found by raising the modularity of a division step by step."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from storelens.operators.rating_model import numbered
from storelens.operators.recommend import friend_edges

LINKS_A_TASK = 500_000


def _friendships(users: DataFrame, numbers: DataFrame) -> DataFrame:
    """``a, b``: two numbers for each pair of users of whom one lists the other, in both directions."""
    listed = friend_edges(users).join(numbers.toDF("user_id", "a"), "user_id").join(numbers.toDF("friend_id", "b"), "friend_id").filter("a <> b")
    return listed.select("a", "b").union(listed.select("b", "a")).distinct()


def _in_place(links: DataFrame) -> DataFrame:
    """``links`` dealt out by ``b`` and kept there: all rounds of a level join the same ones, so only what changes has to move."""
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, links.count() // LINKS_A_TASK)
    placed = links.repartition(tasks, "b").persist(StorageLevel.MEMORY_AND_DISK)
    placed.count()  # only of rows that are there does Spark know how they are dealt out; others it would deal out for each join
    return placed


def _moves(nodes: DataFrame, links: DataFrame, m: int, first: bool) -> DataFrame:
    """``nodes`` with the community ``next`` that each goes to, and what its present one has: ``inside`` links to it, ``total`` degree.

    All choose at once, so half of them, drawn anew in each round, stay where they
    are: else friends would only change places.  In the first round, when all are
    alone, everyone moves, but only towards those with more friends.
    """
    totals = nodes.groupBy("community").agg(F.sum("degree").alias("total"))
    there = nodes.select(F.col("node").alias("b"), "community").join(totals, "community")
    # Dealt out by node at once: counting, rating and choosing then happen where the rows are.
    heard = links.join(there, "b").select(F.col("a").alias("node"), "community", "total", "weight").repartition("node")
    options = heard.groupBy("node", "community", "total").agg(F.sum("weight").alias("inside"))
    own = F.col("community") == F.col("present")
    others = F.col("total") - F.when(own, F.col("degree")).otherwise(0)
    gain = F.round(F.col("inside") / m - F.col("degree") * (others / (2.0 * m * m)), 15)
    rated = options.join(nodes.withColumnRenamed("community", "present"), "node").withColumn("gain", gain)
    if first:
        rated = rated.filter(own | (F.col("total") > F.col("degree")) | ((F.col("total") == F.col("degree")) & (F.col("community") < F.col("present"))))
    best = rated.groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("degree", "within", "draw")), F.first("present").alias("community"),
        F.max_by("community", F.struct("gain", own, -F.col("community"))).alias("best"), F.max(F.when(own, F.col("inside"))).alias("inside"), F.max(F.when(own, F.col("total"))).alias("total"))
    moves = F.lit(True) if first else F.col("draw") % 2 == 0
    return best.withColumn("next", F.when(moves, F.col("best")).otherwise(F.col("community"))).drop("best")


def friend_communities(users: DataFrame, work: str, least_gain: float = 0.003) -> DataFrame:
    """``user_id, community`` for every user; ``community`` is the lowest id among its members.

    Two users are friends when either lists the other; ids not in ``users`` don't
    count, and users without friends are alone.  Users move to the community of
    friends that raises modularity most, until two rounds in a row add less than
    ``least_gain``.  Then each community becomes one node, and these move in the
    same way, until none joins another.  Rounds are written below ``work``, a
    folder on shared storage.
    """
    spark = users.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    def with_own(pairs: DataFrame) -> DataFrame:
        # A node's own community must be among its options even where it has no links to it.
        return pairs.union(pairs.select("a", F.col("a").alias("b"), F.lit(0).cast("long")).distinct())

    numbers = numbered(users.select(F.col("user_id").alias("id")).distinct(), f"{work}/numbers")
    links = written(with_own(_friendships(users, numbers).withColumn("weight", F.lit(1).cast("long"))), "links-0")
    m = (links.agg(F.sum("weight")).first()[0] or 0) // 2
    nodes = links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree")).withColumn("within", F.lit(0).cast("long"))
    members, level, n = nodes.select(F.col("node").alias("number"), "node"), 0, 0
    while m:
        placed = _in_place(links)
        state = nodes.select("node", "degree", "within", F.col("node").alias("community"), F.xxhash64("node").alias("draw"))
        best, reached, behind = None, float("-inf"), 0
        while behind < 2:
            seen = Observation()
            share = (F.col("within") + F.col("inside") / 2) / m - F.col("degree") * (F.col("total") / (4.0 * m * m))
            moved = written(_moves(state, placed, m, n == 0).observe(seen, F.sum(share).alias("modularity")), f"round-{n}")
            now = seen.get["modularity"]
            behind = 0 if now > reached + least_gain else behind + 1
            if now > reached:
                best, reached = moved, now
            # The draw is a column, so that all rounds run the same generated code.
            state, n = moved.select("node", "degree", "within", F.col("next").alias("community"), F.xxhash64("draw").alias("draw")), n + 1
        placed.unpersist()
        if best.filter("node <> community").isEmpty():
            break
        level += 1
        place = best.select("node", "community")
        members = written(members.join(place, "node").select("number", F.col("community").alias("node")), f"members-{level}")
        ends = links.join(place.toDF("a", "to_a"), "a").join(place.toDF("b", "to_b"), "b")
        merged = ends.groupBy(F.col("to_a").alias("a"), F.col("to_b").alias("b")).agg(F.sum("weight").alias("weight"))
        links = written(merged.withColumn("weight", F.when(F.col("a") == F.col("b"), 0).otherwise(F.col("weight"))), f"links-{level}")
        sums = best.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree"), (F.sum("within") + F.sum("inside") / 2).cast("long").alias("within"))
        nodes = written(sums, f"nodes-{level}")
    named = members.join(numbers.toDF("user_id", "number"), "number")
    lowest = named.groupBy("node").agg(F.min("user_id").alias("community"))
    return users.select("user_id").join(named.join(lowest, "node").select("user_id", "community"), "user_id", "left").select("user_id", F.coalesce("community", "user_id").alias("community"))
