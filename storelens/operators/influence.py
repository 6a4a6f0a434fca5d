"""Influence of users in the friend network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.recommend import friend_edges


def influential_users(users: DataFrame, work: str, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``user_id, name, influence``: the chance to be at a user when following friend lists at random.

    With probability ``damping`` the walk goes on to a listed friend, else, and
    from users who list nobody, to any user.  Influences sum to 1.

    Where the walk restarts, everyone gets the same share, so influence is in
    proportion to the sum over all ways that lead to a user, each weighed by its
    chance.  Every round adds the ways that are one step longer, until no score
    grows by more than ``tolerance`` of itself.  Rounds are written below
    ``work``, a folder on shared storage.
    """
    spark = users.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    ids = users.select("user_id")
    edges = friend_edges(users).filter("user_id <> friend_id").join(ids.select(F.col("user_id").alias("friend_id")), "friend_id")
    out = edges.groupBy("user_id").agg(F.count("*").alias("k"))
    edges = written(edges.join(out, "user_id").select("user_id", "friend_id", (damping / F.col("k")).alias("share")), "edges")
    scores, n = ids.select("user_id", F.lit(1.0).alias("score"), F.lit(1.0).alias("added")), 0
    while True:
        passed = edges.join(scores.filter("added > 0").select("user_id", "added"), "user_id")
        more = passed.groupBy(F.col("friend_id").alias("user_id")).agg(F.sum(F.col("added") * F.col("share")).alias("more"))
        grown = scores.join(more, "user_id", "left").select("user_id", (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"), F.coalesce("more", F.lit(0.0)).alias("added"))
        scores, n = written(grown, f"round-{n}"), n + 1
        total, growth = scores.agg(F.sum("score"), F.max(F.col("added") / F.col("score"))).first()
        if not growth or growth < tolerance:
            break
    return users.select("user_id", "name").join(scores, "user_id").select("user_id", "name", (F.col("score") / F.lit(total)).alias("influence"))
