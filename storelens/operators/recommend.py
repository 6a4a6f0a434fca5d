"""Recommenders for people: reviews worth reading and friends to add.

Both are per-user top-n selections.  Top-n uses ``row_number`` filtered to
``<= n``, which Spark plans as a window group limit that already trims each
group map-side before the shuffle, so no group is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import split_items
from storelens.sources.tables import spread


def _top_n(df: DataFrame, part: str, order, n: int) -> DataFrame:
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def recommend_reviews(review: DataFrame, n: int = 5, user_ids: Iterable[str] | None = None) -> DataFrame:
    """For every reviewer, or those in ``user_ids``, the ``n`` most useful reviews by others of businesses they reviewed.

    Joining every reader of a business with every review of it would be
    quadratic in a popular business.  Instead each business keeps a short
    candidate list D(b) that provably contains every reader's answer:

    * L: its ``n`` best reviews;
    * A: the sole authors appearing in L (at most ``n`` people);
    * for each a in A, the ``n`` best reviews written only by a;
    * the ``n`` best reviews not written only by someone in A.

    A reader u of b then takes D(b) minus the reviews written only by u: if u
    is not in A that still holds L, and if u is in A it holds the ``n`` best
    reviews not by u.  So each reader meets at most ``n * (n + 2)`` rows.
    """
    order = [F.desc_nulls_last("useful"), F.asc("review_id"), F.asc("business_id")]
    # A candidate is a distinct (review_id, business_id, useful); its sole author is set when
    # exactly one non-NULL user wrote it, and it is dropped when no non-NULL user did.
    cands = (
        review.filter(F.col("review_id").isNotNull() & F.col("business_id").isNotNull()
                      & F.col("user_id").isNotNull())
        .groupBy("review_id", "business_id", "useful")
        .agg(F.min("user_id").alias("_lo"), F.max("user_id").alias("_hi"))
        .select(
            "review_id", "business_id", "useful",
            F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("sole_author"),
        )
    )
    best = _top_n(cands, "business_id", order, n)
    authors = best.filter(F.col("sole_author").isNotNull()).select(
        "business_id", F.col("sole_author").alias("excluded")
    ).distinct()
    per_author = _top_n(
        cands.filter(F.col("sole_author").isNotNull()).join(
            authors,
            (cands["business_id"] == authors["business_id"]) & (cands["sole_author"] == authors["excluded"]),
            "left_semi",
        ).withColumn("_part", F.concat_ws("\u0000", "business_id", "sole_author")),
        "_part", order, n,
    ).drop("_part")
    others = _top_n(
        cands.join(
            authors,
            (cands["business_id"] == authors["business_id"]) & (cands["sole_author"] == authors["excluded"]),
            "left_anti",
        ),
        "business_id", order, n,
    )
    pool = best.unionByName(per_author).unionByName(others).distinct()
    readers = (
        review.filter(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .select(F.col("user_id").alias("reader"), "business_id")
        .distinct()
    )
    if user_ids is not None:
        readers = readers.filter(F.col("reader").isin(list(user_ids)))
    offered = readers.join(pool, "business_id").filter(
        F.col("sole_author").isNull() | (F.col("sole_author") != F.col("reader"))
    )
    return _top_n(offered, "reader", order, n).select(
        F.col("reader").alias("user_id"), "review_id", "business_id", "useful"
    )


def friend_edges(users: DataFrame) -> DataFrame:
    """``user_id, friend_id``: each user's distinct listed friends, as written (not symmetric)."""
    friends = F.array_distinct(F.filter(split_items("friends"), lambda x: x != "None"))
    lists = spread(users.select("user_id", "friends"))
    return lists.select("user_id", F.explode_outer(friends).alias("friend_id")).filter(
        F.col("friend_id").isNotNull()
    )


def _sharing_wide_ids(wide: DataFrame, edges: DataFrame, n: int) -> DataFrame:
    """``u, v, mutual_friends``: per user at least the ``n`` best non-friends by the widely listed ids they share.

    ``wide`` has ``user_id`` and the widely listed ids in ``ids``.  Users with the same ``ids`` form a
    class and rank all others alike, but for themselves and their own friends.  So a class
    keeps one ranking, and a user reads as many rows more than ``n`` as could be left out for them.
    """
    need = edges.groupBy("user_id").agg((F.count(F.lit(1)) + n + 1).alias("need"))
    people = wide.join(need, "user_id")
    depth = people.groupBy("ids").agg(F.max("need").alias("depth"))
    listed = depth.select("ids", "depth", F.explode("ids").alias("f"))
    shared = listed.join(listed.select(F.col("ids").alias("other"), "f"), "f").groupBy("ids", "other").agg(
        F.count(F.lit(1)).alias("mutual_friends"), F.first("depth").alias("depth"))
    place = F.row_number().over(Window.partitionBy("ids").orderBy("user_id"))
    members = wide.select(F.col("ids").alias("other"), F.col("user_id").alias("v"), place.alias("place"))
    rank = F.row_number().over(Window.partitionBy("ids").orderBy(F.desc("mutual_friends"), "v"))
    ranking = shared.join(members, "other").filter("place <= depth").withColumn("rank", rank).filter("rank <= depth")
    reads = people.select("user_id", "ids", F.explode(F.sequence(F.lit(1), F.col("need").cast("int"))).alias("rank"))
    return reads.join(ranking.select("ids", "v", "mutual_friends", "rank"), ["ids", "rank"]).select(
        F.col("user_id").alias("u"), "v", "mutual_friends")


def recommend_friends(users: DataFrame, n: int = 10, block: int = 1000, user_ids: Iterable[str] | None = None) -> DataFrame:
    """For every user, or those in ``user_ids``, the ``n`` non-friends sharing the most friends with them.

    Mutual friends of (u, v) are the ids both list.  Pairs that share an id
    listed by at most ``block`` users are found by joining the friend lists on
    it.  Pairs that share only more widely listed ids are too many to write
    out: of them, each user meets the best ones only, from a ranking that all
    users with the same such ids have in common.
    """
    edges = friend_edges(users)
    listed = edges.groupBy("friend_id").agg((F.count(F.lit(1)) > block).alias("is_wide"))
    marked = edges.join(listed, "friend_id")
    wide = marked.filter("is_wide").groupBy("user_id").agg(F.sort_array(F.collect_list("friend_id")).alias("ids"))
    few = marked.filter(~F.col("is_wide"))
    left, right = few.select(F.col("user_id").alias("u"), F.col("friend_id").alias("f")), few.select(F.col("user_id").alias("v"), F.col("friend_id").alias("f"))
    best = _sharing_wide_ids(wide, edges, n)
    if user_ids is not None:
        left, best = (side.filter(F.col("u").isin(list(user_ids))) for side in (left, best))
    met = left.join(right, "f").filter(F.col("u") != F.col("v")).groupBy("u", "v").agg(F.count(F.lit(1)).alias("few"))
    both = F.size(F.array_intersect("u_ids", "v_ids"))
    whole = met.join(wide.toDF("u", "u_ids"), "u", "left").join(wide.toDF("v", "v_ids"), "v", "left").select(
        "u", "v", (F.col("few") + F.when(F.col("u_ids").isNotNull() & F.col("v_ids").isNotNull(), both).otherwise(0)).alias("mutual_friends"))
    # A pair in both has its whole count in the first, which is the larger one.
    mutual = whole.union(best.filter(F.col("u") != F.col("v"))).groupBy("u", "v").agg(F.max("mutual_friends").alias("mutual_friends"))
    already = edges.select(F.col("user_id").alias("u"), F.col("friend_id").alias("v"))
    known = users.select(F.col("user_id").alias("v"))
    cands = mutual.join(already, ["u", "v"], "left_anti").join(known, "v", "left_semi")
    return _top_n(cands, "u", [F.desc("mutual_friends"), F.asc("v")], n).select(
        F.col("u").alias("user_id"), F.col("v").alias("candidate_id"), "mutual_friends"
    )


# DuckDB reference SQL over views named like the raw tables, used by the tests.  These are the
# direct (quadratic) definitions, which the bounded plans above must reproduce.
RECOMMEND_REVIEWS_SQL = """
WITH readers AS (SELECT DISTINCT user_id AS u, business_id FROM review
                 WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
cand AS (SELECT DISTINCT rd.u, c.review_id, c.business_id, c.useful FROM readers rd
         JOIN review c ON c.business_id = rd.business_id
         WHERE c.review_id IS NOT NULL AND c.user_id IS NOT NULL AND c.user_id <> rd.u),
ranked AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY useful DESC NULLS LAST, review_id, business_id) AS rn
           FROM cand)
SELECT u AS user_id, review_id, business_id, useful FROM ranked WHERE rn <= 5
"""
RECOMMEND_FRIENDS_SQL = """
WITH e AS (SELECT DISTINCT user_id AS u, f FROM (
             SELECT user_id, unnest(list_filter(list_transform(string_split(friends, ','),
               lambda x: trim(x, E' \\t\\n\\r\\x0B\\f')), lambda x: x <> '' AND x <> 'None')) AS f FROM users)),
m AS (SELECT a.u, b.u AS v, count(*) AS mutual_friends FROM e a JOIN e b ON a.f = b.f AND a.u <> b.u GROUP BY ALL),
c AS (SELECT * FROM m WHERE v IN (SELECT user_id FROM users)
      AND NOT EXISTS (SELECT 1 FROM e WHERE e.u = m.u AND e.f = m.v)),
r AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY mutual_friends DESC, v) AS rn FROM c)
SELECT u AS user_id, v AS candidate_id, mutual_friends FROM r WHERE rn <= 10
"""
