"""What people did over time, and ratings recomputed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import parse_time, split_items


def tip_leaderboard(tip: DataFrame, users: DataFrame, business: DataFrame) -> DataFrame:
    """``kind, id, name, tip_counts``: tips written by each known user and received by each known business."""
    def counted(known: DataFrame, key: str, kind: str) -> DataFrame:
        n = tip.groupBy(key).agg(F.count("*").alias("tip_counts"))
        return known.select(key, "name").join(n, key).select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "name", "tip_counts")

    return counted(users, "user_id", "user").unionByName(counted(business, "business_id", "business"))


def reviewer_retention(review: DataFrame) -> DataFrame:
    """``cohort, year, cohort_size, active_reviewers, retention``: who still reviews, by year of the first review.

    Every cohort has a row for each year up to the last one with a review.
    """
    active = review.select("user_id", F.year(parse_time("date")).alias("year")).dropna().distinct()
    began = active.groupBy("user_id").agg(F.min("year").alias("cohort"))
    counts = active.join(began, "user_id").groupBy("cohort", "year").agg(F.count("*").alias("active_reviewers"))
    last = active.agg(F.max("year").alias("last"))
    sizes = counts.filter("cohort = year").select("cohort", F.col("active_reviewers").alias("cohort_size"))
    grid = sizes.join(F.broadcast(last)).select("cohort", "cohort_size", F.explode(F.sequence("cohort", "last")).alias("year"))
    n = F.coalesce("active_reviewers", F.lit(0).cast("long"))
    return grid.join(counts, ["cohort", "year"], "left").select("cohort", "year", "cohort_size", n.alias("active_reviewers"), (n / F.col("cohort_size")).alias("retention"))


def current_reviews(review: DataFrame) -> DataFrame:
    """``t, stars, business_id`` of each review id's current row: that with the latest valid date, then the most stars, then the greatest business id."""
    rank = F.struct(parse_time("date").alias("t"), "stars", "business_id")
    return review.groupBy("review_id").agg(F.max(rank).alias("r")).select("r.*")


def recompute_business_ratings(business: DataFrame, review: DataFrame) -> DataFrame:
    """Each business's stored rating and number of reviews beside those of its current reviews."""
    actual = current_reviews(review).groupBy("business_id").agg(F.avg("stars").alias("actual_stars"), F.count("*").alias("n"))
    return business.join(actual, "business_id", "left").select(
        "business_id", F.col("stars").alias("stored_stars"), "actual_stars", F.col("review_count").alias("stored_reviews"),
        F.coalesce("n", F.lit(0).cast("long")).alias("actual_reviews"))


def user_profile(users: DataFrame, review: DataFrame, tip: DataFrame, business: DataFrame) -> DataFrame:
    """One row per user: what they wrote, how they rate, when they were last active, favourite city and category."""
    wrote = review.groupBy("user_id").agg(F.count("*").alias("reviews"), F.avg("stars").alias("avg_stars"), F.max(parse_time("date")).alias("t1"))
    tipped = tip.groupBy("user_id").agg(F.count("*").alias("tips"), F.max(parse_time("date")).alias("t2"))
    # Visits are counted per user and business before the business's details join them.
    visits = review.groupBy("user_id", "business_id").agg(F.count("*").alias("n")).join(business.select("business_id", "city", "categories"), "business_id")
    visits = visits.filter(F.col("user_id").isNotNull())

    def favourite(items: DataFrame, name: str) -> DataFrame:
        n = items.filter(F.col("item").isNotNull()).groupBy("user_id", "item").agg(F.sum("n").alias("n"))
        return n.groupBy("user_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "item"))["item"].alias(name))

    city = favourite(visits.select("user_id", F.col("city").alias("item"), "n"), "favourite_city")
    category = favourite(visits.select("user_id", F.explode(F.array_distinct(split_items("categories"))).alias("item"), "n"), "favourite_category")
    joined = users.select("user_id", "name")
    for part in (wrote, tipped, city, category):
        joined = joined.join(part, "user_id", "left")
    none = F.lit(0).cast("long")
    return joined.select("user_id", "name", F.coalesce("reviews", none).alias("reviews"), "avg_stars", F.coalesce("tips", none).alias("tips"),
                         F.greatest("t1", "t2").alias("last_active"), "favourite_city", "favourite_category")
