"""Review and tip statistics: per-year, per-rating and per-weekday counts, votes, leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import parse_time
from storelens.operators.sqlparts import ts

WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def reviews_per_year(review: DataFrame) -> DataFrame:
    """Review rows per calendar year of a parsed date; unparsable dates are dropped."""
    year = F.year(parse_time("date"))
    return (
        review.select(year.alias("year"))
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy("year")
    )


def rating_distribution(review: DataFrame) -> DataFrame:
    """Review rows per star rating truncated toward zero."""
    return (
        review.select(F.col("stars").try_cast("int").alias("rating"))
        .filter(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy("rating")
    )


def reviews_per_weekday(review: DataFrame) -> DataFrame:
    """Reviews per full English weekday name, Monday first."""
    t = parse_time("date")
    return (
        review.select(
            F.date_format(t, "EEEE").alias("weekday_name"), F.weekday(t).alias("_day")
        )
        .filter(F.col("_day").isNotNull())
        .groupBy("_day", "weekday_name")
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy("_day")
        .select("weekday_name", "review_count")
    )


def review_vote_counts(review: DataFrame) -> DataFrame:
    """Numbers of reviews with at least one useful, funny and cool vote (one row)."""
    return review.agg(
        F.count_if(F.col("useful") > 0).alias("useful_reviews"),
        F.count_if(F.col("funny") > 0).alias("funny_reviews"),
        F.count_if(F.col("cool") > 0).alias("cool_reviews"),
    )


def reviewer_leaderboard(review: DataFrame, users: DataFrame, n: int | None = None) -> DataFrame:
    """Review rows per known user over all time, most first; counted before the join."""
    counts = (
        review.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("review_counts"))
    )
    out = (
        counts.join(users.select("user_id", "name"), "user_id")
        .select("user_id", "name", "review_counts")
        .orderBy(F.desc("review_counts"), F.asc("user_id"))
    )
    return out.limit(n) if n is not None else out


def tips_per_year(tip: DataFrame) -> DataFrame:
    """Tip rows per calendar year of a parsed date; unparsable and NULL dates are dropped."""
    year = F.year(parse_time("date"))
    return (
        tip.select(year.alias("year"))
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("tip_count"))
        .orderBy("year")
    )


def approx_distinct_reviewers_per_year(review: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per year.

    Sketches merge map-side, so each year costs a few kilobytes of shuffle
    however many reviews it has; 2**14 buckets
    give a relative standard error below 1%.
    """
    return (
        review.select(F.year(parse_time("date")).alias("year"), "user_id")
        .filter(F.col("year").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("year")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).alias("approx_reviewers"))
        .orderBy("year")
    )


# DuckDB reference SQL over views named like the raw tables, used by the tests.
REVIEWS_PER_YEAR_SQL = f"""
SELECT CAST(year({ts('date')}) AS INTEGER) AS year, count(*) AS review_count FROM review
WHERE {ts('date')} IS NOT NULL GROUP BY 1 ORDER BY 1
"""
RATING_DISTRIBUTION_SQL = """
SELECT CAST(trunc(stars) AS INTEGER) AS rating, count(*) AS review_count FROM review
WHERE stars IS NOT NULL GROUP BY 1 ORDER BY 1
"""
REVIEWS_PER_WEEKDAY_SQL = f"""
SELECT dayname({ts('date')}) AS weekday_name, count(*) AS review_count FROM review
WHERE {ts('date')} IS NOT NULL GROUP BY 1
"""
REVIEW_VOTE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE useful > 0) AS useful_reviews,
       count(*) FILTER (WHERE funny > 0) AS funny_reviews,
       count(*) FILTER (WHERE cool > 0) AS cool_reviews FROM review
"""
REVIEWER_LEADERBOARD_SQL = """
SELECT c.user_id, u.name, c.review_counts FROM (
  SELECT user_id, count(*) AS review_counts FROM review WHERE user_id IS NOT NULL GROUP BY user_id) c
JOIN users u ON u.user_id = c.user_id
"""
TIPS_PER_YEAR_SQL = f"""
SELECT CAST(year({ts('date')}) AS INTEGER) AS year, count(*) AS tip_count FROM tip
WHERE {ts('date')} IS NOT NULL GROUP BY 1 ORDER BY 1
"""
