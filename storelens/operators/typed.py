"""The typed layer: raw rows with their packed text fields unpacked.

Every analytic job reads its inputs through these functions, so the rules for
times, lists and elite years live in one place.  Each is a single projection
(no shuffle) over its raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import elite_years, parse_time, split_items
from storelens.functions.parsing import opening_hours
from storelens.operators.sqlparts import ts


def typed_business(business: DataFrame) -> DataFrame:
    """Categories as a list and opening hours as a day-to-text map; other columns unchanged.

    ``hours`` must be a strict JSON object of strings: single quotes are refused,
    and NULL or invalid text gives NULL, while ``{}`` gives an empty map.
    """
    return business.select(
        "business_id", "name", "address", "city", "state", "postal_code",
        "latitude", "longitude", "stars", "review_count",
        split_items("categories").alias("categories"),
        "attributes",
        opening_hours("hours").alias("hours"),
    )


def typed_reviews(review: DataFrame) -> DataFrame:
    """Reviews with ``date`` parsed to a zone-less timestamp and its ``year``."""
    ts = parse_time("date")
    return review.select(
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text",
        ts.alias("date"),
        F.year(ts).alias("year"),
    )


def typed_users(users: DataFrame) -> DataFrame:
    """Users with registration time parsed, friend ids and elite years unpacked."""
    friends = F.filter(split_items("friends"), lambda x: x != "None")
    return users.select(
        "user_id", "name", "review_count",
        parse_time("yelping_since").alias("yelping_since"),
        friends.alias("friends"),
        "fans",
        elite_years("elite").alias("elite"),
    )


def typed_tips(tip: DataFrame) -> DataFrame:
    """Tips with ``date`` parsed to a zone-less timestamp."""
    return tip.select(
        "user_id", "business_id", "text", parse_time("date").alias("date"), "compliment_count"
    )


# DuckDB reference SQL over views named like the raw tables, used by the tests.
TYPED_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, {ts('date')} AS date,
       CAST(year({ts('date')}) AS INTEGER) AS year FROM review
"""
TYPED_TIPS_SQL = f"""
SELECT user_id, business_id, text, {ts('date')} AS date, compliment_count FROM tip
"""
