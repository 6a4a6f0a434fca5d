"""Merging the raw exports into the stored review and user tables by key.

A feed may repeat a key.  The winning feed row per key is chosen with one
``max`` over a struct whose leading fields are the ranking rule, which Spark
aggregates partially map-side, so a key repeated millions of times costs one
row per task before the shuffle.  The merge itself is an anti-join of the
stored table against the feed's keys plus the feed rows, so it is idempotent:
merging the same feed twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import parse_time
from storelens.sources.ingest import (
    LINE_COLUMN,
    REVIEW_COLUMNS,
    parse_review_lines,
    parse_user_lines,
)
from storelens.sources.sinks import publish

USER_TABLE_COLUMNS = ("user_id", "name", "review_count", "yelping_since", "friends", "fans", "elite")
FEED_REVIEW_COLUMNS = REVIEW_COLUMNS + ("review_date",)


def latest_feed_reviews(feed: DataFrame, line_col: str = LINE_COLUMN) -> DataFrame:
    """One parsed row per review id: the latest parseable date wins, then the greatest raw line."""
    parsed = parse_review_lines(feed, line_col, keep_line=True).filter(F.col("review_id").isNotNull())
    return pick_latest_reviews(parsed)


def pick_latest_reviews(parsed: DataFrame, keep_line: bool = False) -> DataFrame:
    """Reduce parsed review rows (with ``_line``) to the winning row per ``review_id``.

    The struct's leading fields are the rule: a parseable date beats none, a
    later date beats an earlier one, then the greater raw line wins; exact
    repeated lines therefore count once.
    """
    t = parse_time("date")
    best = F.max(
        F.struct(
            t.isNotNull().alias("_ok"), t.alias("_t"), F.col("_line").alias("_line"),
            *[F.col(c) for c in FEED_REVIEW_COLUMNS if c != "review_id"],
        )
    )
    out = [c for c in FEED_REVIEW_COLUMNS if c != "review_id"] + (["_line"] if keep_line else [])
    return parsed.groupBy("review_id").agg(best.alias("_b")).select(
        "review_id", *[F.col(f"_b.{c}").alias(c) for c in out]
    )


def upsert_reviews(review: DataFrame, feed: DataFrame, line_col: str = LINE_COLUMN) -> DataFrame:
    """Stored reviews whose id is not in the feed, unchanged, plus one feed row per feed id."""
    return upsert_parsed_reviews(review, parse_review_lines(feed, line_col, keep_line=True))


def upsert_parsed_reviews(review: DataFrame, parsed: DataFrame) -> DataFrame:
    """:func:`upsert_reviews` with a feed that is parsed already (with ``_line``)."""
    incoming = pick_latest_reviews(parsed.filter(F.col("review_id").isNotNull())).select(*REVIEW_COLUMNS)
    kept = review.join(incoming.select("review_id"), "review_id", "left_anti").select(*REVIEW_COLUMNS)
    return kept.unionByName(incoming)


def latest_feed_users(feed: DataFrame, line_col: str = LINE_COLUMN) -> DataFrame:
    """One parsed row per user id with the seven stored columns: the greatest raw line wins."""
    return pick_latest_users(parse_user_lines(feed, line_col, keep_line=True))


def pick_latest_users(parsed: DataFrame) -> DataFrame:
    """Reduce parsed user rows (with ``_line``) to the winning row per ``user_id``."""
    best = F.max(F.struct(F.col("_line"), *[F.col(c) for c in USER_TABLE_COLUMNS if c != "user_id"]))
    return parsed.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(best.alias("_b")).select(
        "user_id", *[F.col(f"_b.{c}").alias(c) for c in USER_TABLE_COLUMNS if c != "user_id"]
    )


def upsert_users(users: DataFrame, feed: DataFrame, line_col: str = LINE_COLUMN) -> DataFrame:
    """One row per user id in ``users`` or the feed; feed values replace all seven columns."""
    return upsert_parsed_users(users, parse_user_lines(feed, line_col, keep_line=True))


def upsert_parsed_users(users: DataFrame, parsed: DataFrame) -> DataFrame:
    """:func:`upsert_users` with a feed that is parsed already (with ``_line``)."""
    incoming = pick_latest_users(parsed)
    kept = users.join(incoming.select("user_id"), "user_id", "left_anti").select(*USER_TABLE_COLUMNS)
    return kept.unionByName(incoming.select(*USER_TABLE_COLUMNS))


def merge_reviews_into(review: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Merge the feed into ``review`` and publish the result as the new version of ``target``.

    The old version stays readable until the new one is fully written.
    """
    return publish(upsert_reviews(review, feed), target)[0]


def merge_users_into(users: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Merge the feed into ``users`` and publish the result as the new version of ``target``."""
    return publish(upsert_users(users, feed), target)[0]
