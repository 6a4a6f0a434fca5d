"""Yearly numbers of distinct reviewers that new exports can be added to.

Each year's reviewers are stored as a sketch of a few kilobytes.  An export is
merged into the sketches alone, so the old reviews are not read again; adding it
twice, or in pieces, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import parse_time
from storelens.sources.ingest import parse_review_lines
from storelens.sources.sinks import publish, read_published

# A sketch of 2^14 places is wrong by 0.8% in most cases, and hardly ever by 3%.
PLACES = 14


def yearly_sketches(review: DataFrame) -> DataFrame:
    """``year, sketch``: who wrote a review dated in each year."""
    rows = review.select(F.year(parse_time("date")).alias("year"), "user_id").dropna()
    return rows.groupBy("year").agg(F.hll_sketch_agg("user_id", F.lit(PLACES)).alias("sketch"))


def store_yearly_reviewers(review: DataFrame, target: str) -> None:
    """Publish the sketches of all reviews at ``target``."""
    publish(yearly_sketches(review), target)


def add_export(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Add an export's review lines to the sketches at ``target``: ``year, stored_reviewers, updated_reviewers``.

    The new sketches become visible once they are complete; until then, and if
    the update fails, readers see the old ones.
    """
    stored = read_published(spark, target)
    both = stored.unionByName(yearly_sketches(parse_review_lines(lines)))
    updated, _ = publish(both.groupBy("year").agg(F.hll_union_agg("sketch").alias("sketch")), target)

    def counted(sketches: DataFrame, name: str) -> DataFrame:
        # A merged sketch is read by its places alone, a fresh one also by the order in which they filled, so all are merged once.
        return sketches.select("year", F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).alias(name))

    old = F.coalesce("stored_reviewers", F.lit(0).cast("long")).alias("stored_reviewers")
    return counted(updated, "updated_reviewers").join(counted(stored, "stored_reviewers"), "year", "left").select("year", old, "updated_reviewers")
