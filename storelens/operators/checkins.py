"""Check-in statistics over the packed check-in text.

Each check-in row packs many timestamps into one comma-separated string.
Rankings count items with ``size`` of the split, summed per business before
the join, so the hot business's thousands of items never become rows; the
per-hour and per-year counts explode the items and aggregate map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import parse_time, split_items_raw
from storelens.operators.sqlparts import ts


def checkin_events(checkin: DataFrame) -> DataFrame:
    """One row per packed item: ``business_id, checkin_time`` (NULL when unparsable)."""
    return (
        checkin.select("business_id", F.explode_outer(split_items_raw("date")).alias("item"))
        .filter(F.col("item") != "")
        .select("business_id", parse_time("item").alias("checkin_time"))
    )


def checkin_totals(checkin: DataFrame) -> DataFrame:
    """Items per business id over all its check-in rows: ``business_id, total_checkins``."""
    items = F.size(F.array_remove(split_items_raw("date"), ""))
    return (
        checkin.filter(F.col("date").isNotNull())
        .groupBy("business_id")
        .agg(F.sum(items).cast("bigint").alias("total_checkins"))
        .filter(F.col("total_checkins") > 0)
    )


def business_checkin_ranking(
    checkin: DataFrame, business: DataFrame, n: int | None = None
) -> DataFrame:
    """Items per known business with its name and city, most first; branches stay apart."""
    out = (
        checkin_totals(checkin)
        .join(business.select("business_id", "name", "city"), "business_id")
        .orderBy(F.desc("total_checkins"), F.asc("business_id"))
        .select("name", "city", "total_checkins")
    )
    return out.limit(n) if n is not None else out


def city_checkin_ranking(checkin: DataFrame, business: DataFrame, n: int | None = None) -> DataFrame:
    """Items per city of known businesses, most first; NULL city is one group."""
    out = (
        checkin_totals(checkin)
        .join(business.select("business_id", "city"), "business_id")
        .groupBy("city")
        .agg(F.sum("total_checkins").cast("bigint").alias("total_checkins"))
        .orderBy(F.desc("total_checkins"), F.asc_nulls_last("city"))
    )
    return out.limit(n) if n is not None else out


def checkins_per_hour(checkin: DataFrame) -> DataFrame:
    """Events per hour of day; unparsable items form the NULL hour."""
    return (
        checkin_events(checkin)
        .groupBy(F.hour("checkin_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("checkin_count"))
        .orderBy(F.asc_nulls_first("hour"))
    )


def checkins_per_year(checkin: DataFrame) -> DataFrame:
    """Events per calendar year; unparsable items form the NULL year."""
    return (
        checkin_events(checkin)
        .groupBy(F.year("checkin_time").alias("year"))
        .agg(F.count(F.lit(1)).alias("checkin_count"))
        .orderBy(F.asc_nulls_first("year"))
    )


# DuckDB reference SQL over views named like the raw tables, used by the tests.
_ITEMS = """
SELECT business_id, trim(i0, E' \\t\\n\\r\\x0B\\f') AS item
FROM checkin, unnest(string_split(date, ',')) AS t(i0)
"""
CHECKIN_EVENTS_SQL = f"""
SELECT business_id, {ts('item')} AS checkin_time FROM ({_ITEMS}) WHERE item <> ''
"""
_TOTALS = f"""
SELECT business_id, count(*) AS total_checkins FROM ({_ITEMS}) WHERE item <> '' GROUP BY business_id
"""
BUSINESS_CHECKIN_RANKING_SQL = f"""
SELECT b.name, b.city, t.total_checkins FROM ({_TOTALS}) t JOIN business b ON b.business_id = t.business_id
"""
CITY_CHECKIN_RANKING_SQL = f"""
SELECT b.city, CAST(sum(t.total_checkins) AS BIGINT) AS total_checkins
FROM ({_TOTALS}) t JOIN business b ON b.business_id = t.business_id GROUP BY b.city
"""
CHECKINS_PER_HOUR_SQL = f"""
SELECT CAST(hour(checkin_time) AS INTEGER) AS hour, count(*) AS checkin_count
FROM ({CHECKIN_EVENTS_SQL}) GROUP BY 1
"""
CHECKINS_PER_YEAR_SQL = f"""
SELECT CAST(year(checkin_time) AS INTEGER) AS year, count(*) AS checkin_count
FROM ({CHECKIN_EVENTS_SQL}) GROUP BY 1
"""
