"""User statistics: registrations, leaders, elite shares, silent users and yearly activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import elite_years, parse_time, split_items_raw
from storelens.operators.sqlparts import ts


def _registration_year():
    return F.year(parse_time("yelping_since"))


def new_users_per_year(users: DataFrame, distinct: bool = False) -> DataFrame:
    """User rows per registration year; users without a parsed registration form the NULL year."""
    agg = F.count_distinct("user_id") if distinct else F.count(F.lit(1))
    return (
        users.groupBy(_registration_year().alias("year"))
        .agg(agg.alias("user_count"))
        .orderBy(F.asc_nulls_first("year"))
    )


def top_reviewers(users: DataFrame, n: int = 10) -> DataFrame:
    """Users with the highest stored review count (NULL last, ties by id)."""
    return (
        users.orderBy(F.desc_nulls_last("review_count"), F.asc("user_id"))
        .limit(n)
        .select("user_id", "name", "review_count")
    )


def top_users_by_fans(users: DataFrame, n: int = 10) -> DataFrame:
    """Users with the most fans (NULL last, ties by id)."""
    return (
        users.orderBy(F.desc_nulls_last("fans"), F.asc("user_id"))
        .limit(n)
        .select("user_id", "name", "fans")
    )


def user_year_status(users: DataFrame) -> DataFrame:
    """One row per user and year from registration to the last year in the data.

    The last year is one scalar subquery (the greatest registration or elite
    year), so each user row expands independently: no join and no shuffle.
    """
    u = users.select("user_id", _registration_year().alias("reg"), elite_years("elite").alias("elite"))
    last = u.select(F.greatest(F.max("reg"), F.max(F.array_max("elite")))).scalar()
    return (
        u.filter(F.col("reg").isNotNull())
        .select("user_id", "elite", F.explode(F.sequence(F.col("reg"), last)).alias("year"))
        .select("user_id", "year", F.array_contains("elite", F.col("year")).alias("is_elite"))
    )


def _elite_counts(users: DataFrame) -> DataFrame:
    return user_year_status(users).groupBy("year").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("is_elite").alias("elite")
    )


def elite_ratio_per_year(users: DataFrame) -> DataFrame:
    """Per year, elite to non-elite users, rounded to 4 places; 0.0 when everyone is elite."""
    c = _elite_counts(users)
    ratio = F.when(F.col("total") == F.col("elite"), F.lit(0.0)).otherwise(
        F.round(F.col("elite") / (F.col("total") - F.col("elite")), 4)
    )
    return c.select("year", ratio.alias("ratio")).orderBy("year")


def elite_share_per_year(users: DataFrame) -> DataFrame:
    """Per year, the share of registered users who are elite, rounded to 4 places."""
    c = _elite_counts(users)
    return c.select("year", F.round(F.col("elite") / F.col("total"), 4).alias("ratio")).orderBy("year")


def silent_users_per_year(users: DataFrame, review: DataFrame) -> DataFrame:
    """Running total of registrations per year, less that year's distinct reviewers.

    Both sides are aggregated to one row per year before they meet, so the
    running-sum window and the join handle only a few dozen rows.
    """
    new = users.groupBy(_registration_year().alias("year")).agg(
        F.count_distinct("user_id").alias("new_users")
    )
    running = Window.orderBy(F.asc_nulls_first("year")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = new.select("year", F.sum("new_users").over(running).alias("total_users"))
    reviewed = (
        review.select(F.year(parse_time("date")).alias("year"), "user_id")
        .filter(F.col("year").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("year")
        .agg(F.count_distinct("user_id").alias("reviewed_users"))
    )
    out = totals.join(reviewed, "year", "left").select(
        "year",
        "total_users",
        F.coalesce("reviewed_users", F.lit(0)).alias("reviewed_users"),
    )
    silent = F.col("total_users") - F.col("reviewed_users")
    return out.select(
        "year",
        "total_users",
        "reviewed_users",
        silent.alias("silent_users"),
        (silent / F.col("total_users")).alias("silent_ratio"),
    ).orderBy(F.asc_nulls_first("year"))


YEARLY_MEASURES = ("new_users", "review_count", "elite_users", "tip_count", "checkin_count")


def yearly_activity(
    users: DataFrame, review: DataFrame, tip: DataFrame, checkin: DataFrame
) -> DataFrame:
    """Per year: new users, reviews, elite users, tips and check-ins, 0 for gaps.

    Each source is reduced to one row per year on its own (with map-side
    partial aggregation); the five small results are stacked and summed, which
    replaces a chain of full outer joins by one aggregation.
    """
    def per_year(df: DataFrame, measure: str, agg) -> DataFrame:
        out = df.filter(F.col("year").isNotNull()).groupBy("year").agg(agg.alias(measure))
        return out.select(
            "year", *[(F.col(m) if m == measure else F.lit(0).cast("bigint")).alias(m) for m in YEARLY_MEASURES]
        )

    new = per_year(users.select(_registration_year().alias("year"), "user_id"), "new_users",
                   F.count_distinct("user_id"))
    reviews = per_year(
        review.filter(F.col("review_id").isNotNull()).select(F.year(parse_time("date")).alias("year")),
        "review_count", F.count(F.lit(1)),
    )
    elite = per_year(
        users.select("user_id", F.explode(elite_years("elite")).alias("year")),
        "elite_users", F.count_distinct("user_id"),
    )
    tips = per_year(
        tip.filter(F.col("user_id").isNotNull()).select(F.year(parse_time("date")).alias("year")),
        "tip_count", F.count(F.lit(1)),
    )
    checkins = per_year(
        checkin.select(F.explode_outer(split_items_raw("date")).alias("item"))
        .filter(F.col("item") != "")
        .select(F.year(parse_time("item")).alias("year")),
        "checkin_count", F.count(F.lit(1)),
    )
    stacked = new.unionByName(reviews).unionByName(elite).unionByName(tips).unionByName(checkins)
    return (
        stacked.groupBy("year")
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in YEARLY_MEASURES])
        .orderBy("year")
    )


# DuckDB reference SQL over views named like the raw tables, used by the tests.
NEW_USERS_PER_YEAR_SQL = f"""
SELECT CAST(year({ts('yelping_since')}) AS INTEGER) AS year, count(*) AS user_count FROM users GROUP BY 1
"""
TOP_REVIEWERS_SQL = """
SELECT user_id, name, review_count FROM users ORDER BY review_count DESC NULLS LAST, user_id LIMIT 10
"""
TOP_USERS_BY_FANS_SQL = """
SELECT user_id, name, fans FROM users ORDER BY fans DESC NULLS LAST, user_id LIMIT 10
"""
_ELITE_LIST = """
list_sort(list_distinct(list_filter(list_transform(
  list_filter(list_transform(string_split(regexp_replace(coalesce(elite, ''), '\\s+', '', 'g'), ','),
                             lambda x: CASE WHEN x = '20' THEN '2020' ELSE x END),
              lambda x: regexp_full_match(x, '[+-]?[0-9]+')),
  lambda x: try_cast(x AS INTEGER)), lambda x: x IS NOT NULL)))
"""
_USER_YEARS = f"""
WITH u AS (
  SELECT user_id, CAST(year({ts('yelping_since')}) AS INTEGER) AS reg, {_ELITE_LIST} AS elite FROM users),
last AS (SELECT greatest(max(reg), max(list_max(elite))) AS l FROM u),
s AS (SELECT user_id, CAST(unnest(range(reg, (SELECT l FROM last) + 1)) AS INTEGER) AS year, elite
      FROM u WHERE reg IS NOT NULL)
"""
USER_YEAR_STATUS_SQL = _USER_YEARS + """
SELECT user_id, year, list_contains(elite, year) AS is_elite FROM s
"""
ELITE_RATIO_PER_YEAR_SQL = _USER_YEARS + """
, c AS (SELECT year, count(*) AS total, count(*) FILTER (WHERE list_contains(elite, year)) AS el
        FROM s GROUP BY year)
SELECT year, CASE WHEN total = el THEN 0.0 ELSE round(el / (total - el), 4) END AS ratio FROM c
"""
ELITE_SHARE_PER_YEAR_SQL = _USER_YEARS + """
, c AS (SELECT year, count(*) AS total, count(*) FILTER (WHERE list_contains(elite, year)) AS el
        FROM s GROUP BY year)
SELECT year, round(el / total, 4) AS ratio FROM c
"""
SILENT_USERS_PER_YEAR_SQL = f"""
WITH n AS (SELECT CAST(year({ts('yelping_since')}) AS INTEGER) AS year, count(DISTINCT user_id) AS c
           FROM users GROUP BY 1),
t AS (SELECT year, CAST(sum(c) OVER (ORDER BY year ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING
                                     AND CURRENT ROW) AS BIGINT) AS total_users FROM n),
r AS (SELECT CAST(year({ts('date')}) AS INTEGER) AS year, count(DISTINCT user_id) AS reviewed_users
      FROM review WHERE user_id IS NOT NULL AND {ts('date')} IS NOT NULL GROUP BY 1)
SELECT t.year, t.total_users, coalesce(r.reviewed_users, 0) AS reviewed_users,
       t.total_users - coalesce(r.reviewed_users, 0) AS silent_users,
       (t.total_users - coalesce(r.reviewed_users, 0)) / t.total_users AS silent_ratio
FROM t LEFT JOIN r ON t.year = r.year
"""
YEARLY_ACTIVITY_SQL = f"""
WITH m AS (
  SELECT year({ts('yelping_since')}) AS year, 'n' AS k, count(DISTINCT user_id) AS v FROM users GROUP BY 1
  UNION ALL
  SELECT year({ts('date')}), 'r', count(*) FROM review WHERE review_id IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT y, 'e', count(DISTINCT user_id) FROM (SELECT user_id, unnest({_ELITE_LIST}) AS y FROM users) GROUP BY 1
  UNION ALL
  SELECT year({ts('date')}), 't', count(*) FROM tip WHERE user_id IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT year({ts('i')}), 'c', count(*) FROM (
    SELECT trim(i0, E' \\t\\n\\r\\x0B\\f') AS i FROM checkin, unnest(string_split(date, ',')) AS t(i0))
  WHERE i <> '' GROUP BY 1)
SELECT CAST(year AS INTEGER) AS year,
  CAST(coalesce(sum(v) FILTER (WHERE k = 'n'), 0) AS BIGINT) AS new_users,
  CAST(coalesce(sum(v) FILTER (WHERE k = 'r'), 0) AS BIGINT) AS review_count,
  CAST(coalesce(sum(v) FILTER (WHERE k = 'e'), 0) AS BIGINT) AS elite_users,
  CAST(coalesce(sum(v) FILTER (WHERE k = 't'), 0) AS BIGINT) AS tip_count,
  CAST(coalesce(sum(v) FILTER (WHERE k = 'c'), 0) AS BIGINT) AS checkin_count
FROM m WHERE year IS NOT NULL GROUP BY year
"""
