"""Business and category statistics: rankings, category counts, cuisine flags.

Rankings are ``orderBy(...).limit(n)``, which Spark runs as a per-partition
top-k followed by a merge of those small lists (``TakeOrderedAndProject``), so
no ranking sorts the whole table.  Every ranking breaks ties by its group key
in code-point order with NULL last, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import haversine_km, split_items, split_items_raw
from storelens.operators.attributes import attribute_map

# Cuisine words searched for (case-sensitive substrings of the categories text).
DEFAULT_CUISINES = ("Chinese", "American", "Mexican")

# Amenity values that mean "not offered", compared in lower case.
NEGATIVE_AMENITY_VALUES = ("false", "no", "none")


def _top_groups(business: DataFrame, key: str, n: int) -> DataFrame:
    return (
        business.groupBy(key)
        .agg(F.count(F.lit(1)).alias("shop_count"))
        .orderBy(F.desc("shop_count"), F.asc_nulls_last(key))
        .limit(n)
    )


def top_business_names(business: DataFrame, n: int = 20) -> DataFrame:
    """Most frequent exact business names: ``name, shop_count``."""
    return _top_groups(business, "name", n)


def top_cities(business: DataFrame, n: int = 10) -> DataFrame:
    """Cities with the most businesses; same-named cities in different states merge."""
    return _top_groups(business, "city", n)


def top_states(business: DataFrame, n: int = 5) -> DataFrame:
    """States with the most businesses."""
    return _top_groups(business, "state", n)


def top_name_ratings(business: DataFrame, n: int = 20) -> DataFrame:
    """Mean stored stars of the most frequent names, ranked by count (not output)."""
    return (
        business.groupBy("name")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("stars").alias("avg_stars"))
        .orderBy(F.desc("_n"), F.asc_nulls_last("name"))
        .limit(n)
        .select("name", "avg_stars")
    )


def top_rated_cities(business: DataFrame, n: int = 10) -> DataFrame:
    """Cities with the highest unweighted mean of business stars, with no minimum size."""
    return (
        business.groupBy("city")
        .agg(F.avg("stars").alias("average_stars"))
        .orderBy(F.desc_nulls_last("average_stars"), F.asc_nulls_last("city"))
        .limit(n)
    )


def five_star_leaders(business: DataFrame, review: DataFrame, n: int | None = 20) -> DataFrame:
    """Known businesses with the most reviews of exactly 5.0 stars.

    Reviews are counted per business before the join (partial aggregation
    absorbs hot businesses map-side), so the join sees one row per business.
    """
    counts = (
        review.filter(F.col("stars") == 5.0)
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("five_stars_counts"))
    )
    out = counts.join(business.select("business_id", "name"), "business_id").select(
        "business_id", "name", "five_stars_counts"
    )
    out = out.orderBy(F.desc("five_stars_counts"), F.asc("business_id"))
    return out.limit(n) if n is not None else out


def top_five_star_businesses(review: DataFrame, business: DataFrame, n: int = 5) -> DataFrame:
    """Known businesses with the most reviews whose stars truncate to 5."""
    counts = (
        review.filter(F.col("stars").try_cast("int") == 5)
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("five_star_count"))
    )
    return (
        counts.join(business.select("business_id", "name"), "business_id")
        .orderBy(F.desc("five_star_count"), F.asc("business_id"))
        .limit(n)
        .select("name", "business_id", "five_star_count")
    )


def category_occurrences(business: DataFrame) -> DataFrame:
    """One row per category item of every business: ``business_id, category``."""
    return (
        business.select("business_id", F.explode_outer(split_items_raw("categories")).alias("category"))
        .filter(F.col("category") != "")
    )


def top_categories(business: DataFrame, n: int = 10) -> DataFrame:
    """Most frequent categories by occurrence; a repeat within a row counts twice."""
    return (
        category_occurrences(business)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("category"))
        .limit(n)
    )


def category_rating_stats(business: DataFrame) -> DataFrame:
    """Per category: businesses listing it (a repeat within a row counts once) and their mean stars.

    ``category, business_count, avg_stars``; ``avg_stars`` ignores NULL stars
    and is NULL when none is known.  One partial aggregate over the exploded
    categories.
    """
    return (
        business.select(
            "business_id", "stars",
            F.explode_outer(F.array_distinct(split_items_raw("categories"))).alias("category"),
        )
        .filter(F.col("category") != "")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("business_count"), F.avg("stars").alias("avg_stars"))
    )


def business_category_counts(business: DataFrame) -> DataFrame:
    """Number of listed categories per business row; NULL or empty text gives 0."""
    return business.select(
        "business_id", F.size(split_items("categories")).cast("int").alias("category_count")
    )


def _flag(word: str):
    return F.coalesce(F.col("categories").contains(word), F.lit(False))


def cuisine_flags(business: DataFrame, cuisines: Sequence[str] = DEFAULT_CUISINES) -> DataFrame:
    """0/1 flag per cuisine word contained (case-sensitively) in the categories text."""
    return business.select(
        "business_id",
        *[F.when(_flag(w), 1).otherwise(0).cast("int").alias(f"is{w}") for w in cuisines],
    )


def _unpivot_single_row(row: DataFrame, words: Sequence[str], value: str) -> DataFrame:
    return row.unpivot([], list(words), "type", value)


def cuisine_business_counts(
    business: DataFrame, cuisines: Sequence[str] = DEFAULT_CUISINES
) -> DataFrame:
    """Businesses flagged for each cuisine: ``type, count`` (one global aggregate)."""
    row = business.agg(*[F.count_if(_flag(w)).alias(w) for w in cuisines])
    return _unpivot_single_row(row, cuisines, "count")


def cuisine_review_totals(
    business: DataFrame, cuisines: Sequence[str] = DEFAULT_CUISINES
) -> DataFrame:
    """Sum of stored review counts of each cuisine's businesses; NULL when none has one."""
    row = business.agg(
        *[F.sum(F.when(_flag(w), F.col("review_count"))).cast("bigint").alias(w) for w in cuisines]
    )
    return _unpivot_single_row(row, cuisines, "count")


def _cuisine_rows(business: DataFrame, cuisines: Sequence[str]) -> DataFrame:
    words = F.array(*[F.lit(w) for w in cuisines])
    matching = F.filter(words, lambda w: F.coalesce(F.col("categories").contains(w), F.lit(False)))
    return business.withColumn("type", F.explode(matching))


def rating_band(stars):
    """Half-open one-star bands ``0-1`` .. ``3-4``, closed ``4-5``, else ``Invalid``."""
    s = F.col(stars) if isinstance(stars, str) else stars
    expr = F.when((s >= 0) & (s < 1), "0-1")
    for lo in (1, 2, 3):
        expr = expr.when((s >= lo) & (s < lo + 1), f"{lo}-{lo + 1}")
    return expr.when((s >= 4) & (s <= 5), "4-5").otherwise("Invalid")


def cuisine_rating_bands(
    business: DataFrame, cuisines: Sequence[str] = DEFAULT_CUISINES
) -> DataFrame:
    """Businesses per cuisine and stored-star band; empty bands are omitted."""
    return (
        _cuisine_rows(business, cuisines)
        .groupBy(F.col("type").alias("restaurant_type"), rating_band("stars").alias("rating_group"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def cuisine_businesses(
    business: DataFrame, cuisines: Sequence[str] = DEFAULT_CUISINES
) -> DataFrame:
    """Every business of each cuisine: ``type, name, review_count, stars``."""
    return _cuisine_rows(business, cuisines).select("type", "name", "review_count", "stars")


def sort_businesses(business: DataFrame, sort_by: str = "stars", n: int = 20) -> DataFrame:
    """First ``n`` businesses by a stored field (``stars`` or ``review_count``), highest first."""
    if sort_by not in ("stars", "review_count"):
        raise ValueError(f"sort_by must be 'stars' or 'review_count', not {sort_by!r}")
    return (
        business.orderBy(F.desc_nulls_last(sort_by), F.asc("business_id"))
        .limit(n)
        .select("business_id", "name", "stars", "review_count")
    )


def filter_businesses(
    business: DataFrame,
    lat: float = 36.269593,
    lon: float = -87.058943,
    distance: float = 10.0,
    rating: float = 4.0,
    amenities: Sequence[str] = ("WiFi",),
) -> DataFrame:
    """Businesses within ``distance`` km of a point, rated at least ``rating``, offering every amenity.

    An amenity is offered when the attribute key is present with a value other
    than NULL or ``false``/``no``/``none`` in any case.  One scan, no shuffle.
    """
    d = haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    cond = (d <= distance) & (F.col("stars") >= rating)
    if amenities:
        attrs = attribute_map("attributes")
        for a in amenities:
            v = F.element_at(attrs, F.lit(a))
            cond = cond & F.coalesce(
                v.isNotNull() & ~F.lower(v).isin(*NEGATIVE_AMENITY_VALUES), F.lit(False)
            )
    return business.select(
        "business_id", "name", "stars", d.alias("distance"), "attributes", "latitude", "longitude"
    ).filter(F.coalesce(cond, F.lit(False))).select("business_id", "name", "stars", "distance")


# DuckDB reference SQL over views named like the raw tables, used by the tests.
TOP_BUSINESS_NAMES_SQL = """
SELECT name, count(*) AS shop_count FROM business GROUP BY name
ORDER BY shop_count DESC, name ASC NULLS LAST LIMIT 20
"""
TOP_CITIES_SQL = """
SELECT city, count(*) AS shop_count FROM business GROUP BY city
ORDER BY shop_count DESC, city ASC NULLS LAST LIMIT 10
"""
TOP_STATES_SQL = """
SELECT state, count(*) AS shop_count FROM business GROUP BY state
ORDER BY shop_count DESC, state ASC NULLS LAST LIMIT 5
"""
TOP_NAME_RATINGS_SQL = """
SELECT name, avg_stars FROM (
  SELECT name, count(*) AS n, avg(stars) AS avg_stars FROM business GROUP BY name
  ORDER BY n DESC, name ASC NULLS LAST LIMIT 20)
"""
TOP_RATED_CITIES_SQL = """
SELECT city, avg(stars) AS average_stars FROM business GROUP BY city
ORDER BY average_stars DESC NULLS LAST, city ASC NULLS LAST LIMIT 10
"""
FIVE_STAR_LEADERS_SQL = """
SELECT c.business_id, b.name, c.five_stars_counts FROM (
  SELECT business_id, count(*) AS five_stars_counts FROM review WHERE stars = 5.0 GROUP BY business_id) c
JOIN business b ON b.business_id = c.business_id
ORDER BY five_stars_counts DESC, business_id LIMIT 20
"""
TOP_FIVE_STAR_BUSINESSES_SQL = """
SELECT b.name, c.business_id, c.five_star_count FROM (
  SELECT business_id, count(*) AS five_star_count FROM review WHERE trunc(stars) = 5 GROUP BY business_id) c
JOIN business b ON b.business_id = c.business_id
ORDER BY five_star_count DESC, business_id LIMIT 5
"""
_CATEGORY_ITEMS = """
SELECT business_id, trim(item, E' \\t\\n\\r\\x0B\\f') AS category
FROM business, unnest(string_split(categories, ',')) AS t(item)
"""
TOP_CATEGORIES_SQL = f"""
SELECT category, count(*) AS count FROM ({_CATEGORY_ITEMS}) WHERE category <> ''
GROUP BY category ORDER BY count DESC, category LIMIT 10
"""
CATEGORY_RATING_STATS_SQL = """
SELECT category, count(*) AS business_count, avg(stars) AS avg_stars FROM (
  SELECT DISTINCT r, stars, trim(item, E' \t\n\r\x0B\f') AS category
  FROM (SELECT row_number() OVER () AS r, * FROM business) b, unnest(string_split(categories, ',')) AS t(item))
WHERE category <> '' GROUP BY category
"""
BUSINESS_CATEGORY_COUNTS_SQL = """
SELECT business_id, CAST(coalesce(len(list_filter(
  list_transform(string_split(categories, ','), lambda x: trim(x, E' \\t\\n\\r\\x0B\\f')), lambda x: x <> '')), 0) AS INTEGER)
  AS category_count FROM business
"""
CUISINE_FLAGS_SQL = """
SELECT business_id,
  CAST(coalesce(contains(categories, 'Chinese'), false) AS INTEGER) AS isChinese,
  CAST(coalesce(contains(categories, 'American'), false) AS INTEGER) AS isAmerican,
  CAST(coalesce(contains(categories, 'Mexican'), false) AS INTEGER) AS isMexican
FROM business
"""
_CUISINE_ROWS = """
SELECT w.type, b.* FROM business b
JOIN (VALUES ('Chinese'), ('American'), ('Mexican')) w(type) ON contains(b.categories, w.type)
"""
CUISINE_BUSINESS_COUNTS_SQL = """
SELECT w.type, CAST(count(b.business_id) AS BIGINT) AS count
FROM (VALUES ('Chinese'), ('American'), ('Mexican')) w(type)
LEFT JOIN business b ON contains(b.categories, w.type) GROUP BY w.type
"""
CUISINE_REVIEW_TOTALS_SQL = """
SELECT w.type, CAST(sum(b.review_count) AS BIGINT) AS count
FROM (VALUES ('Chinese'), ('American'), ('Mexican')) w(type)
LEFT JOIN business b ON contains(b.categories, w.type) GROUP BY w.type
"""
CUISINE_RATING_BANDS_SQL = f"""
SELECT type AS restaurant_type,
  CASE WHEN stars >= 0 AND stars < 1 THEN '0-1' WHEN stars >= 1 AND stars < 2 THEN '1-2'
       WHEN stars >= 2 AND stars < 3 THEN '2-3' WHEN stars >= 3 AND stars < 4 THEN '3-4'
       WHEN stars >= 4 AND stars <= 5 THEN '4-5' ELSE 'Invalid' END AS rating_group,
  count(*) AS count
FROM ({_CUISINE_ROWS}) GROUP BY ALL
"""
CUISINE_BUSINESSES_SQL = f"SELECT type, name, review_count, stars FROM ({_CUISINE_ROWS})"
SORT_BUSINESSES_SQL = """
SELECT business_id, name, stars, review_count FROM business
ORDER BY stars DESC NULLS LAST, business_id LIMIT 20
"""
