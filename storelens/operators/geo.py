"""Location jobs: distance from a point, nearest businesses and the nearby recommender.

Distances are column expressions over built-ins, so the point is a literal
that Catalyst folds and the whole job stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import distance_score, haversine_km

# The point the recommender and distance jobs use unless told otherwise (latitude, longitude).
DEFAULT_POINT = (36.269593, -87.058943)

# Bands of the five-star review count: (upper bound inclusive, band); the first bound is exclusive (< 500).
FIVE_STAR_BANDS = ((1500, 2), (2500, 3), (3500, 4))
# Bands of the stored review count, same convention.
REVIEW_COUNT_BANDS = ((1500, 2), (2500, 3), (3500, 4), (4500, 5), (5500, 6))


def businesses_with_distance(
    business: DataFrame, lat: float = DEFAULT_POINT[0], lon: float = DEFAULT_POINT[1]
) -> DataFrame:
    """``business_id, distance, distance_score`` of every business from a point (km)."""
    d = haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    return business.select("business_id", d.alias("distance")).select(
        "business_id", "distance", distance_score("distance").alias("distance_score")
    )


def nearest_businesses(business: DataFrame, lat: float = 30.0, lon: float = 20.0, n: int = 9) -> DataFrame:
    """The ``n`` businesses nearest a point by plain Euclidean distance in degrees."""
    dist = F.sqrt(F.pow(F.col("latitude") - lat, 2) + F.pow(F.col("longitude") - lon, 2))
    return (
        business.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("business_id", "name", "latitude", "longitude", dist.alias("dist"))
        .orderBy(F.asc("dist"), F.asc("business_id"))
        .limit(n)
    )


def _band(c, bands, top):
    expr = F.when(c < 500, 1)
    for bound, band in bands:
        expr = expr.when(c <= bound, band)
    return expr.otherwise(top)


def recommend_nearby(
    business: DataFrame,
    review: DataFrame,
    lat: float = DEFAULT_POINT[0],
    lon: float = DEFAULT_POINT[1],
    n: int = 100,
) -> DataFrame:
    """Top ``n`` businesses by a weighted score of proximity, stars, review count and five-star reviews.

    ``total_score = 0.5 distance_score + 0.2 stars + 0.15 review_band + 0.15 five_star_band``.
    Ranking uses the score times 20, ``10 d + 4 s + 3 r + 3 f``, which is exact
    for half stars, so ties are real ties and break by ``business_id``.
    Five-star reviews are counted per business before the join.
    """
    five = (
        review.filter((F.col("stars") == 5.0) & F.col("review_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("five_star_count"))
    )
    d = haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    b = business.select("business_id", "name", "stars", "review_count", d.alias("distance")).filter(
        F.col("distance").isNotNull() & F.col("stars").isNotNull()
    )
    rc = F.col("review_count")
    review_band = F.when(rc.isNull(), 1).otherwise(_band(rc, REVIEW_COUNT_BANDS, 7))
    five_band = _band(F.col("five_star_count"), FIVE_STAR_BANDS, 5)
    scaled = (
        10 * distance_score("distance") + 4 * F.col("stars") + 3 * review_band + 3 * five_band
    )
    return (
        b.join(five, "business_id")
        .select("business_id", "name", "stars", "distance", "review_count", scaled.alias("_scaled"))
        .orderBy(F.desc("_scaled"), F.asc("business_id"))
        .limit(n)
        .select(
            "business_id", "name", "stars", "distance",
            (F.col("_scaled") / 20.0).alias("total_score"), "review_count",
        )
    )


# DuckDB reference SQL over views named like the raw tables, used by the tests.
_HAV = """
(2 * 6371.0 * atan2(sqrt(CASE WHEN {a} > 1.0 THEN 1.0 ELSE {a} END),
                    sqrt(1 - CASE WHEN {a} > 1.0 THEN 1.0 ELSE {a} END)))
"""
_A = (
    "(pow(sin(radians(latitude - {lat}) / 2), 2) + cos(radians({lat})) * cos(radians(latitude))"
    " * pow(sin(radians(longitude - ({lon})) / 2), 2))"
)
_DIST = _HAV.format(a=_A.format(lat=36.269593, lon=-87.058943)).strip()
_SCORE = (
    "CAST(CASE WHEN d IS NULL THEN NULL WHEN d <= 10 THEN 5 WHEN d <= 20 THEN 4 WHEN d <= 30 THEN 3 "
    "WHEN d <= 40 THEN 2 ELSE 1 END AS INTEGER)"
)
BUSINESSES_WITH_DISTANCE_SQL = f"""
SELECT business_id, d AS distance, {_SCORE} AS distance_score
FROM (SELECT business_id, {_DIST} AS d FROM business)
"""
NEAREST_BUSINESSES_SQL = """
SELECT business_id, name, latitude, longitude, sqrt(pow(latitude - 30, 2) + pow(longitude - 20, 2)) AS dist
FROM business WHERE latitude IS NOT NULL AND longitude IS NOT NULL ORDER BY dist, business_id LIMIT 9
"""
RECOMMEND_NEARBY_SQL = f"""
WITH f AS (SELECT business_id, count(*) AS c FROM review WHERE stars = 5.0 AND review_id IS NOT NULL
           GROUP BY business_id),
b AS (SELECT business_id, name, stars, review_count, {_DIST} AS d FROM business),
s AS (SELECT b.*, 10 * {_SCORE} + 4 * stars
        + 3 * (CASE WHEN review_count IS NULL OR review_count < 500 THEN 1 WHEN review_count <= 1500 THEN 2
                    WHEN review_count <= 2500 THEN 3 WHEN review_count <= 3500 THEN 4
                    WHEN review_count <= 4500 THEN 5 WHEN review_count <= 5500 THEN 6 ELSE 7 END)
        + 3 * (CASE WHEN c < 500 THEN 1 WHEN c <= 1500 THEN 2 WHEN c <= 2500 THEN 3 WHEN c <= 3500 THEN 4
                    ELSE 5 END) AS scaled
      FROM b JOIN f USING (business_id) WHERE d IS NOT NULL AND stars IS NOT NULL)
SELECT business_id, name, stars, d AS distance, scaled / 20.0 AS total_score, review_count
FROM s ORDER BY scaled DESC, business_id LIMIT 100
"""
