"""Competitor analysis: nearby businesses that share a category and rate at least as high.

Finding competitors for every business is a spatial self-join.  Instead of a
cross join it is an equi-join on ``(grid cell, category)``:

* each business sits in one cell of a grid whose cells are ``box_deg`` wide
  and is listed once per distinct category;
* each target is listed once per category for every cell its search box
  touches (3 x 3 cells for a box as wide as a cell);
* the exact predicates (box, haversine radius, stars, different id) run as the
  join's residual condition.

A pair sharing several categories meets once per shared category; only the
meeting on the smallest shared category is kept, so pairs come out exactly
once without a de-duplicating shuffle.  Where many businesses of a category
share a cell, both sides are cut into blocks that meet pair by pair, so no join
key holds more than one pair of blocks.

The attribute statistics build on the same pairs and reduce them with one partial
aggregate.  What is counted of a competitor is put together once per business,
before the join, since there are far more pairs than businesses.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import EARTH_RADIUS_KM, haversine_km, split_items
from storelens.operators.attributes import normalize_value, raw_attribute_map

PRICE_KEY = "RestaurantsPriceRange2"
PRICE_LABEL = "RestaurantsPriceRange:"
# Margin, in cells, that keeps a point on a box edge inside the enumerated cells despite rounding.
_CELL_EPS = 1e-9


def _prepared(business: DataFrame) -> DataFrame:
    attrs = F.col("attrs")  # a column of its own, so that the text is parsed once
    rows = business.withColumn("attrs", raw_attribute_map("attributes")).select(
        "business_id", "name", "stars", "attributes", "latitude", "longitude",
        F.array_distinct(split_items("categories")).alias("cats"),
        F.coalesce(F.map_keys(attrs), F.array().cast("array<string>")).alias("attr_keys"),
        F.coalesce(F.array_contains(F.map_keys(attrs), PRICE_KEY), F.lit(False)).alias("has_price"),
        normalize_value(F.element_at(attrs, F.lit(PRICE_KEY))).alias("price"),
    )
    keys = F.transform(F.filter("attr_keys", lambda k: k != PRICE_KEY), lambda k: F.struct(F.lit(0).alias("kind"), k.alias("key")))
    marker = F.array(F.struct(F.lit(1).alias("kind"), F.lit(None).cast("string").alias("key")))
    price = F.when(F.col("has_price"), F.array(F.struct(F.lit(2).alias("kind"), F.col("price").alias("key")))).otherwise(
        F.array().cast("array<struct<kind:int,key:string>>"))
    return rows.withColumn("counted", F.concat(keys, marker, price))


def _per_category(side: DataFrame, cats: str, prefix: str = "") -> DataFrame:
    """A row for each category ``cat``, with the row's smaller categories in ``lower`` and a 64-bit summary of these in ``bits``."""
    def bit(c):
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(c), F.lit(64)).cast("int"))

    return side.withColumn("cat", F.explode(cats)).withColumn(f"{prefix}lower", F.filter(cats, lambda c: c < F.col("cat"))).withColumn(
        f"{prefix}bits", F.aggregate(f"{prefix}lower", F.lit(0).cast("long"), lambda bits, c: bits.bitwiseOR(bit(c))))


def _in_blocks(c: DataFrame, t: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``i, j``: rows of one cell and category are cut into blocks, and each pair of blocks is a join key.

    Spark guesses the size of exploded rows from the table they come from, far too low, and would broadcast them;
    the ``merge`` hints keep them off the driver.
    """
    key = ["clat", "clon", "cat"]

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))

    cut = blocks(c, "c_blocks").join(blocks(t, "t_blocks").hint("merge"), key)

    def dealt(side: DataFrame, row_id: str, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        return side.join(cut.hint("merge"), key).withColumn(own, F.pmod(F.xxhash64(row_id), own_blocks).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1))).drop("c_blocks", "t_blocks")

    return dealt(c, "business_id", "i", "c_blocks", "j", "t_blocks"), dealt(t, "t_id", "j", "t_blocks", "i", "c_blocks")


def competitor_pairs(
    business: DataFrame,
    targets: DataFrame | None = None,
    max_km: float = 30.0,
    box_deg: float | None = 0.3,
    block: int = 1000,
) -> DataFrame:
    """All (target, competitor) pairs with the competitor's columns and what is counted of it.

    Without ``box_deg`` only the distance counts, also across the 180th meridian.
    Columns: ``target_id, business_id, name, stars, attributes, distance_km,
    common_categories, counted``.
    """
    if box_deg is not None and box_deg <= 0:
        raise ValueError("box_deg must be a positive number of degrees")
    # Degrees of latitude that the search reaches.
    reach = math.degrees(max_km / EARTH_RADIUS_KM) if box_deg is None else float(box_deg)
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("stars").isNotNull()
    c = _per_category(_prepared(business).filter(placed).select(
        "business_id", "name", "stars", "attributes", "latitude", "longitude", "cats", "counted",
        F.floor(F.col("latitude") / reach).alias("clat"),
        F.floor(F.col("longitude") / reach).alias("clon"),
    ), "cats")

    def cells(v, width):
        return F.sequence(F.floor((v - width) / reach - _CELL_EPS), F.floor((v + width) / reach + _CELL_EPS))

    lat, lon = F.col("latitude"), F.col("longitude")
    if box_deg is None:
        # A circle spans more degrees of longitude towards the poles, and all of them once it holds a pole.
        width = F.when(F.abs(lat) + reach < 90, F.degrees(F.asin(F.least(F.lit(1.0), math.sin(math.radians(reach)) / F.cos(F.radians(lat)))))).otherwise(180.0)
        lon_cells = F.array_distinct(F.concat(*[cells(lon + turn, width) for turn in (-360, 0, 360)]))
    else:
        lon_cells = cells(lon, F.lit(reach))
    t = _per_category(
        _prepared(targets if targets is not None else business).filter(placed)
        .select(
            F.col("business_id").alias("t_id"), F.col("stars").alias("t_stars"), lat.alias("t_lat"), lon.alias("t_lon"),
            F.col("cats").alias("t_cats"), cells(lat, F.lit(reach)).alias("lat_cells"), lon_cells.alias("lon_cells"),
        ),
        "t_cats", "t_",
    ).withColumn("clat", F.explode("lat_cells")).withColumn("clon", F.explode("lon_cells")).drop("lat_cells", "lon_cells")
    c, t = _in_blocks(c, t, block)
    names = ("clat", "clon", "cat", "i", "j")
    t = t.withColumnsRenamed({n: f"t_{n}" for n in names})

    dist = haversine_km(F.col("t_lat"), F.col("t_lon"), lat, lon)
    shared = F.array_intersect(F.col("t_cats"), F.col("cats"))
    in_box = F.lit(True) if box_deg is None else (F.abs(lat - F.col("t_lat")) <= box_deg) & (F.abs(lon - F.col("t_lon")) <= box_deg)
    # One condition, cheapest tests first: Spark evaluates a conjunction left to right and a
    # filter written after the join would be merged in front of these, putting trigonometry first.
    cond = (
        reduce(and_, [F.col(f"t_{n}") == F.col(n) for n in names])
        & (F.col("stars") >= F.col("t_stars"))
        & in_box
        & (F.col("t_id") != F.col("business_id"))
        # The smallest category they share: no smaller one is in both lists, as mostly the summaries tell.
        & ((F.col("t_bits").bitwiseAND(F.col("bits")) == 0) | ~F.arrays_overlap("t_lower", "lower"))
        & (dist <= max_km)
    )
    return t.join(c.hint("merge"), cond, "inner").select(
        F.col("t_id").alias("target_id"),
        "business_id", "name", "stars", "attributes", dist.alias("distance_km"),
        F.array_sort(shared).alias("common_categories"),
        "counted",
    )


def find_competitors(
    business: DataFrame, targets: DataFrame | None = None, max_km: float = 30.0, box_deg: float | None = 0.3
) -> DataFrame:
    """Competitors of every target (all businesses by default).

    A competitor has a different id, stars at least the target's, a shared
    category, latitude and longitude each within ``box_deg`` degrees, and a
    haversine distance of at most ``max_km``.
    """
    return competitor_pairs(business, targets, max_km, box_deg).select(
        "target_id", "business_id", "name", "stars", "attributes", "distance_km", "common_categories"
    )


def _profile_counts(pairs: DataFrame) -> DataFrame:
    """Per target: competitors per attribute key (kind 0), all competitors (kind 1), per price (kind 2).

    One exploded aggregate over the pairs; the marker element of kind 1 makes
    every competitor count once towards the denominator, attributes or not.
    """
    return (
        # No competitor's array is empty.  The outer form keeps Spark from testing that on each of them before the join.
        pairs.select("target_id", F.explode_outer("counted").alias("e"))
        .groupBy("target_id", F.col("e.kind").alias("kind"), F.col("e.key").alias("key"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _summary(pairs: DataFrame) -> DataFrame:
    """:func:`_profile_counts` with, on every row of a target, its number of competitors ``n`` and their commonest price in ``mode``."""
    per_target = Window.partitionBy("target_id")
    price = F.struct((-F.col("count")).alias("less"), F.col("key").isNull().alias("none"), F.col("key").alias("price"))
    return _profile_counts(pairs).select(
        "*",
        F.max(F.when(F.col("kind") == 1, F.col("count"))).over(per_target).alias("n"),
        F.min(F.when(F.col("kind") == 2, price)).over(per_target).alias("mode"),
    )


def competitor_attribute_stats(
    business: DataFrame, targets: DataFrame | None = None, max_km: float = 30.0, box_deg: float | None = 0.3
) -> DataFrame:
    """Share of each target's competitors that have each attribute key (price key excluded)."""
    return _summary(competitor_pairs(business, targets, max_km, box_deg)).filter(F.col("kind") == 0).select(
        "target_id", F.col("key").alias("attribute_path"), "count", (F.col("count") / F.col("n")).alias("proportion"))


def competitor_price_mode(
    business: DataFrame, targets: DataFrame | None = None, max_km: float = 30.0, box_deg: float | None = 0.3
) -> DataFrame:
    """Most common price range among competitors having the key; ties to the lower text, NULL last."""
    return _summary(competitor_pairs(business, targets, max_km, box_deg)).filter(
        (F.col("kind") == 1) & F.col("mode").isNotNull()).select("target_id", F.col("mode.price").alias("price_range"))


def competitor_gap(
    business: DataFrame,
    targets: DataFrame | None = None,
    min_share: float = 0.1,
    max_km: float = 30.0,
    box_deg: float | None = 0.3,
) -> DataFrame:
    """For each target: whether it has each key held by more than ``min_share`` of its competitors.

    Plus one ``RestaurantsPriceRange:<mode>`` row per target, true when the
    target's own price equals the competitors' mode as text; with no mode the
    label ends in ``None`` and the row is false.
    """
    tgt = targets if targets is not None else business
    # The row that counts a target's competitors stands for its price; a target without any gets its row from the outer join.
    found = _summary(competitor_pairs(business, tgt, max_km, box_deg)).filter(
        (F.col("kind") == 1) | ((F.col("kind") == 0) & (F.col("count") / F.col("n") > min_share)))
    own = _prepared(tgt).select(F.col("business_id").alias("target_id"), "attr_keys", "has_price", F.col("price").alias("own_price"))
    is_key, mode = F.col("kind") == 0, F.col("mode.price")
    return own.join(found, "target_id", "left").select(
        "target_id",
        F.when(is_key, F.col("key")).otherwise(F.concat(F.lit(PRICE_LABEL), F.coalesce(mode, F.lit("None")))).alias("attribute"),
        F.coalesce(F.when(is_key, F.array_contains("attr_keys", F.col("key"))).otherwise(F.col("has_price") & (F.col("own_price") == mode)), F.lit(False)).alias("matches"),
    )


# DuckDB reference SQL over views named like the raw tables, used by the tests: the plain
# self-join with every predicate, which the grid join must reproduce exactly.
_B = """
SELECT business_id, name, stars, attributes, latitude, longitude,
  list_distinct(list_filter(list_transform(string_split(categories, ','),
    lambda x: trim(x, E' \\t\\n\\r\\x0B\\f')), lambda x: x <> '')) AS cats FROM business
"""
FIND_COMPETITORS_SQL = f"""
WITH b AS ({_B})
SELECT target_id, business_id, name, stars, attributes, distance_km, common_categories FROM (
  SELECT t.business_id AS target_id, c.business_id, c.name, c.stars, c.attributes,
    2 * 6371.0 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0))) AS distance_km,
    list_sort(list_distinct(list_intersect(t.cats, c.cats))) AS common_categories
  FROM (SELECT t.*, c.*, pow(sin(radians(c.latitude - t.latitude) / 2), 2)
          + cos(radians(t.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - t.longitude) / 2), 2) AS a
        FROM b t JOIN b c ON t.business_id <> c.business_id AND c.stars >= t.stars
          AND abs(c.latitude - t.latitude) <= 0.3 AND abs(c.longitude - t.longitude) <= 0.3
          AND len(list_intersect(t.cats, c.cats)) > 0) x
  JOIN b t ON t.business_id = x.business_id JOIN b c ON c.business_id = x.business_id_1
) WHERE distance_km <= 30
"""
