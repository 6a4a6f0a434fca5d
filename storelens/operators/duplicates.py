"""Businesses listed twice, by record linkage.

Listings are compared where they stand close together or share a name or an
address in part.  How well name, address and position agree is weighed by how
often they do so by chance, which is counted, and among true pairs, which is
learned by expectation maximisation, without any labelled pair.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import haversine_km, trim_ws

# Cells in which near listings meet, in degrees; neighbouring cells are searched too.
CELL = 0.002
ENDS = 4
# Levels of agreement: 0 none, 1 nearly, 2 full, 3 unknown.
LEVELS = 4
FIELDS = ("name_level", "address_level", "place_level")


def _text_level(a: Column, b: Column) -> Column:
    same, near = a == b, F.levenshtein(a, b, 1) >= 0
    return F.when(a.isNull() | b.isNull(), 3).when(same, 2).when(near, 1).otherwise(0)


def _listings(business: DataFrame) -> DataFrame:
    """What is compared of each listing: texts in lower case, and places other than the origin."""
    def text(c: str) -> Column:
        t = F.lower(trim_ws(c))
        return F.when(t != "", t)

    placed = ((F.col("latitude") != 0) | (F.col("longitude") != 0)) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return business.select("business_id", text("name").alias("name"), text("address").alias("address"),
                           *(F.when(placed, F.col(c)).alias(c) for c in ("latitude", "longitude")))


def compared_pairs(business: DataFrame, max_km: float = 0.15) -> DataFrame:
    """Pairs of listings that may be one place, ``business_id, duplicate_id`` and their levels of agreement.

    Listings further apart than ``max_km`` are different places, whatever their
    names, and so are those whose names differ in more than a letter, since
    neighbours share position and address.
    """
    b = _listings(business)

    def ends(c: str) -> list[Column]:
        # One wrong letter leaves the start or the end as it was.
        return [F.concat(F.lit("<"), F.substring(c, 1, ENDS)), F.concat(F.lit(">"), F.substring(c, -ENDS, ENDS))]

    around = round(360 / CELL)

    def cell(north: int, east: int) -> Column:
        return F.concat_ws(" ", F.floor(F.col("latitude") / CELL) + north, F.pmod(F.floor(F.col("longitude") / CELL) + east, F.lit(around)))

    def keys(steps: tuple[int, ...]) -> Column:
        near = [F.when(F.col("latitude").isNotNull(), F.concat(cell(i, j), e)) for i in steps for j in steps for e in ends("name")]
        other = [F.concat("name", F.lit("\n"), e) for e in ends("address")] + [F.concat("address", F.lit("\n"), e) for e in ends("name")]
        return F.explode(F.array_distinct(F.array_compact(F.array(*near, *other))))

    left = b.select(F.struct("*").alias("a"), keys((-1, 0, 1)).alias("key"))
    right = b.select(F.struct("*").alias("b"), keys((0,)).alias("key"))
    km = haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    pairs = left.join(right, (left["key"] == right["key"]) & (F.col("a.business_id") < F.col("b.business_id")) & (F.coalesce(km, F.lit(0.0)) <= max_km))
    return pairs.select(
        F.col("a.business_id").alias("business_id"), F.col("b.business_id").alias("duplicate_id"), _text_level(F.col("a.name"), F.col("b.name")).alias("name_level"),
        _text_level(F.col("a.address"), F.col("b.address")).alias("address_level"), F.when(km.isNull(), 3).when(km < 0.001, 2).otherwise(1).alias("place_level")).filter("name_level > 0").distinct()


def chance_agreement(business: DataFrame) -> tuple[int, np.ndarray]:
    """The number of all pairs of listings, and the share of them that agree in each field by chance, nearly or in full."""
    b = _listings(business)
    place = F.concat_ws(" ", "latitude", "longitude")
    area = F.concat_ws(" ", F.floor(F.col("latitude") / CELL), F.floor(F.col("longitude") / CELL))
    values = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), v.alias("v")) for i, v in enumerate([F.col("name"), F.col("address"), F.when(F.col("latitude").isNotNull(), place), F.when(F.col("latitude").isNotNull(), area)]))))
    groups = b.select(values.alias("e")).filter("e.v is not null").groupBy("e").agg(F.count("*").alias("n"))
    pairs = {i: float(x) for i, x in groups.groupBy("e.i").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).collect()}
    n = b.count()
    total = max(n * (n - 1) // 2, 1)
    name, address, same, near = (max(pairs.get(i, 0.0), 1.0) / total for i in range(4))
    return total, np.array([[1, p, q, 1] for p, q in ((name, name), (address, address), (near, same))])


def match_probabilities(patterns: np.ndarray, counts: np.ndarray, total: int, chance: np.ndarray, rounds: int = 50) -> np.ndarray:
    """For each pattern of levels, the probability that its pairs are matches.

    Levels are taken as independent of each other among matches and among others.
    ``chance`` has how often others reach each level.  The start expects matches
    to agree; unknown levels say nothing.
    """
    start = np.tile([0.02, 0.08, 0.9, 1.0], (len(FIELDS), 1))
    among, share, match = start.copy(), counts.sum() / total / 2, np.zeros(len(counts))
    for _ in range(rounds):
        true, other = (np.prod([table[f, patterns[:, f]] for f in range(len(FIELDS))], axis=0) for table in (among, chance))
        match = share * true / (share * true + (1 - share) * other)
        share = float(np.clip((match * counts).sum() / total, 1e-15, 0.5))
        for f in range(len(FIELDS)):
            n = np.bincount(patterns[:, f], match * counts, LEVELS)[:3] + 10 * start[f, :3]  # with ten pairs' worth of the start
            among[f, :3] = n / n.sum()
    return match


def duplicate_businesses(business: DataFrame, least: float = 0.5) -> DataFrame:
    """``business_id, duplicate_id``: pairs of listings that are one place with a probability of ``least`` or more, the lower id first."""
    pairs = compared_pairs(business)
    found = pairs.groupBy(*FIELDS).agg(F.count("*").alias("n")).collect()  # at most one row for each pattern of levels
    if not found:
        return pairs.select("business_id", "duplicate_id")
    patterns, counts = np.array([r[:3] for r in found]), np.array([r[3] for r in found], float)
    good = [p for p, m in zip(patterns.tolist(), match_probabilities(patterns, counts, *chance_agreement(business)), strict=True) if m >= least]
    matches = [reduce(and_, [F.col(f) == v for f, v in zip(FIELDS, p, strict=True)]) for p in good]
    return pairs.filter(reduce(lambda a, b: a | b, matches, F.lit(False))).select("business_id", "duplicate_id")
