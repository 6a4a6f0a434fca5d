"""Districts where businesses lie close together, by density clustering on a grid.

Places are points in space, so that neither longitude 180 nor the poles are
special, and the grid's cells are cubes in which all places are in reach of each
other.  A cell with enough businesses therefore needs no distances, and districts
are put together from whole cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import EARTH_RADIUS_KM, haversine_km
from storelens.operators.linked import lowest_linked

# A cell's number holds its steps along three axes, each in this many bits.
BITS = 21
AXES = ("x", "y", "z")


def _spots(business: DataFrame, km: float) -> DataFrame:
    """Every distinct place with its number of businesses ``n``, their lowest id and the place's cell."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    # The longest way through a cell is a hair shorter than the radius.
    side = 2 * EARTH_RADIUS_KM * math.sin(km / 2 / EARTH_RADIUS_KM) / math.sqrt(3) * (1 - 1e-9)
    steps = [F.floor(F.col(a) / side) + (1 << BITS - 1) for a in AXES]
    cell = steps[0] * (1 << 2 * BITS) + steps[1] * (1 << BITS) + steps[2]
    places = business.groupBy("latitude", "longitude").agg(F.count("*").alias("n"), F.min("business_id").alias("lowest_id"))
    return places.withColumns({a: v * EARTH_RADIUS_KM for a, v in zip(AXES, axes, strict=True)}).filter("not isnan(x + y + z)").withColumn("cell", cell)


def _within(km: float) -> Column:
    return haversine_km("latitude", "longitude", "other.latitude", "other.longitude") <= km


def _linked_cells(central: DataFrame, near: DataFrame, km: float, work: str) -> DataFrame:
    """``cell, root``: cells whose central places are linked share a root.

    First only the outermost places of each cell are compared, which links nearly
    all that belong together.  All places are compared only between neighbouring
    cells that are still apart after that.
    """
    def links(places: DataFrame, pairs: DataFrame) -> DataFrame:
        other = places.select(F.col("cell").alias("near"), F.struct("latitude", "longitude").alias("other"))
        return places.join(pairs, "cell").join(other, "near").filter(_within(km)).select(F.col("cell").alias("a"), F.col("near").alias("b")).distinct()

    place = F.struct("latitude", "longitude")
    ends = central.groupBy("cell").agg(F.array_distinct(F.array(*(f(place, F.col(a)) for a in AXES for f in (F.min_by, F.max_by)))).alias("ends"))
    cells, pairs = ends.select("cell"), near.filter("cell < near")
    first = lowest_linked(links(ends.select("cell", F.inline("ends")), pairs), f"{work}/first")
    roots = cells.join(first.withColumnRenamed("node", "cell"), "cell", "left").select("cell", F.coalesce("root", "cell").alias("root"))
    there = roots.select(F.col("cell").alias("near"), F.col("root").alias("near_root"))
    apart = pairs.join(roots, "cell").join(there, "near").filter("root <> near_root")
    more = links(central, apart.select("cell", "near")).toDF("cell", "near").join(roots, "cell").join(there, "near")
    second = lowest_linked(more.select(F.col("root").alias("a"), F.col("near_root").alias("b")), f"{work}/second")
    return roots.join(second.withColumnRenamed("root", "last").withColumnRenamed("node", "root"), "root", "left").select("cell", F.coalesce("last", "root").alias("root"))


def business_districts(business: DataFrame, work: str, km: float = 2.0, least: int = 5) -> DataFrame:
    """``business_id, district`` for every row of ``business``.

    A business is central when at least ``least``, itself included, lie within
    ``km``.  Central ones in reach of each other share a district, also by a chain
    of them; its name is the lowest id among them.  Others join the district of
    the nearest central one in reach (of equally near ones, that with the lowest
    id), or have none, as have those without a position.  ``km`` is 0.02 or more.
    Intermediate tables are written below ``work``, a folder on shared storage.
    """
    spark = business.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    spots = written(_spots(business, km), "spots")
    cells = spots.groupBy("cell").agg(F.sum("n").alias("held"))
    around = [(i << 2 * BITS) + (j << BITS) + k for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3)]
    near = cells.select("cell", F.explode(F.array(*(F.col("cell") + d for d in around))).alias("near"))
    near = written(near.join(cells.select(F.col("cell").alias("near")), "near"), "near")

    full, thin = (spots.join(cells.filter(c), "cell").drop("held") for c in (F.col("held") >= least, F.col("held") < least))
    other = spots.select(F.col("cell").alias("near"), F.struct("latitude", "longitude", "n").alias("other"))
    reach = thin.join(near, "cell").join(other, "near").filter(_within(km)).groupBy("latitude", "longitude").agg(F.sum("other.n").alias("reach"))
    thin = written(thin.join(reach, ["latitude", "longitude"]), "thin")
    central = written(full.unionByName(thin.filter(F.col("reach") >= least).drop("reach")), "central")

    roots = _linked_cells(central, near, km, work)
    rooted = central.join(roots, "cell")
    names = written(rooted.join(rooted.groupBy("root").agg(F.min("lowest_id").alias("district")), "root").select("latitude", "longitude", "lowest_id", "cell", "district"), "names")
    other = names.select(F.col("cell").alias("near"), F.struct("latitude", "longitude", "lowest_id", "district").alias("other"))
    distance = haversine_km("latitude", "longitude", "other.latitude", "other.longitude")
    joined = thin.filter(F.col("reach") < least).join(near, "cell").join(other, "near").filter(_within(km))
    edge = joined.groupBy("latitude", "longitude").agg(F.min_by("other.district", F.struct(distance, "other.lowest_id")).alias("district"))
    found = names.select("latitude", "longitude", "district").unionByName(edge)
    return business.select("business_id", "latitude", "longitude").join(found, ["latitude", "longitude"], "left").select("business_id", "district")
