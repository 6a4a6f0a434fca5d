"""Categories that many businesses list together, found by growing frequent patterns from prefix trees."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import split_items


def category_combinations(business: DataFrame, min_share: float = 0.01, min_businesses: int = 2) -> DataFrame:
    """``categories, businesses, lift`` of every set of two or more categories that enough businesses list together.

    Enough is ``min_share`` of the businesses with a category, and at least
    ``min_businesses``.  ``lift`` compares their number with what chance would
    give if categories were listed independently.
    """
    listed = business.select(F.array_distinct(split_items("categories")).alias("items")).filter(F.size("items") > 0)
    n = listed.count()
    least = max(min_businesses, -(-n * min_share // 1))
    # Half a business less than the least number, so that rounding can't leave out a set that just reaches it.
    sets = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(listed).freqItemsets
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.log(F.col("freq") / n).alias("share"))
    several = sets.filter(F.size("items") > 1).select(F.array_sort("items").alias("categories"), F.col("freq").alias("businesses"))
    chance = several.select("categories", "businesses", F.explode("categories").alias("item")).join(single, "item").groupBy("categories", "businesses").agg(F.sum("share").alias("chance"))
    return chance.select("categories", "businesses", F.exp(F.log(F.col("businesses") / n) - F.col("chance")).alias("lift"))
