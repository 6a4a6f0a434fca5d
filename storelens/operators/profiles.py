"""Business profiles: each business with its details and all of its reviews, nested."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import parse_time, split_items
from storelens.functions.parsing import opening_hours
from storelens.sources.tables import spread

REVIEW_FIELDS = ("stars", "useful", "funny", "cool", "text", "date")


def business_profile(business: DataFrame, review: DataFrame, ids: Iterable[str] | None = None) -> DataFrame:
    """``business_id, business_info, reviews`` for every business row, or for those named in ``ids``.

    Reviews are semi-joined to known businesses, then gathered per business
    with a partial ``collect_list`` (lists are merged map-side before the
    shuffle) and sorted by date (NULL last), review id, then the other fields.
    Businesses without reviews get an empty list.
    """
    if ids is not None:
        business, review = (t.filter(F.col("business_id").isin(list(ids))) for t in (business, review))
    info = F.struct(
        "name", "address", "city", "state", "postal_code", "stars",
        split_items("categories").alias("categories"),
        F.coalesce(opening_hours("hours"), F.create_map().cast("map<string,string>")).alias("hours"),
    )
    t = parse_time("date")
    sort_key = F.struct(
        t.isNull().alias("k0"), t.alias("k1"), F.col("review_id").alias("k2"),
        "stars", "useful", "funny", "cool", "text",
    )
    cols = ("business_id", "review_id", "date") + REVIEW_FIELDS[:-1]
    known = spread(review.select(*cols)).join(business.select("business_id"), "business_id", "left_semi")
    lists = known.groupBy("business_id").agg(F.array_sort(F.collect_list(sort_key)).alias("_sorted"))
    reviews = F.transform(
        "_sorted",
        lambda s: F.struct(
            s["stars"].alias("stars"), s["useful"].alias("useful"), s["funny"].alias("funny"),
            s["cool"].alias("cool"), s["text"].alias("text"), s["k1"].alias("date"),
        ),
    )
    empty = F.array().cast(
        "array<struct<stars:double,useful:bigint,funny:bigint,cool:bigint,text:string,date:timestamp_ntz>>"
    )
    return business.select("business_id", info.alias("business_info")).join(
        lists, "business_id", "left"
    ).select("business_id", "business_info", F.coalesce(reviews, empty).alias("reviews"))
