"""Periods of steady ratings: where a business turned for better or worse.

Reviews are summed up by month, so a business's history has a few hundred rows
at most, however many reviews it has.  The best of all divisions is found there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.activity import current_reviews

TIE = 1e-6


def best_starts(count: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float = 3.0) -> list[int]:
    """The months with which the periods of the cheapest division start.

    Its cost is the squared differences of stars from their period's mean, and
    for each period ``penalty`` times their variance times the log of their number.
    """
    n, s, q = (np.r_[0, np.cumsum(x)] for x in (count, total, squares))
    price = penalty * max(q[-1] / n[-1] - (s[-1] / n[-1]) ** 2, 0) * np.log(n[-1])
    months = len(count)
    cost, periods, after = np.zeros(months + 1), np.zeros(months + 1, int), np.zeros(months + 1, int)
    for i in range(months - 1, -1, -1):
        ends = np.arange(i + 1, months + 1)
        within = q[ends] - q[i] - (s[ends] - s[i]) ** 2 / (n[ends] - n[i])
        whole = within + price + cost[ends]
        equal = ends[whole <= whole.min() + TIE]
        best = equal[np.argmin(periods[equal])]  # fewest periods, then the earliest next start
        cost[i], periods[i], after[i] = whole[best - i - 1], periods[best] + 1, best
    starts, at = [], 0
    while at < months:
        starts.append(at)
        at = after[at]
    return starts


def rating_periods(review: DataFrame) -> DataFrame:
    """``business_id, start, reviews, avg_stars``: each business's periods, beginning with the first day of a month.

    A review id counts once, by its current row; rows without a business, stars or a valid date don't count.
    """
    rows = current_reviews(review).filter("business_id is not null and stars is not null and t is not null")
    months = rows.groupBy("business_id", F.trunc("t", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum("stars").alias("s"), F.sum(F.col("stars") * F.col("stars")).alias("q"))

    def divided(table: pa.Table) -> pa.Table:
        table = table.sort_by("month")
        n, s, q = (table.column(c).to_numpy() for c in ("n", "s", "q"))
        starts = best_starts(n, s, q)
        reviews = np.add.reduceat(n, starts)
        return pa.table([table.column("business_id").take(starts), table.column("month").take(starts), pa.array(reviews), pa.array(np.add.reduceat(s, starts) / reviews)],
                        ["business_id", "start", "reviews", "avg_stars"])

    return months.groupBy("business_id").applyInArrow(divided, "business_id string, start date, reviews long, avg_stars double")
