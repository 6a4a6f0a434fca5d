"""Recommendations, duplicates, rating periods, category sets, yearly reviewers and live check-ins against plain versions.

All rows are made up for the tests, but for the business table to which copies are added.
"""

import collections
import datetime as dt
import itertools
import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storelens.operators import checkins, duplicates, rating_periods, reviewer_sketches
from storelens.operators.category_sets import category_combinations
from storelens.operators.keywords import business_keywords
from storelens.sources.sinks import read_published
from storelens.streaming.business_checkins import checkins_so_far, start_checkin_stream

R = random.Random(4)
RATING = "user_id string, business_id string, stars double"


def test_planted_duplicates(spark):
    """A twentieth of the businesses is listed again, each with one change."""
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "business.parquet")).select("business_id", "name", "address", "latitude", "longitude").collect()
    whole = [r for r in rows if r["name"] and r["address"] and r["latitude"] is not None and r["longitude"] is not None]

    def shorter(text):
        i = R.randrange(len(text))
        return text[:i] + text[i + 1 :]

    pairs, copies = set(), []
    for k, r in enumerate(R.sample(whole, len(rows) // 20)):
        new = r.asDict() | {"business_id": f"{R.getrandbits(120):022x}"[:22]}
        turn = R.random() * 6.3
        new |= [{"name": r["name"].swapcase()}, {"name": shorter(r["name"])}, {"address": shorter(r["address"])}, {"address": None},
                {"latitude": r["latitude"] + 0.0008 * math.sin(turn), "longitude": r["longitude"] + 0.0008 * math.cos(turn)}][k % 5]
        copies.append(tuple(new.values()))
        pairs.add(tuple(sorted((r["business_id"], new["business_id"]))))
    both = spark.createDataFrame([*map(tuple, rows), *copies], "business_id string, name string, address string, latitude double, longitude double")
    got = {tuple(r) for r in duplicates.duplicate_businesses(both).collect()}
    ids = {c[0] for c in copies}
    named = {p for p in got if ids & set(p)}
    assert len(got & pairs) >= 0.9 * len(pairs) and len(named & pairs) >= 0.9 * len(named)
    assert len(got - pairs) <= 0.1 * len(got)
    assert duplicates.duplicate_businesses(both.limit(0)).count() == 0


def test_best_division_of_months():
    def cost(stars, cuts):
        parts = [np.concatenate(stars[a:b]) for a, b in itertools.pairwise([*cuts, len(stars)])]
        every = np.concatenate(stars)
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * every.var() * np.log(len(every)) * len(parts)

    for _ in range(60):
        level = R.choice([1, 5])
        stars = []
        for _ in range(R.randint(1, 8)):
            level = R.choice([level, level, R.randint(1, 5)])
            stars.append(np.array([min(5, max(1, level + R.choice([0, 0, 1, -1]))) for _ in range(R.randint(1, 9))], float))
        options = [(0, *c) for k in range(len(stars)) for c in itertools.combinations(range(1, len(stars)), k)]
        low = min(cost(stars, c) for c in options)
        want = min((len(c), c) for c in options if cost(stars, c) <= low + 1e-6)[1]
        assert tuple(rating_periods.best_starts(np.array([len(s) for s in stars]), np.array([s.sum() for s in stars]), np.array([(s**2).sum() for s in stars]))) == want


def test_rating_periods(spark):
    months = [dt.date(2019 + m // 12, 1 + m % 12, 9) for m in range(24)]
    rows = [(f"r{m}-{i}", "b", (4.0 if m < 13 else 2.0) + i % 2, str(d)) for m, d in enumerate(months) for i in range(4)]
    rows += [*rows[:9], ("s1", "steady", 3.0, "2020-01-05"), ("s2", "steady", 3.0, "2021-01-05"), ("x", None, 3.0, "2020-01-01"), ("y", "b", None, "2020-01-01"), ("z", "b", 1.0, "soon")]
    review = spark.createDataFrame(rows, "review_id string, business_id string, stars double, date string")
    got = sorted(map(tuple, rating_periods.rating_periods(review).collect()))
    assert got == [("b", dt.date(2019, 1, 1), 52, 4.5), ("b", dt.date(2020, 2, 1), 44, 2.5), ("steady", dt.date(2020, 1, 1), 2, 3.0)]


@pytest.mark.parametrize("share", [0.01, 0.2])
def test_category_sets(spark, share):
    names = list("abcdefg")
    listed = [R.sample(names, R.randint(0, 5)) for _ in range(150)]
    df = spark.createDataFrame([(", ".join([*x, *x[:1]]),) for x in listed] + [(None,)], "categories string")
    some = [set(x) for x in listed if x]
    want = {}
    for k in range(2, 8):
        for c in itertools.combinations(names, k):
            n = sum(set(c) <= x for x in some)
            if n >= max(2, share * len(some)):
                want[c] = (n, n / len(some) / np.prod([sum(i in x for x in some) / len(some) for i in c]))
    got = {tuple(r["categories"]): (r["businesses"], r["lift"]) for r in category_combinations(df, share).collect()}
    assert set(got) == set(want) and all(got[c] == pytest.approx(want[c]) for c in want)
    assert category_combinations(df.limit(0)).count() == 0


def test_yearly_reviewers(spark, tmp_path):
    def line(user, day):
        return f'{{"review_id": "x", "user_id": "{user}", "date": "{day}"}}'

    old = [(f"u{i}", f"{2018 + i % 2}-01-01") for i in range(6000)] + [(None, "2018-01-01"), ("u1", "never")]
    new = [(line(f"u{i}", f"{2019 + i % 2}-05-05"),) for i in range(3000, 9000)]
    exact = [{u for u, d in old if u and d.startswith(str(y))} for y in (2018, 2019, 2020)]
    after = [exact[y - 2018] | {f"u{i}" for i in range(3000, 9000) if 2019 + i % 2 == y} for y in (2018, 2019, 2020)]
    export, target = spark.createDataFrame(new, "json_body string"), str(tmp_path / "s")
    reviewer_sketches.store_yearly_reviewers(spark.createDataFrame(old, "user_id string, date string"), target)
    got = sorted(map(tuple, reviewer_sketches.add_export(spark, export, target).collect()))
    assert [y for y, _, _ in got] == [2018, 2019, 2020] and got[2][1] == 0
    for (_, before, now), a, b in zip(got, exact, after, strict=True):
        assert abs(before - len(a)) <= 0.05 * len(a) and abs(now - len(b)) <= 0.05 * len(b)
    for piece in (export.limit(100), export):
        again = sorted(map(tuple, reviewer_sketches.add_export(spark, piece, target).collect()))
        assert [(y, n) for y, _, n in again] == [(y, n) for y, _, n in got]


def test_failed_update_keeps_the_old_sketches(spark, tmp_path):
    target = str(tmp_path / "s")
    reviewer_sketches.store_yearly_reviewers(spark.createDataFrame([("u", "2020-01-01")], "user_id string, date string"), target)
    broken = spark.createDataFrame([("x",)], "json_body string").select(F.raise_error(F.lit("lost")).cast("string").alias("json_body"))
    with pytest.raises(Exception, match="lost"):
        reviewer_sketches.add_export(spark, broken, target)
    assert read_published(spark, target).select("year").collect()[0][0] == 2020


def test_checkins_arrive_late_and_twice_across_a_restart(spark, tmp_path):
    parts = [[("b", "2021-05-01 10:05:00, 2021-05-01 10:59:59"), ("c", "soon, 2021-05-01")], [("b", "2009-01-01 00:00:00, 2021-05-01 10:05:00"), (None, "2021-05-01")], [("b", "2021-05-01 10:05:00,"), ("c", None)]]
    source, args = str(tmp_path / "in"), [str(tmp_path / n) for n in ("counts", "checkpoint", "rejected")]
    for part in parts:  # every part arrives after the stream has stopped
        spark.createDataFrame(part, "business_id string, date string").write.mode("append").parquet(source)
        start_checkin_stream(spark, source, *args, available_now=True, max_files=1).awaitTermination()
    got = {tuple(r) for r in checkins_so_far(spark, args[0]).collect()}
    assert got == {("b", dt.datetime(2021, 5, 1, 10), 4), ("b", dt.datetime(2009, 1, 1), 1), ("c", dt.datetime(2021, 5, 1), 1)}
    assert [tuple(r) for r in spark.read.parquet(args[2]).select("business_id", "item").collect()] == [("c", "soon")]
    every = checkins.checkin_events(spark.read.parquet(source)).filter("checkin_time is not null and business_id is not null").count()
    assert sum(n for _, _, n in got) == every


def test_words_are_counted_once_and_some_reviews_at_a_time(spark):
    rows = [("abc"[i % 3], f"own{'abc'[i % 3]} place") for i in range(60)] + [("a", None), (None, "lost")]
    review = spark.createDataFrame(rows, "business_id string, text string").coalesce(1)
    got = business_keywords(spark.createDataFrame([(b,) for b in "abc"], "business_id string"), review, at_once=20)
    assert sorted(map(tuple, got.collect())) == [(b, f"own{b}", 20, round(20 * math.log(3), 6)) for b in "abc"]
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Generate explode(split(") == 1 and "RoundRobinPartitioning(4)" in plan
