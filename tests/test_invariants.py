"""Cross-job laws and brute-force checks of the jobs that have no reference SQL."""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storelens.operators import attributes as A
from storelens.operators import business as B
from storelens.operators import checkins as C
from storelens.operators import profiles as P
from storelens.operators import reviews as R
from storelens.operators import users as U
from storelens.sources.tables import Tables
from tests.compare import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    return Tables(spark, data_dir(request.param))


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_checkin_totals_agree(t):
    events = C.checkin_events(t.checkin).count()
    assert total(C.checkins_per_hour(t.checkin), "checkin_count") == events
    assert total(C.checkins_per_year(t.checkin), "checkin_count") == events
    assert total(C.business_checkin_ranking(t.checkin, t.business), "total_checkins") == total(
        C.city_checkin_ranking(t.checkin, t.business), "total_checkins")


def test_bands_sum_to_counts(t):
    bands = {r[0]: r[1] for r in B.cuisine_rating_bands(t.business).groupBy("restaurant_type")
             .agg(F.sum("count")).collect()}
    counts = {r.type: r["count"] for r in B.cuisine_business_counts(t.business).collect() if r["count"]}
    assert bands == counts


def test_results_do_not_depend_on_partitioning(t):
    a = sorted(map(tuple, U.silent_users_per_year(t.users, t.review).collect()), key=repr)
    b = sorted(map(tuple, U.silent_users_per_year(t.users.repartition(7), t.review.repartition(5)).collect()), key=repr)
    assert a == b
    a = sorted(map(tuple, R.reviewer_leaderboard(t.review, t.users).collect()), key=repr)
    b = sorted(map(tuple, R.reviewer_leaderboard(t.review.repartition(3), t.users.repartition(4)).collect()), key=repr)
    assert a == b


def test_approx_reviewers_within_five_percent(t):
    exact = {r[0]: r[1] for r in t.review.select(
        F.year(F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"),
                      F.col("date").try_cast("timestamp_ntz"))).alias("y"), "user_id")
        .filter("y IS NOT NULL AND user_id IS NOT NULL").groupBy("y").agg(F.count_distinct("user_id")).collect()}
    approx = {r.year: r.approx_reviewers for r in R.approx_distinct_reviewers_per_year(t.review).collect()}
    assert approx.keys() == exact.keys()
    for y, n in exact.items():
        assert abs(approx[y] - n) <= 0.05 * n


def test_filter_businesses_brute_force(t):
    lat, lon = 36.269593, -87.058943
    attrs = defaultdict(dict)
    for r in A.business_attributes(t.business).collect():
        attrs[r.business_id][r.attribute] = r.value
    want = set()
    for r in t.business.collect():
        if r.latitude is None or r.longitude is None or r.stars is None:
            continue
        p1, p2 = math.radians(lat), math.radians(r.latitude)
        a = math.sin(math.radians(r.latitude - lat) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
            math.radians(r.longitude - lon) / 2) ** 2
        d = 2 * 6371.0 * math.atan2(math.sqrt(min(a, 1.0)), math.sqrt(1 - min(a, 1.0)))
        wifi = attrs[r.business_id].get("WiFi")
        if d <= 10 and r.stars >= 4.0 and wifi is not None and wifi.lower() not in ("false", "no", "none"):
            want.add(r.business_id)
    got = {r.business_id for r in B.filter_businesses(t.business).collect()}
    assert got == want


def _ts(s):
    try:
        if s and len(s) in (10, 19) and s[4] == "-" and s[7] == "-":
            return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S" if len(s) == 19 else "%Y-%m-%d")
    except ValueError:
        return None
    return None


def test_business_profile_brute_force(t):
    known = {r.business_id for r in t.business.select("business_id").collect()}
    by_b = defaultdict(list)
    for r in t.review.collect():
        if r.business_id in known:
            d = _ts(r.date)
            by_b[r.business_id].append(((d is None, d or dt.datetime.min, r.review_id),
                                        (r.stars, r.useful, r.funny, r.cool, r.text, d)))
    prof = {r.business_id: r for r in P.business_profile(t.business, t.review).collect()}
    assert set(prof) == known
    for b, revs in by_b.items():
        want = [x[1] for x in sorted(revs, key=lambda x: x[0])]
        got = [tuple(x) for x in prof[b].reviews]
        assert [w[5] for w in want] == [g[5] for g in got]
        assert sorted(map(repr, want)) == sorted(map(repr, got))
    for b in known - set(by_b):
        assert prof[b].reviews == []
    for r in t.business.collect():
        info = prof[r.business_id].business_info
        assert info.categories == [x.strip() for x in (r.categories or "").split(",") if x.strip()]
        try:
            h = json.loads(r.hours) if r.hours else None
            h = h if isinstance(h, dict) and all(isinstance(v, str) for v in h.values()) else None
        except ValueError:
            h = None
        assert (info.hours or {}) == (h or {})


def test_friend_join_in_blocks_equals_whole(t):
    from storelens.operators import recommend as RC

    plain = sorted(map(tuple, RC.recommend_friends(t.users, block=10**9).collect()))
    in_blocks = sorted(map(tuple, RC.recommend_friends(t.users, block=3).collect()))
    assert plain == in_blocks


def test_widely_listed_friends_are_not_paired(spark):
    from storelens.operators import recommend as RC

    # Made-up users who all list h; some list each other too.
    rows = [(f"u{i:03}", f"h, u{(i + 1) % 300:03}" if i % 3 else "h") for i in range(300)]
    users = spark.createDataFrame(rows, "user_id string, friends string")
    wide = spark.createDataFrame([(u, ["h"]) for u, _ in rows], "user_id string, ids array<string>")
    assert RC._sharing_wide_ids(wide, RC.friend_edges(users), 2).count() <= 300 * 5
    plain = sorted(map(tuple, RC.recommend_friends(users, n=2, block=10**9).collect()))
    assert len(plain) == 600 and plain == sorted(map(tuple, RC.recommend_friends(users, n=2, block=10).collect()))
