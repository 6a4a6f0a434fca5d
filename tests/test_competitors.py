"""The competitor jobs against brute-force recomputation in Python."""

import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storelens.operators import attributes as A
from storelens.operators import competitors as CP
from storelens.sources.tables import Tables
from tests.compare import data_dir


def test_stats_mode_and_gap_match_brute_force(spark):
    b = Tables(spark, data_dir("sf0.01")).business
    pairs = CP.find_competitors(b).select("target_id", "business_id").collect()
    attrs = defaultdict(dict)
    for r in A.business_attributes(b).collect():
        attrs[r.business_id][r.attribute] = r.value
    comps = defaultdict(list)
    for r in pairs:
        comps[r.target_id].append(r.business_id)

    want_stats, want_mode = {}, {}
    for t, cs in comps.items():
        n = len(cs)
        keys = Counter(k for c in cs for k in attrs[c] if k != CP.PRICE_KEY)
        for k, cnt in keys.items():
            want_stats[(t, k)] = (cnt, cnt / n)
        prices = Counter(attrs[c][CP.PRICE_KEY] for c in cs if CP.PRICE_KEY in attrs[c])
        if prices:
            want_mode[t] = sorted(prices.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[0][0]
    got_stats = {(r.target_id, r.attribute_path): (r["count"], r.proportion)
                 for r in CP.competitor_attribute_stats(b).collect()}
    assert got_stats.keys() == want_stats.keys()
    for k, (c, p) in want_stats.items():
        assert got_stats[k][0] == c and math.isclose(got_stats[k][1], p)
    got_mode = {r.target_id: r.price_range for r in CP.competitor_price_mode(b).collect()}
    assert got_mode == want_mode

    got_gap = {(r.target_id, r.attribute): r.matches for r in CP.competitor_gap(b).collect()}
    want_gap = {}
    for (t, k), (_, p) in want_stats.items():
        if p > 0.1:
            want_gap[(t, k)] = k in attrs[t]
    for r in b.select("business_id").collect():
        t = r.business_id
        mode = want_mode.get(t)
        label = "RestaurantsPriceRange:" + (mode if mode is not None else "None")
        own = attrs[t].get(CP.PRICE_KEY)
        want_gap[(t, label)] = mode is not None and CP.PRICE_KEY in attrs[t] and own == mode
    assert got_gap == want_gap


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    a = min(a, 1.0)
    return 2 * 6371.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


point = st.tuples(
    st.sampled_from([0.0, 0.1, 0.15, 0.29, 0.3, 0.31, 0.6, -0.3, 179.9, -179.9]),
    st.sampled_from([0.0, 0.1, 0.3, 0.45, -0.3, 0.9, 180.0, -180.0]),
)
biz = st.tuples(point, st.sampled_from([1.0, 3.0, 4.5, 5.0]), st.sampled_from(["A", "A, B", "B", "C, A", ""]))


@settings(max_examples=15, deadline=None)
@given(st.lists(biz, min_size=2, max_size=12))
def test_grid_join_equals_plain_predicate(spark, rows):
    data = [(f"b{i}", f"n{i}", s, None, lat, lon, cats) for i, ((lat, lon), s, cats) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "business_id string, name string, stars double, attributes string, latitude double, "
              "longitude double, categories string")
    got = {(r.target_id, r.business_id) for r in CP.find_competitors(df).collect()}
    want = set()
    for t in data:
        for c in data:
            tc = {x.strip() for x in t[6].split(",") if x.strip()}
            cc = {x.strip() for x in c[6].split(",") if x.strip()}
            if (t[0] != c[0] and c[2] >= t[2] and tc & cc and abs(c[4] - t[4]) <= 0.3
                    and abs(c[5] - t[5]) <= 0.3 and haversine(t[4], t[5], c[4], c[5]) <= 30):
                want.add((t[0], c[0]))
    assert got == want


SCHEMA = "business_id string, name string, stars double, attributes string, latitude double, longitude double, categories string"


def test_exploded_rows_are_not_broadcast(spark):
    df = spark.createDataFrame([("b", "n", 3.0, None, 10.0, 10.0, "A")], SCHEMA)
    assert "Broadcast" not in CP.find_competitors(df)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("counted", [CP.competitor_attribute_stats, CP.competitor_gap, CP.competitor_price_mode])
def test_what_is_counted_is_put_together_before_the_pairs(spark, counted):
    df = spark.createDataFrame([("b", "n", 3.0, None, 10.0, 10.0, "A")], SCHEMA)
    plan = counted(df)._jdf.queryExecution().executedPlan().toString()
    assert "explode(counted" in plan and "Broadcast" not in plan


def test_a_dense_cell_is_joined_in_blocks(spark):
    df = spark.createDataFrame([(f"b{i}", "n", 3.0, None, 10.0, 10.0, "A") for i in range(60)], SCHEMA)
    pairs = CP.competitor_pairs(df, block=7).select("target_id", "business_id").collect()
    assert sorted(map(tuple, pairs)) == sorted((f"b{i}", f"b{j}") for i in range(60) for j in range(60) if i != j)

    rows = df.select("business_id", F.lit(0).alias("clat"), F.lit(0).alias("clon"), F.lit("A").alias("cat"))
    left, right = CP._in_blocks(rows, rows.withColumnRenamed("business_id", "t_id"), 7)
    sizes = left.groupBy("i", "j").count().collect()
    assert len(sizes) == 81 and max(r["count"] for r in sizes) < 20
    assert right.count() == 60 * 9


def test_without_a_box_the_circle_counts_alone(spark):
    places = [(0.0, 179.95), (0.0, -179.95), (0.0, 179.5), (70.0, 10.0), (70.0, 10.7), (89.9, 0.0), (89.9, 180.0), (-90.0, 5.0), (-89.8, 90.0), (70.27, 10.0)]
    df = spark.createDataFrame([(f"b{i}", "n", 3.0, None, lat, lon, "A") for i, (lat, lon) in enumerate(places)], SCHEMA)
    got = {tuple(r) for r in CP.find_competitors(df, box_deg=None).select("target_id", "business_id").collect()}
    want = {(f"b{i}", f"b{j}") for i, a in enumerate(places) for j, b in enumerate(places) if i != j and haversine(*a, *b) <= 30}
    assert got == want and ("b0", "b1") in got and ("b5", "b6") in got and ("b3", "b4") in got
