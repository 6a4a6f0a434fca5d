"""Districts, linked nodes and review themes against plain versions. All rows are made up for the tests."""

import math
import random

import pytest

from storelens.operators.districts import business_districts
from storelens.operators.linked import lowest_linked
from storelens.operators.themes import review_themes

PLACES = "business_id string, latitude double, longitude double"


def roots_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("case", ["chain", "random"])
def test_lowest_linked(spark, tmp_path, case):
    r = random.Random(2)
    order = r.sample(range(300), 300)
    links = list(zip(order, order[1:], strict=False)) if case == "chain" else [(r.randrange(300), r.randrange(300)) for _ in range(170)]
    got = dict(map(tuple, lowest_linked(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "w")).collect()))
    assert got == roots_of({n for a, b in links if a != b for n in (a, b)}, links)


def plain_districts(rows, km, least):
    def far(p, q):
        a, b, c, d = (math.radians(x) for x in (*p[1:], *q[1:]))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6371 * math.atan2(math.sqrt(min(h, 1)), math.sqrt(1 - min(h, 1)))

    placed = [r for r in rows if None not in r]
    reach = {p[0]: [(far(p, q), q[0]) for q in placed if far(p, q) <= km] for p in placed}
    central = {i for i, near in reach.items() if len(near) >= least}
    name = roots_of(central, [(i, j) for i in central for _, j in reach[i] if j in central])
    nearest = {i: min(((d, j) for d, j in near if j in central), default=None) for i, near in reach.items()}
    return {r[0]: name.get(r[0]) or (name[nearest[r[0]][1]] if nearest.get(r[0]) else None) for r in rows}


@pytest.mark.parametrize(("centre", "km"), [((36.3, -87.0), 0.08), ((-17.0, 180.0), 0.06), ((89.999, 10.0), 0.05), ((0.0, 0.0), 0.03), ((36.3, -87.0), 0.3)])
def test_districts(spark, tmp_path, centre, km):
    r = random.Random(f"{centre}{km}")
    spots = []
    for _ in range(220):  # more crowded towards the middle, within about two kilometres
        way, turn = r.random() ** 2 * 0.009, r.random() * 2 * math.pi
        east = centre[1] + way * math.sin(turn) / max(math.cos(math.radians(centre[0])), 1e-3)
        spots.append((centre[0] + way * math.cos(turn) * (0.1 if centre[0] > 89 else 1), (east + 180) % 360 - 180))
    spots += r.sample(spots, 30) + [spots[0]] * 3 + [(12.0, 12.0)] * 5 + [(None, 1.0), (1.0, None)]
    rows = [(f"{r.getrandbits(40):010x}", *s) for s in spots]
    got = dict(map(tuple, business_districts(spark.createDataFrame(rows, PLACES), str(tmp_path / "w"), km).collect()))
    want = plain_districts(rows, km, 5)
    assert got == want and None in want.values() and len(set(want.values())) > 2


def test_no_districts(spark, tmp_path):
    assert business_districts(spark.createDataFrame([], PLACES), str(tmp_path / "a")).count() == 0
    rows = spark.createDataFrame([("a", 1.0, 1.0), ("a", 1.0, 1.0), ("b", None, None)], PLACES)
    assert sorted(map(tuple, business_districts(rows, str(tmp_path / "b")).collect())) == [("a", None), ("a", None), ("b", None)]


def test_planted_themes(spark, tmp_path):
    r = random.Random(3)
    kinds = [[f"{stem}{chr(97 + i)}" for i in range(12)] for stem in ("food", "room", "tour")]
    rows = [(f"{i % 3}-{i}", " ".join(r.choice(kinds[i % 3 if r.random() < 0.9 else r.randrange(3)]) for _ in range(30)) + " and the everyword") for i in range(600)]
    review = spark.createDataFrame([*rows, ("none", None), ("stop", "and the"), rows[0]], "review_id string, text string")
    got = review_themes(review, str(tmp_path / "w"), themes=3, words=8).collect()
    assert len(got) == 3 * 603
    words = {x["theme"]: x["words"] for x in got}
    assert all(len({w[:4] for w in ws}) == 1 for ws in words.values()) and {ws[0][:4] for ws in words.values()} == {"food", "room", "tour"}
    best = {}
    for x in got:
        best[x["review_id"]] = max(best.get(x["review_id"], (0.0, "")), (x["share"], x["words"][0][:4]))
    right = sum(best[i][1] == ("food", "room", "tour")[int(i[0])] for i, _ in rows)
    assert right >= 0.98 * len(rows) and best["none"][0] == best["stop"][0] == 0
    assert {x["share"] for x in review_themes(review.filter("text is null"), str(tmp_path / "x")).collect()} == {0.0}


def test_themes_of_one_file_are_found_by_many_tasks(spark, tmp_path):
    rows = [(f"r{i}", f"{('tasty', 'clean')[i % 2]} dish{i % 7}") for i in range(400)]
    got = review_themes(spark.createDataFrame(rows, "review_id string, text string").coalesce(1), str(tmp_path / "w"), themes=2)
    cores = spark.sparkContext.defaultParallelism
    assert len(list((tmp_path / "w" / "tokens").glob("*.parquet"))) >= cores and got.rdd.getNumPartitions() >= cores
    assert got.count() == 800
