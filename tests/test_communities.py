"""Communities of friends against greedy merging and planted groups. All users are made up for the tests."""

import itertools
import random

from storelens.operators.communities import _in_place, _moves, friend_communities

USERS = "user_id string, friends string"


def modularity(community, pairs):
    m, total, inside = len(pairs), {}, 0
    for a, b in pairs:
        inside += community[a] == community[b]
        for u in (a, b):
            total[community[u]] = total.get(community[u], 0) + 1
    return inside / m - sum((d / 2 / m) ** 2 for d in total.values())


def merged_greedily(ids, pairs):
    """Start with everyone alone; merge the two communities that raise modularity most, until none does."""
    community, now = {u: u for u in ids}, modularity({u: u for u in ids}, pairs)
    while True:
        linked = {tuple(sorted((community[a], community[b]))) for a, b in pairs if community[a] != community[b]}
        tries = [(modularity({u: a if c == b else c for u, c in community.items()}, pairs), a, b) for a, b in linked]
        if not tries or max(tries)[0] <= now:
            return now
        now, a, b = max(tries)
        community = {u: a if c == b else c for u, c in community.items()}


def test_communities(spark, tmp_path):
    """Four groups of friends with a few links between three of them; the fourth is linked to nobody else."""
    r = random.Random(6)
    ids = [f"{r.getrandbits(40):010x}" for _ in range(48)]
    group = {u: i % 4 for i, u in enumerate(ids)}
    chance = {(g, h): 0.6 if g == h else 0.0 if 3 in (g, h) else 0.04 for g in range(4) for h in range(4)}
    pairs = {tuple(sorted(p)) for p in itertools.combinations(ids, 2) if r.random() < chance[group[p[0]], group[p[1]]]}
    lists = {u: [] for u in ids}
    for a, b in pairs:  # listed by either or both, some twice
        for u, v in r.choice([[(a, b)], [(b, a)], [(a, b), (b, a), (a, b)]]):
            lists[u].append(v)
    rows = [(u, ", ".join([*f, u, "gone"])) for u, f in lists.items()] + [("alone", "None"), ("quiet", None), ("self", "self")]
    got = dict(map(tuple, friend_communities(spark.createDataFrame(rows, USERS), str(tmp_path / "w")).collect()))
    assert len(got) == len(rows) and all(got[u] == u for u in ("alone", "quiet", "self"))
    assert all(c == min(u for u in got if got[u] == c) for c in got.values())
    assert all(group[u] != 3 for u in ids if got[u] in {got[v] for v in ids if group[v] != 3})
    assert modularity(got, pairs) >= 0.9 * merged_greedily(ids, pairs)
    together = [got[a] == got[b] for a, b in itertools.combinations(ids, 2) if group[a] == group[b]]
    assert sum(together) >= 0.9 * len(together)


def test_links_stay_in_place(spark):
    """A round deals out what each node hears once, and the links not at all."""
    links = spark.range(40).selectExpr("id % 8 a", "id % 5 b", "1L weight")
    nodes = spark.range(8).selectExpr("id node", "5L degree", "0L within", "id community", "id draw")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed = _in_place(links)
        plan = _moves(nodes, placed, 20, False)._jdf.queryExecution().executedPlan().toString()
        moved = [line for line in plan.splitlines() if " Exchange " in line and "REPARTITION_BY_NUM" not in line]
        # Degrees by community, communities to their totals, these to the links, what is heard, and the nodes to it.
        assert len(moved) == 5, plan
        placed.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_nobody_has_friends(spark, tmp_path):
    users = spark.createDataFrame([("a", "None"), ("b", "gone")], USERS)
    assert sorted(map(tuple, friend_communities(users, str(tmp_path / "a")).collect())) == [("a", "a"), ("b", "b")]
    assert friend_communities(users.limit(0), str(tmp_path / "b")).count() == 0
