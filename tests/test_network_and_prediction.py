"""Influence, star predictions and the loading run against plain versions of their rules."""

import pytest
from pyspark.sql import functions as F

from storelens.operators import influence, star_prediction
from storelens.plans import jobs
from storelens.sources.sinks import latest_paths
from storelens.session import published_dir
from storelens.sources.tables import Tables
from tests.compare import data_dir


def plain_influence(users):
    ids = [u for u, _ in users]
    links = {u: {x.strip() for x in (f or "").split(",")} & set(ids) - {u} for u, f in users}
    score = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(200):
        idle = sum(score[u] for u in ids if not links[u])
        new = dict.fromkeys(ids, (0.15 + 0.85 * idle) / len(ids))
        for u in ids:
            for v in links[u]:
                new[v] += 0.85 * score[u] / len(links[u])
        score = new
    return score


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_influence(spark, folder, tmp_path):
    users = Tables(spark, data_dir(folder)).users
    want = plain_influence([(r.user_id, r.friends) for r in users.select("user_id", "friends").collect()])
    got = {r.user_id: r.influence for r in influence.influential_users(users, str(tmp_path / "work")).collect()}
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert all(got[u] == pytest.approx(want[u], rel=1e-3) for u in want)


def test_influence_of_two(spark, tmp_path):
    users = spark.createDataFrame([("a", "A", "b, b, a, x"), ("b", None, "None")], "user_id string, name string, friends string")
    got = {r.user_id: r.influence for r in influence.influential_users(users, str(tmp_path / "work")).collect()}
    assert got == {"a": pytest.approx(0.350877, rel=1e-3), "b": pytest.approx(0.649123, rel=1e-3)}


def test_star_predictions(spark):
    review = Tables(spark, data_dir("sf0.1")).review
    got = star_prediction.predict_review_stars(review).toPandas()
    dated = review.withColumn("y", F.year(F.expr("try_cast(date as timestamp)")))
    assert len(got) == dated.filter("text is not null and y = 2023").count()
    assert got.predicted_stars.between(1, 5).all()
    rated = got.dropna()
    mean = review.filter("text is not null and date < '2023'").agg(F.avg("stars")).first()[0]
    assert ((rated.predicted_stars - rated.stars) ** 2).mean() <= 0.75 * ((mean - rated.stars) ** 2).mean()


def test_nothing_to_learn_from(spark):
    rows = [("r", None, "fine", "2020-01-01"), ("s", 4.0, None, "2020-01-01"), ("t", 4.0, "old", "junk")]
    got = star_prediction.predict_review_stars(spark.createDataFrame(rows, "review_id string, stars double, text string, date string")).collect()
    assert [tuple(r) for r in got] == [("r", None, 3.0)]


def test_loading_publishes_what_the_single_jobs_give(spark):
    folder = data_dir("odd")
    got = {(r.report, r.result): r.rows for r in jobs.load_exports_and_refresh_reports(spark, folder).collect()}
    assert got == {(r.report, r.result): r.rows for r in jobs.load_exports_and_refresh_reports(spark, folder).collect()}
    assert got["load", "review"] == jobs.upsert_reviews_from_feed(spark, folder).count()
    assert got["load", "users"] == jobs.upsert_users_from_feed(spark, folder).count()
    assert got["load", "rejected_reviews"] == jobs.ingest_review_lines(spark, folder).filter("review_id is null").count()
    paths = latest_paths(spark, published_dir(spark, "loaded_store", folder))
    assert paths.keys() == {result for _, result in got}
    assert got["score", "rating_distribution"] == spark.read.parquet(paths["rating_distribution"]).count()
