"""Ingestion of raw lines, merges by key, versioned publishing, export and the review-feed stream.

Every JSON line here is made up for the tests, including the malformed ones.
"""

import pytest
from pyspark.sql import functions as F

from storelens.operators import merge as M
from storelens.plans import jobs
from storelens.plans import reports as RP
from storelens.session import work_dir
from storelens.sources import ingest as I
from storelens.sources.sinks import export_json, publish, read_published
from storelens.sources.tables import Tables
from storelens.streaming import review_feed as S
from tests.compare import data_dir

LINES = [
    '{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": "5.0", "useful": 1, "funny": "7", '
    '"cool": 2.0, "text": "a\\r\\nb\\nc", "date": "2020-01-02 03:04:05", "extra": 1}',
    '{"review_id": "r2", "stars": 4, "date": "2020-13-01"}',
    '{"review_id": "r3", "user_id": "u3", "text": "caf\\u00e9',
    "",
]


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "json_body string")


def test_parse_review_lines(spark):
    got = {(r.review_id or "bad"): r for r in I.parse_review_lines(lines_df(spark, LINES)).collect()}
    r1 = got["r1"]
    assert (r1.stars, r1.useful, r1.funny, r1.cool) == (5.0, 1, None, None)
    assert r1.text == "a  b c" and str(r1.review_date) == "2020-01-02"
    r2 = got["r2"]
    assert r2.stars == 4.0 and r2.user_id is None and r2.review_date is None
    bad = [r for r in I.parse_review_lines(lines_df(spark, LINES)).collect() if r.review_id is None]
    assert len(bad) == 2 and all(all(v is None for v in r) for r in bad)


def test_parse_user_lines(spark):
    lines = ['{"user_id": "u1", "review_count": "7", "fans": "many", "average_stars": "4.5", "compliment_hot": 3}',
             '{"user_id": "u2"']
    rows = I.parse_user_lines(lines_df(spark, lines)).collect()
    assert len(rows[0]) == 22
    u1 = [r for r in rows if r.user_id == "u1"][0]
    assert (u1.review_count, u1.fans, u1.average_stars, u1.compliment_hot) == (7, None, 4.5, 3)
    assert sum(1 for r in rows if r.user_id is None) == 1


def test_upsert_reviews_is_idempotent(spark):
    d = data_dir("sf0.01")
    t = Tables(spark, d)
    once = M.upsert_reviews(t.review, t.review_feed)
    twice = M.upsert_reviews(once, t.review_feed)
    a = sorted(map(tuple, once.collect()), key=repr)
    b = sorted(map(tuple, twice.collect()), key=repr)
    assert a == b
    feed_ids = M.latest_feed_reviews(t.review_feed).select("review_id")
    assert once.join(feed_ids, "review_id").count() == feed_ids.count()


def test_upsert_users(spark):
    d = data_dir("sf0.01")
    t = Tables(spark, d)
    merged = M.upsert_users(t.users, t.user_feed)
    ids = t.users.select("user_id").union(
        I.parse_user_lines(t.user_feed).filter(F.col("user_id").isNotNull()).select("user_id")).distinct()
    assert merged.count() == ids.count() == merged.select("user_id").distinct().count()
    again = M.upsert_users(merged, t.user_feed)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_publish_keeps_old_version_when_a_write_fails(spark):
    root = work_dir(spark, "test_publish")
    first = spark.range(5).withColumn("v", F.col("id") * 2)
    publish(first, root)
    failing = spark.range(5).withColumn("v", F.raise_error(F.lit("boom")).cast("bigint"))
    with pytest.raises(Exception):
        publish(failing, root)
    assert sorted(r.v for r in read_published(spark, root).collect()) == [0, 2, 4, 6, 8]
    publish(first.withColumn("v", F.col("v") + 1), root)
    assert sorted(r.v for r in read_published(spark, root).collect()) == [1, 3, 5, 7, 9]


def test_export_json_round_trip(spark):
    df = spark.createDataFrame([("a", 1.5, None), ("b", None, 3)], "k string, x double, n bigint")
    back = export_json(df, work_dir(spark, "test_export"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_report_refresh_and_read(spark):
    d = data_dir("sf0.01")
    t = Tables(spark, d)
    target = work_dir(spark, "test_report")
    needed, _ = RP.REPORT_GROUPS["checkin"]
    manifest = {r.result: r.rows for r in RP.refresh_report("checkin", {n: t[n] for n in needed}, target).collect()}
    tables = RP.read_report(spark, target)
    assert set(manifest) == set(tables)
    assert tables["business_checkin_ranking"].count() == 10
    assert tables["checkins_per_hour"].count() == manifest["checkins_per_hour"]


def test_all_report_groups_are_read(spark):
    rows = jobs.read_report(spark, data_dir("sf0.001")).groupBy("report", "result").agg(F.count("*").alias("n"), F.max("position").alias("last")).collect()
    assert {r["report"] for r in rows} == set(RP.REPORT_GROUPS)
    assert all(r["last"] == (r["n"] if r["n"] <= RP.NUMBERED_ROWS else None) for r in rows)


def test_stream_matches_batch_rule_across_restarts(spark):
    d = data_dir("sf0.01")
    feed = Tables(spark, d).review_feed
    base = work_dir(spark, "test_stream")
    src = f"{base}/source"
    parts = feed.randomSplit([0.5, 0.5], seed=7)
    kwargs = dict(target=f"{base}/table", checkpoint=f"{base}/ckpt", quarantine=f"{base}/quarantine",
                  source_format="parquet", available_now=True, max_files_per_trigger=1)
    parts[0].repartition(3).write.mode("append").parquet(src)
    S.start_review_feed_stream(spark, src, **kwargs).awaitTermination()
    parts[1].repartition(2).write.mode("append").parquet(src)
    S.start_review_feed_stream(spark, src, **kwargs).awaitTermination()
    got = sorted(map(tuple, S.current_reviews(spark, f"{base}/table").collect()), key=repr)
    want = sorted(map(tuple, M.latest_feed_reviews(feed).collect()), key=repr)
    assert got == want
    S.compact(spark, f"{base}/table")
    assert sorted(map(tuple, S.current_reviews(spark, f"{base}/table").collect()), key=repr) == want
    quarantined = spark.read.parquet(f"{base}/quarantine").count()
    assert quarantined == I.parse_review_lines(feed).filter("review_id IS NULL").count()


def test_reads_after_compaction_skip_folded_change_sets(spark):
    base = work_dir(spark, "test_compaction")
    kwargs = dict(target=f"{base}/table", checkpoint=f"{base}/ckpt", quarantine=f"{base}/quarantine", source_format="parquet", available_now=True)

    def arrive(*rows):
        # Lines made up for the test.
        lines = [(f'{{"review_id": "{k}", "date": "{day} 10:00:00", "text": "{text}"}}',) for k, day, text in rows]
        spark.createDataFrame(lines, "json_body string").write.mode("append").parquet(f"{base}/source")
        S.start_review_feed_stream(spark, f"{base}/source", **kwargs).awaitTermination()

    def texts():
        return {r.review_id: r.text for r in S.current_reviews(spark, f"{base}/table").collect()}

    arrive(("a", "2020-01-02", "second"), ("a", "2020-01-01", "first"), ("b", "2020-01-01", "only"))
    assert S.compact(spark, f"{base}/table") == 2
    assert S._all_rows(spark, f"{base}/table").count() == 2
    arrive(("a", "2020-01-03", "third"), ("b", "2019-01-01", "late"))
    assert S._all_rows(spark, f"{base}/table").count() == 4
    assert texts() == {"a": "third", "b": "only"}
    assert S.compact(spark, f"{base}/table") == 2 and S.compact(spark, f"{base}/table") == 2
    assert texts() == {"a": "third", "b": "only"}


def test_exports_are_parsed_once(spark, monkeypatch):
    """The merged tables and the rejected lines all come from cached parsed lines."""
    plans = {}

    class Looked(Exception):
        pass

    def look(results, *_):
        plans.update({name: df._jdf.queryExecution().executedPlan().toString() for name, df in results.items()})
        raise Looked

    monkeypatch.setattr(RP, "write_version", look)
    feed = spark.createDataFrame([('{"review_id": "r", "user_id": "u"}',), ("no object",)], "json_body string")
    review = spark.createDataFrame([], "review_id string, user_id string, business_id string, stars double, useful long, funny long, cool long, text string, date string")
    users = spark.createDataFrame([], "user_id string, name string, review_count long, yelping_since string, friends string, fans long, elite string")
    with pytest.raises(Looked):
        RP.load_exports_and_refresh({"review": review, "users": users, "review_feed": feed, "user_feed": feed}, "not written")
    assert len(plans) == 4 and all("InMemoryTableScan" in plan for plan in plans.values())
