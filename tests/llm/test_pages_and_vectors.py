"""Archived pages and nearest vectors against plain versions, on small invented rows."""

import base64
import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from storelens.llm import capture_index, multi_index


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://www.a.example/x?q=1", "<p>é</p>"), (2, "http://b.example:80/", "same"), (3, None, "same"), (4, "no url\nat all", None), (5, "http://b.example:80/", ""), (6, "http://b.example:80/", "x" * 100_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    got = sorted(map(tuple, capture_index.archive_and_read(spark, df, str(tmp_path)).select("page_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()))
    first = {}
    for (page_id, _, html), row in zip(pages, got, strict=True):
        body = (html or "").encode()
        source = first.setdefault(body, page_id)
        kind = ("response", None) if source == page_id else ("revisit", source)
        assert row == (page_id, bytearray(body) if source == page_id else None, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), *kind)
    assert capture_index.archive_and_read(spark, df.limit(0), f"{tmp_path}/none").count() == 0


def test_records_are_dated_and_paths_are_full(spark, tmp_path):
    assert capture_index.full_path(spark, str(tmp_path)) == f"file://{tmp_path}" == capture_index.full_path(spark, f"file://{tmp_path}")
    page = spark.createDataFrame([(1, "http://a.example/", "x")], "page_id long, url string, html string")
    capture_index.write_archives(page, str(tmp_path), date="2024-05-01T12:00:00Z")
    (name,) = tmp_path.glob("*.warc.gz")
    assert b"\r\nWARC-Date: 2024-05-01T12:00:00Z\r\n" in gzip.decompress(name.read_bytes())


def test_url_keys_sort_by_site():
    assert capture_index.url_key("https://www.a.example:8080/p?q") == "example,a,www:8080)/p?q"
    assert capture_index.url_key("http://[bad") == "http://[bad"


def test_cells_come_in_order():
    a, b = np.random.default_rng(2).random((2, 9))
    sums = [a[i] + b[j] for i, j in multi_index.cells_in_order(a, b)]
    assert len(sums) == 81 and sums == sorted(sums)


def test_nearest(spark):
    r = np.random.default_rng(4)
    x = r.normal(size=(600, 8)).round(3)
    x[100:200] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (720, [0.0] * 8), (740, [float("nan")] * 8), (760, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    got = {}
    for q in sorted(multi_index.nearest(df, F.col("vec_id") % 20 == 0, k=5).collect()):
        got.setdefault(q["query_id"], []).append((q["vec_id"], q["score"]))
    assert sorted(got) == list(range(0, 600, 20))
    for i, found in got.items():
        score = x @ x[i]
        best = [j for j in np.lexsort((np.arange(600), -score.round(9))) if j != i][:5]
        assert [j for j, _ in found] == best
        assert np.allclose([s for _, s in found], score[best])
    assert multi_index.nearest(df.limit(0), F.lit(True)).count() == 0
