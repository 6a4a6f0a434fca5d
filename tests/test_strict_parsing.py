"""Strict reading of JSON texts and times, repeated keys, opening hours and people's activity, on invented rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.functions import parse_time
from storelens.functions.parsing import opening_hours
from storelens.operators import activity, attributes, hours
from storelens.operators.competitors import competitor_price_mode
from storelens.sources.ingest import parse_review_lines
from storelens.streaming.review_feed import current_reviews, start_review_feed_stream


@pytest.mark.parametrize(("text", "want"), [
    ('{"Monday": "9:0-17:0", "Monday": "8:0-9:0"}', {"Monday": "8:0-9:0"}),
    ('{"Monday": 9}', None), ("{}", {}), ('{"a": "b"} x', None), ("{'a': 'b'}", None), ("", None), (None, None),
])
def test_opening_hours_are_one_object_of_strings(spark, text, want):
    assert spark.createDataFrame([(text,)], "h string").select(opening_hours("h")).first()[0] == want


def test_repeated_attribute_keeps_its_last_value_once(spark):
    df = spark.createDataFrame([("b", '{"WiFi": "u\'free\'", "Alcohol": "none", "WiFi": "u\'no\'"}'), ("c", '{"a": "1"} xyz')], "business_id string, attributes string")
    assert sorted(map(tuple, attributes.business_attributes(df).collect())) == [("b", "Alcohol", "none"), ("b", "WiFi", "no")]


@pytest.mark.parametrize(("text", "want"), [
    ('{"a": 1.50, "b": -1e3, "c": 7}', {"a": "1.50", "b": "-1e3", "c": "7"}),
    ('{"a": [1.50, "2.0"], "b": {"c": 1e3}}', {"a": '[1.50,"2.0"]', "b": '{"c":1e3}'}),
    ("{'a': 'x: True, y', 'b': True, 'c': u'it'}", {"a": "x: True, y", "b": "true", "c": "it"}),
    ("{'a': 'no, None, x', 'b': None}", {"a": "no, None, x", "b": None}),
    ('{"a": "1, 2", "b": \'3, u\'}', {"a": "1, 2", "b": "3, u"}),
    ('{"a":"1"} {"b":"2"}', None), ('{"a": "1"} x}', None), ('{"a": "1"}, {"b": "2"}', None), ('{"a": "1"}] x}', None), ('{"a": 01}', None), ('{"a": "1"', None), ("[1]", None),
])
def test_attribute_text_is_one_object_kept_as_written(spark, text, want):
    df = spark.createDataFrame([("b", text)], "business_id string, attributes string")
    assert {r["attribute"]: r["value"] for r in attributes.business_attributes(df).collect()} == (want or {})


def test_repeated_price_counts_as_the_last(spark):
    price = '{"RestaurantsPriceRange2": "1", "RestaurantsPriceRange2": "3"}'
    rows = [("a", "A", 3.0, price, 10.0, 10.0, "Food"), ("b", "B", 4.0, price, 10.0, 10.01, "Food")]
    df = spark.createDataFrame(rows, "business_id string, name string, stars double, attributes string, latitude double, longitude double, categories string")
    assert [tuple(r) for r in competitor_price_mode(df).collect()] == [("a", "3")]


def test_times_end_at_the_end_of_the_text(spark):
    df = spark.createDataFrame([("2020-01-02\n",), ("2020-01-02",)], "d string")
    assert [r[0] for r in df.select(parse_time("d")).collect()] == [None, dt.datetime(2020, 1, 2)]


def test_review_lines_are_strict(spark):
    lines = ['{"review_id": "r1", "stars": "5.0", "date": "2020-01-01"}', "{'review_id': 'r2'}", '{"review_id": "r3"} x', '{"review_id": 7, "stars": "NaN"}',
             '{"review_id": "a"} {"review_id": "b"}', '{"x": {"review_id": "n"}, "review_id": 7, "stars": 4}', '{"review_id": "~\\"é\\u00e9", "stars": 1e0}', '{"review_id": ["a"]}', '{"review_id": "a"}] }']
    got = parse_review_lines(spark.createDataFrame([(x,) for x in lines], "json_body string")).select("review_id", "stars").collect()
    assert [tuple(r) for r in got] == [("r1", 5.0), *[(None, None)] * 4, (None, 4.0), ('~"éé', 1.0), *[(None, None)] * 2]


def test_stream_reads_folders_and_keeps_the_latest_row(spark, tmp_path):
    # Invented lines: the edit of 2021 wins over both the older one and the one without a valid date.
    lines = ['{"review_id": "r", "text": "old", "date": "2020-01-01"}', '{"review_id": "r", "text": "new", "date": "2021-01-01"}', '{"review_id": "r", "text": "undated", "date": "x"}']
    for i, line in enumerate(lines):
        spark.createDataFrame([(line,)], "json_body string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed.parquet")
    start_review_feed_stream(spark, f"{tmp_path}/feed.parque[t]", f"{tmp_path}/t", f"{tmp_path}/c", f"{tmp_path}/q", "parquet", available_now=True).awaitTermination()
    assert [r["text"] for r in current_reviews(spark, f"{tmp_path}/t").collect()] == ["new"]


@pytest.mark.parametrize(("day", "time", "want"), [("Friday", "18:00", "ac"), ("Saturday", "01:00", "c"), ("Saturday", "02:00", ""), ("Friday", "17:59", "a")])
def test_open_at(spark, day, time, want):
    rows = [("a", '{"Friday": "9:30-20:0"}'), ("b", '{"Friday": "25:0-26:0"}'), ("c", '{"Friday": "18:0-2:0"}'), ("d", None)]
    df = spark.createDataFrame(rows, "business_id string, hours string").withColumn("name", F.lit("n"))
    assert "".join(sorted(r[0] for r in hours.business_hours_open_at(df, day, time).collect())) == want


def test_activity_by_hand(spark):
    review = spark.createDataFrame([("r1", "u", "b", 5.0, "2019-01-01"), ("r1", "u", "b", 1.0, "2021-01-01"), ("r2", "v", "c", None, "2020-05-05"), ("r3", None, "b", 2.0, "x")],
                                   "review_id string, user_id string, business_id string, stars double, date string")
    business = spark.createDataFrame([("b", "B", 4.0, 9, "X", "Food, Bars, Food"), ("d", "D", 1.0, 0, None, None)],
                                     "business_id string, name string, stars double, review_count long, city string, categories string")
    users = spark.createDataFrame([("u", "U"), ("w", None)], "user_id string, name string")
    tip = spark.createDataFrame([("u", "b", "2022-01-01"), ("u", None, "x"), ("z", "b", None)], "user_id string, business_id string, date string")
    assert sorted(map(tuple, activity.reviewer_retention(review).collect())) == [(2019, 2019, 1, 1, 1.0), (2019, 2020, 1, 0, 0.0), (2019, 2021, 1, 1, 1.0), (2020, 2020, 1, 1, 1.0), (2020, 2021, 1, 0, 0.0)]
    assert sorted(map(tuple, activity.recompute_business_ratings(business, review).collect())) == [("b", 4.0, 1.5, 9, 2), ("d", 1.0, None, 0, 0)]
    assert sorted(map(tuple, activity.tip_leaderboard(tip, users, business).collect())) == [("business", "b", "B", 2), ("user", "u", "U", 2)]
    got = {r["user_id"]: tuple(r)[1:] for r in activity.user_profile(users, review, tip, business).collect()}
    assert got == {"u": ("U", 2, 3.0, 2, dt.datetime(2022, 1, 1), "X", "Bars"), "w": (None, 0, None, 0, None, None, None)}
