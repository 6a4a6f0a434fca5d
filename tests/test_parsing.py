"""Edge cases of the typed layer and of attribute parsing (inputs are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.functions import STOP_WORDS, elite_years, parse_time, split_items
from storelens.operators import attributes as A
from storelens.operators import typed as TY


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("text, want", [
    ("2020-01-02 03:04:05", dt.datetime(2020, 1, 2, 3, 4, 5)),
    ("2020-01-02", dt.datetime(2020, 1, 2)),
    ("2021-03-14 02:30:00", dt.datetime(2021, 3, 14, 2, 30)),  # inside a daylight-saving gap in US zones
    ("2020-02-30 00:00:00", None),
    ("2020-01-01 24:00:00", None),
    ("2020-1-2", None),
    ("2020-01-02T03:04:05", None),
    ("junk", None),
    (None, None),
])
def test_parse_time(spark, text, want):
    assert one(spark, parse_time("v"), text) == want


@pytest.mark.parametrize("text, want", [
    ("2019,20,20,2021", [2019, 2020, 2021]),
    ("2019, x", [2019]),
    ("2017, 2016,2016,", [2016, 2017]),
    ("", []),
    (None, []),
])
def test_elite_years(spark, text, want):
    assert one(spark, elite_years("v"), text) == want


@pytest.mark.parametrize("text, want", [
    ("a, b,c,, d ,", ["a", "b", "c", "d"]),
    ("Food, Food", ["Food", "Food"]),
    ("", []),
    (None, []),
])
def test_split_items(spark, text, want):
    assert one(spark, split_items("v"), text) == want


def test_stop_words_are_sparks(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert list(STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def attrs(spark, text):
    df = spark.createDataFrame([("b", text)], "business_id string, attributes string")
    return {r.attribute: r.value for r in A.business_attributes(df).collect()}


def paths(spark, text):
    df = spark.createDataFrame([("b", text)], "business_id string, attributes string")
    return {r.attribute_path: r.value for r in A.attribute_paths(df).collect()}


def test_attributes_json_with_python_values(spark):
    got = attrs(spark, '{"WiFi":"u\'free\'","RestaurantsPriceRange2":"2","DriveThru":"False","Alcohol":"None"}')
    assert got == {"WiFi": "free", "RestaurantsPriceRange2": "2", "DriveThru": "false", "Alcohol": None}


def test_attributes_python_quoting(spark):
    got = attrs(spark, "{'WiFi': u'free', 'Caters': True, 'Alcohol': None, 'Noise': 'quiet'}")
    assert got == {"WiFi": "free", "Caters": "true", "Alcohol": None, "Noise": "quiet"}


def test_attributes_duplicate_keys_keep_last(spark):
    assert attrs(spark, '{"a": "1", "a": "2"}') == {"a": "2"}


@pytest.mark.parametrize("text", [None, "", "None", "null", "NONE", '{"a": "x", "b', "[1, 2]"])
def test_attributes_without_rows(spark, text):
    assert attrs(spark, text) == {}


def test_attribute_values_objects_and_lists(spark):
    got = attrs(spark, '{"P": "{\'garage\': False, \'lot\': True}", "L": [1, 2], "O": {"x": true}}')
    assert got == {"P": "{'garage': False, 'lot': True}", "L": "[1,2]", "O": '{"x":true}'}


def test_attribute_paths(spark):
    got = paths(spark, '{"P": "{\'garage\': False, \'lot\': True}", "E": {}, "L": [1], '
                       '"D": {"a": {"b": {"c": 1}}}, "W": "u\'free\'"}')
    assert got == {"P.garage": "false", "P.lot": "true", "L": "[1]", "D.a.b": '{"c":1}', "W": "free"}


def test_typed_business_hours_and_categories(spark):
    df = spark.createDataFrame(
        [("b1", "A, B,,C ", '{"Monday": "8:0-9:0"}'), ("b2", None, "None"), ("b3", "", "{}"),
         ("b4", "X", "{'Monday': '1:0-2:0'}")],
        "business_id string, categories string, hours string",
    )
    for c in ("name", "address", "city", "state", "postal_code", "attributes"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ("latitude", "longitude", "stars"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    df = df.withColumn("review_count", F.lit(None).cast("bigint"))
    got = {r.business_id: (r.categories, r.hours) for r in TY.typed_business(df).collect()}
    assert got == {"b1": (["A", "B", "C"], {"Monday": "8:0-9:0"}), "b2": ([], None), "b3": ([], {}),
                   "b4": (["X"], None)}


def test_typed_users(spark):
    df = spark.createDataFrame(
        [("u1", "A", 1, "2019-05-01", "u2, None, u3,", 1, "2019,20,20, 2021")],
        "user_id string, name string, review_count bigint, yelping_since string, friends string, fans bigint, elite string",
    )
    r = TY.typed_users(df).first()
    assert r.yelping_since == dt.datetime(2019, 5, 1) and r.friends == ["u2", "u3"] and r.elite == [2019, 2020, 2021]
