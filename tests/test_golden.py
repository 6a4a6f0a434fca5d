"""Hand-sized fixture with results worked out by hand (all rows are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from storelens.operators import attributes as A
from storelens.operators import business as B
from storelens.operators import checkins as C
from storelens.operators import competitors as CP
from storelens.operators import geo as G
from storelens.operators import reviews as R
from storelens.operators import text as T
from storelens.operators import users as U

BUSINESS = "business_id string, name string, address string, city string, state string, postal_code string, latitude double, longitude double, stars double, review_count bigint, categories string, attributes string, hours string"
REVIEW = "review_id string, user_id string, business_id string, stars double, useful bigint, funny bigint, cool bigint, text string, date string"
USERS = "user_id string, name string, review_count bigint, yelping_since string, friends string, fans bigint, elite string"


@pytest.fixture(scope="module")
def fx(spark):
    business = spark.createDataFrame([
        ("b1", "Lotus", None, "Alpha", "AA", None, 36.0, -87.0, 4.0, 499, "Chinese, Restaurants",
         '{"WiFi":"u\'free\'","RestaurantsPriceRange2":"2"}', None),
        ("b2", "Lotus", None, "Alpha", "AA", None, 36.1, -87.0, 4.5, 500, "Restaurants, American (New)",
         '{"WiFi":"u\'no\'","DriveThru":"False","RestaurantsPriceRange2":"2"}', None),
        ("b3", "Casa", None, "Beta", "AA", None, 36.0, -87.2, 4.0, 1500, "Mexican, Latin American, Restaurants", None, None),
        ("b4", "Edge", None, "Beta", "BB", None, 36.0, -87.32, 5.0, 1501, "Restaurants", "None", None),
        ("b5", "Far", None, "Gamma", "BB", None, 40.0, -75.0, 2.5, 5501, None, None, None),
    ], BUSINESS)
    users = spark.createDataFrame([
        ("u1", "Ann", 30, "2018-03-01 10:00:00", None, 5, "2019,20,20"),
        ("u2", "Bo", 20, "2018-06-01 10:00:00", None, 9, ""),
        ("u3", "Cy", 10, "2020-01-15 10:00:00", None, 0, "2021"),
        ("u4", "Di", 0, "2020-02-15 10:00:00", None, 0, None),
    ], USERS)
    review = spark.createDataFrame([
        ("r1", "u1", "b1", 5.0, 1, 0, 0, "Great noodles, great tea!", "2018-07-01 12:00:00"),
        ("r2", "u2", "b1", 5.0, 0, 0, 0, "Great noodles", "2019-07-01 12:00:00"),
        ("r3", "u1", "b2", 5.0, 2, 1, 0, "Wow", "2020-07-01 12:00:00"),
        ("r4", "u3", "b3", 3.0, 0, 0, 1, "I don't know 10", "2020-07-02 12:00:00"),
        ("r5", "u1", "b5", 1.0, 0, 0, 0, None, "2021-07-01 12:00:00"),
    ], REVIEW)
    checkin = spark.createDataFrame([
        ("b1", "2019-01-01 09:00:00, 2020-01-01 09:30:00"),
        ("b3", "2020-05-05 23:59:59"),
        ("b9", "2020-06-06 00:00:00"),
    ], "business_id string, date string")
    tip = spark.createDataFrame([("u1", "2019-02-02 08:00:00"), ("u2", None)], "user_id string, date string")
    return dict(business=business, users=users, review=review, checkin=checkin, tip=tip)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_top_rated_cities(fx):
    assert [tuple(r) for r in B.top_rated_cities(fx["business"]).collect()] == [
        ("Beta", 4.5), ("Alpha", 4.25), ("Gamma", 2.5)]


def test_five_star_leaders(fx):
    got = [tuple(r) for r in B.five_star_leaders(fx["business"], fx["review"]).collect()]
    assert got == [("b1", "Lotus", 2), ("b2", "Lotus", 1)]


def test_cuisine_counts_and_totals(fx):
    assert rows(B.cuisine_business_counts(fx["business"])) == [("American", 2), ("Chinese", 1), ("Mexican", 1)]
    assert rows(B.cuisine_review_totals(fx["business"])) == [("American", 2000), ("Chinese", 499), ("Mexican", 1500)]
    bands = B.cuisine_rating_bands(fx["business"]).groupBy("restaurant_type").agg(F.sum("count"))
    assert rows(bands) == rows(B.cuisine_business_counts(fx["business"]))


def test_weekdays_and_votes(fx):
    assert [tuple(r) for r in R.reviews_per_weekday(fx["review"]).collect()] == [
        ("Monday", 1), ("Wednesday", 1), ("Thursday", 2), ("Sunday", 1)]
    assert [tuple(r) for r in R.review_vote_counts(fx["review"]).collect()] == [(2, 1, 1)]


def test_elite_ratios(fx):
    assert rows(U.elite_ratio_per_year(fx["users"])) == [(2018, 0.0), (2019, 1.0), (2020, 0.3333), (2021, 0.3333)]
    assert rows(U.elite_share_per_year(fx["users"])) == [(2018, 0.0), (2019, 0.5), (2020, 0.25), (2021, 0.25)]


def test_silent_users(fx):
    assert rows(U.silent_users_per_year(fx["users"], fx["review"])) == [
        (2018, 2, 1, 1, 0.5), (2020, 4, 2, 2, 0.5)]


def test_yearly_activity(fx):
    got = rows(U.yearly_activity(fx["users"], fx["review"], fx["tip"], fx["checkin"]))
    assert got == [(2018, 2, 1, 0, 0, 0), (2019, 0, 1, 1, 1, 1), (2020, 2, 2, 1, 0, 3), (2021, 0, 1, 1, 0, 0)]


def test_checkins(fx):
    assert rows(C.city_checkin_ranking(fx["checkin"], fx["business"])) == [("Alpha", 2), ("Beta", 1)]
    assert rows(C.checkins_per_hour(fx["checkin"])) == [(0, 1), (9, 2), (23, 1)]


def test_words(fx):
    got = [tuple(r) for r in T.top_words(fx["review"]).collect()]
    assert got == [("great", 3), ("noodles", 2), ("dont", 1), ("know", 1), ("tea", 1), ("wow", 1)]
    assert rows(T.word_pairs(fx["review"], min_count=2)) == [("great", "noodles", 2)]


def test_recommend_nearby(fx):
    got = [(r.business_id, round(r.total_score, 6)) for r in
           G.recommend_nearby(fx["business"], fx["review"], 36.0, -87.0).collect()]
    assert got == [("b1", 3.6), ("b2", 3.35)]


def test_competitors_of_b1(fx):
    targets = fx["business"].filter("business_id = 'b1'")
    got = [(r.business_id, round(r.distance_km, 3)) for r in
           CP.find_competitors(fx["business"], targets).orderBy("distance_km").collect()]
    assert got == [("b2", 11.119), ("b3", 17.992)]
    stats = rows(CP.competitor_attribute_stats(fx["business"], targets))
    assert stats == [("b1", "DriveThru", 1, 0.5), ("b1", "WiFi", 1, 0.5)]
    gap = rows(CP.competitor_gap(fx["business"], targets))
    assert gap == [("b1", "DriveThru", False), ("b1", "RestaurantsPriceRange:2", True), ("b1", "WiFi", True)]


def test_attribute_rows(fx):
    got = rows(A.business_attributes(fx["business"]))
    assert ("b1", "WiFi", "free") in got and ("b1", "RestaurantsPriceRange2", "2") in got
    assert ("b2", "DriveThru", "false") in got
    assert not [r for r in got if r[0] in ("b3", "b4", "b5")]
