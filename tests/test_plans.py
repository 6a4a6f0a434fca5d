"""Plan shape: no Python evaluation, no cartesian products, and early aggregation."""

import pytest

from storelens.plans import jobs
from tests.compare import data_dir

LAZY_JOBS = [
    "top_business_names", "top_cities", "top_states", "top_name_ratings", "top_rated_cities",
    "five_star_leaders", "top_five_star_businesses", "top_categories", "business_category_counts",
    "category_rating_stats", "cuisine_flags", "cuisine_business_counts", "cuisine_review_totals", "cuisine_rating_bands",
    "cuisine_businesses", "sort_businesses", "filter_businesses", "recommend_reviews", "recommend_friends",
    "approx_distinct_reviewers_per_year", "businesses_with_distance", "nearest_businesses",
    "recommend_nearby", "find_competitors", "business_attributes", "attribute_paths",
    "competitor_attribute_stats", "competitor_price_mode", "competitor_gap", "business_profile",
    "typed_business", "typed_reviews", "typed_users", "typed_tips", "table_overview",
    "reviews_per_year", "rating_distribution", "reviews_per_weekday", "review_vote_counts",
    "reviewer_leaderboard", "tips_per_year", "new_users_per_year", "top_reviewers", "top_users_by_fans",
    "review_tokens", "top_words", "top_positive_words", "top_negative_words", "pos_word_counts",
    "word_cloud_counts", "word_pairs", "word_graph_nodes", "word_graph_undirected_edges",
    "user_year_status", "elite_ratio_per_year", "elite_share_per_year", "silent_users_per_year",
    "yearly_activity", "checkin_events", "business_checkin_ranking", "city_checkin_ranking",
    "checkins_per_hour", "checkins_per_year",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_cartesian(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, f"{name} plans {bad}"


def test_top_k_is_partial(spark):
    p = plan(jobs.top_categories(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in p


def test_counts_before_join(spark):
    p = plan(jobs.five_star_leaders(spark, data_dir("sf0.01")))
    assert p.find("partial_count") > -1


def test_per_user_top_n_is_trimmed_map_side(spark):
    p = jobs.recommend_reviews(spark, data_dir("sf0.01"))._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in p


def test_scan_prunes_columns(spark):
    p = plan(jobs.top_cities(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<city:string>" in p
