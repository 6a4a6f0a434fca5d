"""Every job with reference SQL matches DuckDB on the sf0.01 tables and on the odd tables."""

import pytest

from storelens.operators import audit as AU
from storelens.operators import business as B
from storelens.operators import checkins as C
from storelens.operators import competitors as CP
from storelens.operators import geo as G
from storelens.operators import keywords as K
from storelens.operators import recommend as RC
from storelens.operators import reviews as R
from storelens.operators import text as T
from storelens.operators import typed as TY
from storelens.operators import users as U
from storelens.plans import jobs
from tests.compare import assert_same, data_dir, duck

CASES = {
    "top_business_names": B.TOP_BUSINESS_NAMES_SQL,
    "top_cities": B.TOP_CITIES_SQL,
    "top_states": B.TOP_STATES_SQL,
    "top_name_ratings": B.TOP_NAME_RATINGS_SQL,
    "top_rated_cities": B.TOP_RATED_CITIES_SQL,
    "five_star_leaders": B.FIVE_STAR_LEADERS_SQL,
    "top_five_star_businesses": B.TOP_FIVE_STAR_BUSINESSES_SQL,
    "top_categories": B.TOP_CATEGORIES_SQL,
    "business_category_counts": B.BUSINESS_CATEGORY_COUNTS_SQL,
    "category_rating_stats": B.CATEGORY_RATING_STATS_SQL,
    "cuisine_flags": B.CUISINE_FLAGS_SQL,
    "cuisine_business_counts": B.CUISINE_BUSINESS_COUNTS_SQL,
    "cuisine_review_totals": B.CUISINE_REVIEW_TOTALS_SQL,
    "cuisine_rating_bands": B.CUISINE_RATING_BANDS_SQL,
    "cuisine_businesses": B.CUISINE_BUSINESSES_SQL,
    "sort_businesses": B.SORT_BUSINESSES_SQL,
    "recommend_reviews": RC.RECOMMEND_REVIEWS_SQL,
    "recommend_friends": RC.RECOMMEND_FRIENDS_SQL,
    "businesses_with_distance": G.BUSINESSES_WITH_DISTANCE_SQL,
    "nearest_businesses": G.NEAREST_BUSINESSES_SQL,
    "recommend_nearby": G.RECOMMEND_NEARBY_SQL,
    "find_competitors": CP.FIND_COMPETITORS_SQL,
    "reviews_per_year": R.REVIEWS_PER_YEAR_SQL,
    "rating_distribution": R.RATING_DISTRIBUTION_SQL,
    "reviews_per_weekday": R.REVIEWS_PER_WEEKDAY_SQL,
    "review_vote_counts": R.REVIEW_VOTE_COUNTS_SQL,
    "reviewer_leaderboard": R.REVIEWER_LEADERBOARD_SQL,
    "tips_per_year": R.TIPS_PER_YEAR_SQL,
    "new_users_per_year": U.NEW_USERS_PER_YEAR_SQL,
    "top_reviewers": U.TOP_REVIEWERS_SQL,
    "top_users_by_fans": U.TOP_USERS_BY_FANS_SQL,
    "review_tokens": T.REVIEW_TOKENS_SQL,
    "top_words": T.TOP_WORDS_SQL,
    "top_positive_words": T.TOP_POSITIVE_WORDS_SQL,
    "top_negative_words": T.TOP_NEGATIVE_WORDS_SQL,
    "pos_word_counts": T.POS_WORD_COUNTS_SQL,
    "word_pairs": T.WORD_PAIRS_SQL,
    "word_graph_nodes": T.WORD_GRAPH_NODES_SQL,
    "word_graph_undirected_edges": T.WORD_GRAPH_UNDIRECTED_EDGES_SQL,
    "user_year_status": U.USER_YEAR_STATUS_SQL,
    "elite_ratio_per_year": U.ELITE_RATIO_PER_YEAR_SQL,
    "elite_share_per_year": U.ELITE_SHARE_PER_YEAR_SQL,
    "silent_users_per_year": U.SILENT_USERS_PER_YEAR_SQL,
    "yearly_activity": U.YEARLY_ACTIVITY_SQL,
    "checkin_events": C.CHECKIN_EVENTS_SQL,
    "business_checkin_ranking": C.BUSINESS_CHECKIN_RANKING_SQL,
    "city_checkin_ranking": C.CITY_CHECKIN_RANKING_SQL,
    "checkins_per_hour": C.CHECKINS_PER_HOUR_SQL,
    "checkins_per_year": C.CHECKINS_PER_YEAR_SQL,
    "typed_reviews": TY.TYPED_REVIEWS_SQL,
    "typed_tips": TY.TYPED_TIPS_SQL,
    "audit_base_tables": AU.AUDIT_BASE_TABLES_SQL,
    "business_keywords": K.BUSINESS_KEYWORDS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, d), duck(d), CASES[name])
