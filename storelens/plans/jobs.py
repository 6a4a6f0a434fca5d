"""One entry point per job: ``job(spark, folder)`` reads the tables it needs from ``folder``.

``folder`` holds one ``<table>.parquet`` per table (``business``, ``review``,
``users``, ``checkin``, ``tip``, ``review_feed``, ``user_feed``, ``lexicon``).
Jobs that write do so inside the session's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back: stored tables, exports and reports have one
place for each input folder, where a new version replaces the last; merges and the
stream use a new folder on each run.  Everything else returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import activity as AC
from storelens.operators import attributes as A
from storelens.operators import audit as AU
from storelens.operators import business as B
from storelens.operators import category_sets as CS
from storelens.operators import checkins as C
from storelens.operators import communities as CM
from storelens.operators import competitors as CP
from storelens.operators import districts as DI
from storelens.operators import duplicates as D
from storelens.operators import geo as G
from storelens.operators import hours as H
from storelens.operators import influence as IN
from storelens.operators import keywords as K
from storelens.operators import merge as M
from storelens.operators import profiles as P
from storelens.operators import rating_model as RM
from storelens.operators import rating_periods as PE
from storelens.operators import recommend as RC
from storelens.operators import reviewer_sketches as RS
from storelens.operators import reviews as R
from storelens.operators import star_prediction as SP
from storelens.operators import text as T
from storelens.operators import themes as TH
from storelens.operators import typed as TY
from storelens.operators import users as U
from storelens.plans import reports as RP
from storelens.session import published_dir, work_dir
from storelens.sources import ingest as I
from storelens.sources.sinks import export_json, latest_paths
from storelens.sources.tables import Tables, table_path
from storelens.streaming import business_checkins as SC
from storelens.streaming import review_feed as S


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# --- businesses and categories
def top_business_names(spark, folder): return B.top_business_names(_t(spark, folder).business)
def top_cities(spark, folder): return B.top_cities(_t(spark, folder).business)
def top_states(spark, folder): return B.top_states(_t(spark, folder).business)
def top_name_ratings(spark, folder): return B.top_name_ratings(_t(spark, folder).business)
def top_rated_cities(spark, folder): return B.top_rated_cities(_t(spark, folder).business)


def five_star_leaders(spark, folder):
    t = _t(spark, folder)
    return B.five_star_leaders(t.business, t.review)


def top_five_star_businesses(spark, folder):
    t = _t(spark, folder)
    return B.top_five_star_businesses(t.review, t.business)


def top_categories(spark, folder): return B.top_categories(_t(spark, folder).business)
def category_rating_stats(spark, folder): return B.category_rating_stats(_t(spark, folder).business)
def business_category_counts(spark, folder): return B.business_category_counts(_t(spark, folder).business)
def cuisine_flags(spark, folder): return B.cuisine_flags(_t(spark, folder).business)
def cuisine_business_counts(spark, folder): return B.cuisine_business_counts(_t(spark, folder).business)
def cuisine_review_totals(spark, folder): return B.cuisine_review_totals(_t(spark, folder).business)
def cuisine_rating_bands(spark, folder): return B.cuisine_rating_bands(_t(spark, folder).business)
def cuisine_businesses(spark, folder): return B.cuisine_businesses(_t(spark, folder).business)
def sort_businesses(spark, folder): return B.sort_businesses(_t(spark, folder).business)
def filter_businesses(spark, folder): return B.filter_businesses(_t(spark, folder).business)


# --- reviews and tips
def reviews_per_year(spark, folder): return R.reviews_per_year(_t(spark, folder).review)
def rating_distribution(spark, folder): return R.rating_distribution(_t(spark, folder).review)
def reviews_per_weekday(spark, folder): return R.reviews_per_weekday(_t(spark, folder).review)
def review_vote_counts(spark, folder): return R.review_vote_counts(_t(spark, folder).review)


def reviewer_leaderboard(spark, folder):
    t = _t(spark, folder)
    return R.reviewer_leaderboard(t.review, t.users)


def tips_per_year(spark, folder): return R.tips_per_year(_t(spark, folder).tip)


def approx_distinct_reviewers_per_year(spark, folder):
    return R.approx_distinct_reviewers_per_year(_t(spark, folder).review)


# --- users
def new_users_per_year(spark, folder): return U.new_users_per_year(_t(spark, folder).users)
def top_reviewers(spark, folder): return U.top_reviewers(_t(spark, folder).users)
def top_users_by_fans(spark, folder): return U.top_users_by_fans(_t(spark, folder).users)
def user_year_status(spark, folder): return U.user_year_status(_t(spark, folder).users)
def elite_ratio_per_year(spark, folder): return U.elite_ratio_per_year(_t(spark, folder).users)
def elite_share_per_year(spark, folder): return U.elite_share_per_year(_t(spark, folder).users)


def silent_users_per_year(spark, folder):
    t = _t(spark, folder)
    return U.silent_users_per_year(t.users, t.review)


def yearly_activity(spark, folder):
    t = _t(spark, folder)
    return U.yearly_activity(t.users, t.review, t.tip, t.checkin)


# --- check-ins
def checkin_events(spark, folder): return C.checkin_events(_t(spark, folder).checkin)


def business_checkin_ranking(spark, folder):
    t = _t(spark, folder)
    return C.business_checkin_ranking(t.checkin, t.business)


def city_checkin_ranking(spark, folder):
    t = _t(spark, folder)
    return C.city_checkin_ranking(t.checkin, t.business)


def checkins_per_hour(spark, folder): return C.checkins_per_hour(_t(spark, folder).checkin)
def checkins_per_year(spark, folder): return C.checkins_per_year(_t(spark, folder).checkin)


# --- review text
def review_tokens(spark, folder): return T.review_tokens(_t(spark, folder).review)
def top_words(spark, folder): return T.top_words(_t(spark, folder).review)
def top_positive_words(spark, folder): return T.top_positive_words(_t(spark, folder).review)
def top_negative_words(spark, folder): return T.top_negative_words(_t(spark, folder).review)


def pos_word_counts(spark, folder):
    t = _t(spark, folder)
    return T.pos_word_counts(t.review, t.lexicon)


def word_cloud_counts(spark, folder):
    t = _t(spark, folder)
    return T.word_cloud_counts(t.review, t.lexicon)


def word_pairs(spark, folder): return T.word_pairs(_t(spark, folder).review)
def word_graph_nodes(spark, folder): return T.word_graph_nodes(T.word_pairs(_t(spark, folder).review))


def word_graph_undirected_edges(spark, folder):
    return T.word_graph_undirected_edges(T.word_pairs(_t(spark, folder).review))


# --- location, competitors, profiles
def businesses_with_distance(spark, folder): return G.businesses_with_distance(_t(spark, folder).business)
def nearest_businesses(spark, folder): return G.nearest_businesses(_t(spark, folder).business)


def recommend_nearby(spark, folder):
    t = _t(spark, folder)
    return G.recommend_nearby(t.business, t.review)


def find_competitors(spark, folder): return CP.find_competitors(_t(spark, folder).business)
def business_attributes(spark, folder): return A.business_attributes(_t(spark, folder).business)
def attribute_paths(spark, folder): return A.attribute_paths(_t(spark, folder).business)
def competitor_attribute_stats(spark, folder): return CP.competitor_attribute_stats(_t(spark, folder).business)
def competitor_price_mode(spark, folder): return CP.competitor_price_mode(_t(spark, folder).business)
def competitor_gap(spark, folder): return CP.competitor_gap(_t(spark, folder).business)


def business_profile(spark, folder):
    t = _t(spark, folder)
    return P.business_profile(t.business, t.review)


def recommend_reviews(spark, folder): return RC.recommend_reviews(_t(spark, folder).review)
def recommend_friends(spark, folder): return RC.recommend_friends(_t(spark, folder).users)


# --- typed layer
def typed_business(spark, folder): return TY.typed_business(_t(spark, folder).business)
def typed_reviews(spark, folder): return TY.typed_reviews(_t(spark, folder).review)
def typed_users(spark, folder): return TY.typed_users(_t(spark, folder).users)
def typed_tips(spark, folder): return TY.typed_tips(_t(spark, folder).tip)


# --- ingestion, merges, streaming, exports (these write under the shared folder)
def ingest_review_lines(spark, folder):
    table, _ = I.ingest_review_lines(_t(spark, folder).review_feed, published_dir(spark, "review_table", folder))
    return table


def ingest_user_lines(spark, folder):
    table, _ = I.ingest_user_lines(_t(spark, folder).user_feed, published_dir(spark, "users_table", folder))
    return table


def upsert_reviews_from_feed(spark, folder):
    t = _t(spark, folder)
    return M.merge_reviews_into(t.review, t.review_feed, work_dir(spark, "review_merged"))


def upsert_users_from_feed(spark, folder):
    t = _t(spark, folder)
    return M.merge_users_into(t.users, t.user_feed, work_dir(spark, "users_merged"))


def stream_review_feed_ingest(spark, folder):
    """Run the review-feed stream over the folder's export until it is drained, then read the table."""
    base = work_dir(spark, "review_stream")
    query = S.start_review_feed_stream(
        spark,
        # As a pattern, the path may be one file or a folder of them.
        source=table_path(folder, "review_feed").removesuffix("t") + "[t]",
        target=f"{base}/table",
        checkpoint=f"{base}/checkpoint",
        quarantine=f"{base}/quarantine",
        source_format="parquet",
        available_now=True,
    )
    query.awaitTermination()
    return S.current_reviews(spark, f"{base}/table")


def export_recommendations_json(spark, folder):
    t = _t(spark, folder)
    return export_json(G.recommend_nearby(t.business, t.review), published_dir(spark, "recommendations_json", folder))


def table_overview(spark, folder):
    t = _t(spark, folder)
    return RP.table_overview({n: t[n] for n in ("business", "review", "users", "checkin", "tip")})


def _refresh(group: str, spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    needed, _ = RP.REPORT_GROUPS[group]
    return RP.refresh_report(group, {n: t[n] for n in needed}, published_dir(spark, f"report_{group}", folder))


def refresh_business_report(spark, folder): return _refresh("business", spark, folder)
def refresh_checkin_report(spark, folder): return _refresh("checkin", spark, folder)
def refresh_user_report(spark, folder): return _refresh("user", spark, folder)
def refresh_score_report(spark, folder): return _refresh("score", spark, folder)
def refresh_review_report(spark, folder): return _refresh("review", spark, folder)
def refresh_wordcloud_report(spark, folder): return _refresh("wordcloud", spark, folder)
def refresh_restaurant_report(spark, folder): return _refresh("restaurant", spark, folder)
def refresh_yearly_report(spark, folder): return _refresh("yearly", spark, folder)
def refresh_overview_report(spark, folder): return _refresh("overview", spark, folder)


def read_report(spark, folder):
    """The newest published reports of all groups, long rankings cut to ten rows; refreshed first if never published."""
    parts = []
    for group in RP.REPORT_GROUPS:
        target = published_dir(spark, f"report_{group}", folder)
        if not latest_paths(spark, target):
            _refresh(group, spark, folder)
        parts.append(RP.report_rows(spark, target).select(F.lit(group).alias("report"), "result", "position", "row"))
    return reduce(DataFrame.unionByName, parts)


# --- opening hours, activity and rating checks
def business_hours_open_at(spark, folder): return H.business_hours_open_at(_t(spark, folder).business)


def tip_leaderboard(spark, folder):
    t = _t(spark, folder)
    return AC.tip_leaderboard(t.tip, t.users, t.business)


def reviewer_retention(spark, folder): return AC.reviewer_retention(_t(spark, folder).review)


def recompute_business_ratings(spark, folder):
    t = _t(spark, folder)
    return AC.recompute_business_ratings(t.business, t.review)


def user_profile(spark, folder):
    t = _t(spark, folder)
    return AC.user_profile(t.users, t.review, t.tip, t.business)


# --- checks, loading and learned scores
def audit_base_tables(spark, folder): return AU.audit_base_tables(_t(spark, folder), published_dir(spark, "quarantine", folder))


def load_exports_and_refresh_reports(spark, folder):
    return RP.load_exports_and_refresh(_t(spark, folder), published_dir(spark, "loaded_store", folder))


def predict_review_stars(spark, folder): return SP.predict_review_stars(_t(spark, folder).review)
def influential_users(spark, folder): return IN.influential_users(_t(spark, folder).users, work_dir(spark, "influence"))


def business_keywords(spark, folder):
    t = _t(spark, folder)
    return K.business_keywords(t.business, t.review)


# --- recommendations, periods, duplicates and combinations
def recommend_businesses(spark, folder):
    t = _t(spark, folder)
    return RM.recommend_businesses(t.review, t.business, t.users, work_dir(spark, "rating_model"))


def rating_periods(spark, folder): return PE.rating_periods(_t(spark, folder).review)
def duplicate_businesses(spark, folder): return D.duplicate_businesses(_t(spark, folder).business)
def category_combinations(spark, folder): return CS.category_combinations(_t(spark, folder).business)


def update_yearly_reviewers(spark, folder):
    """Store the yearly reviewers of the folder's reviews, then add its export to them."""
    t, target = _t(spark, folder), work_dir(spark, "yearly_reviewers")
    RS.store_yearly_reviewers(t.review, target)
    return RS.add_export(spark, t.review_feed, target)


def stream_business_checkins(spark, folder):
    """Count the folder's check-ins as a stream until all are counted, then read the counts."""
    base = work_dir(spark, "checkin_stream")
    source = table_path(folder, "checkin").removesuffix("t") + "[t]"  # as a pattern, it may be one file or a folder of them
    SC.start_checkin_stream(spark, source, f"{base}/counts", f"{base}/checkpoint", f"{base}/quarantine", available_now=True).awaitTermination()
    return SC.checkins_so_far(spark, f"{base}/counts")


# --- communities, districts and themes
def friend_communities(spark, folder): return CM.friend_communities(_t(spark, folder).users, work_dir(spark, "communities"))
def business_districts(spark, folder): return DI.business_districts(_t(spark, folder).business, work_dir(spark, "districts"))
def review_themes(spark, folder): return TH.review_themes(_t(spark, folder).review, work_dir(spark, "themes"))
