"""Report groups: recompute a group of results and publish them together.

A refresh prunes each input to the columns the group needs, persists it so
every result reads it once, computes all results lazily, writes each to a new
version and commits the whole group with one append to the commit log (see
:mod:`storelens.sources.sinks`).  Until that commit, readers keep seeing the
previous refresh; a refresh that fails midway changes nothing they can read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import word_array
from storelens.operators import business as B
from storelens.operators import checkins as C
from storelens.operators import reviews as R
from storelens.operators import text as T
from storelens.operators import users as U
from storelens.operators.merge import upsert_parsed_reviews, upsert_parsed_users
from storelens.sources.ingest import parse_review_lines, parse_user_lines
from storelens.sources.sinks import commit, latest_paths, new_version, publish_group, write_version
from storelens.sources.tables import spread

# The only group whose results read review text itself; the review group reads word lists.
TEXT_GROUP = "wordcloud"

Inputs = Mapping[str, DataFrame]

# Columns each input table contributes to the reports; inputs are pruned to these before persisting.
REPORT_COLUMNS = {
    "business": ("business_id", "name", "city", "state", "stars", "review_count", "categories"),
    "review": ("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "date"),
    "users": ("user_id", "name", "review_count", "yelping_since", "fans", "elite"),
    "checkin": ("business_id", "date"),
    "tip": ("user_id", "date"),
    "lexicon": ("word", "tag"),
}


def _business_group(t: Inputs) -> dict[str, DataFrame]:
    return {
        "top_business_names": B.top_business_names(t["business"]),
        "top_cities": B.top_cities(t["business"]),
        "top_states": B.top_states(t["business"]),
        "top_name_ratings": B.top_name_ratings(t["business"]),
        "top_rated_cities": B.top_rated_cities(t["business"]),
        "five_star_leaders": B.five_star_leaders(t["business"], t["review"]),
        "reviews_per_year": R.reviews_per_year(t["review"]),
        "business_checkin_ranking": C.business_checkin_ranking(t["checkin"], t["business"]),
        "city_checkin_ranking": C.city_checkin_ranking(t["checkin"], t["business"]),
        "checkins_per_hour": C.checkins_per_hour(t["checkin"]),
        "checkins_per_year": C.checkins_per_year(t["checkin"]),
        "elite_ratio_per_year": U.elite_ratio_per_year(t["users"]),
    }


def _checkin_group(t: Inputs) -> dict[str, DataFrame]:
    return {
        "business_checkin_ranking": C.business_checkin_ranking(t["checkin"], t["business"]),
        "city_checkin_ranking": C.city_checkin_ranking(t["checkin"], t["business"]),
        "checkins_per_hour": C.checkins_per_hour(t["checkin"]),
        "checkins_per_year": C.checkins_per_year(t["checkin"]),
    }


def _user_group(t: Inputs) -> dict[str, DataFrame]:
    return {
        "new_users_per_year": U.new_users_per_year(t["users"]),
        "top_reviewers": U.top_reviewers(t["users"]),
        "top_users_by_fans": U.top_users_by_fans(t["users"]),
        "reviews_per_year": R.reviews_per_year(t["review"]),
        "silent_users_per_year": U.silent_users_per_year(t["users"], t["review"]),
        "tips_per_year": R.tips_per_year(t["tip"]),
    }


def _score_group(t: Inputs) -> dict[str, DataFrame]:
    return {
        "rating_distribution": R.rating_distribution(t["review"]),
        "reviews_per_weekday": R.reviews_per_weekday(t["review"]),
        "top_five_star_businesses": B.top_five_star_businesses(t["review"], t["business"]),
    }


def _review_group(t: Inputs) -> dict[str, DataFrame]:
    return {
        "reviews_per_year": R.reviews_per_year(t["review"]),
        "reviewer_leaderboard": R.reviewer_leaderboard(t["review"], t["users"]),
        "top_words": T.top_words_of_arrays(t["review_words"]),
        "word_graph_nodes": T.word_graph_nodes(t["word_pairs"]),
        "word_pairs": t["word_pairs"],
    }


def _wordcloud_group(t: Inputs) -> dict[str, DataFrame]:
    return {"word_cloud_counts": T.word_cloud_counts(t["review"], t["lexicon"])}


def _restaurant_group(t: Inputs) -> dict[str, DataFrame]:
    return {"top_categories": B.top_categories(t["business"])}


def _yearly_group(t: Inputs) -> dict[str, DataFrame]:
    return {"yearly_activity": U.yearly_activity(t["users"], t["review"], t["tip"], t["checkin"])}


def _overview_group(t: Inputs) -> dict[str, DataFrame]:
    return {
        "top_reviewers": U.top_reviewers(t["users"]),
        "top_users_by_fans": U.top_users_by_fans(t["users"]),
        "new_users_per_year": U.new_users_per_year(t["users"]),
        "reviews_per_year": R.reviews_per_year(t["review"]),
        "silent_users_per_year": U.silent_users_per_year(t["users"], t["review"]),
    }


# Each report group: the inputs it reads and the results it publishes.
REPORT_GROUPS: dict[str, tuple[tuple[str, ...], Callable[[Inputs], dict[str, DataFrame]]]] = {
    "business": (("business", "review", "users", "checkin"), _business_group),
    "checkin": (("business", "checkin"), _checkin_group),
    "user": (("users", "review", "tip"), _user_group),
    "score": (("review", "business"), _score_group),
    "review": (("review", "users"), _review_group),
    "wordcloud": (("review", "lexicon"), _wordcloud_group),
    "restaurant": (("business",), _restaurant_group),
    "yearly": (("users", "review", "tip", "checkin"), _yearly_group),
    "overview": (("users", "review"), _overview_group),
}


@contextmanager
def cached_inputs(tables: Inputs, needed: Iterable[str], review_text: bool = False, word_lists: bool = False) -> Iterator[dict[str, DataFrame]]:
    """The ``needed`` tables, cut to the columns that reports read and cached until the block ends.

    ``word_lists`` adds ``review_words`` and ``word_pairs``: texts are tokenised
    once for words and pairs, and pairs counted once for edges and nodes.
    """
    cached = {
        name: spread(tables[name].select(*REPORT_COLUMNS[name], *["text"] * (name == "review" and review_text))).persist(StorageLevel.MEMORY_AND_DISK)
        for name in needed
    }
    if word_lists:
        texts = spread(tables["review"].filter(F.col("text").isNotNull()).select("text"))
        cached["review_words"] = texts.select(word_array("text").alias("words")).persist(StorageLevel.MEMORY_AND_DISK)
        cached["word_pairs"] = T.pairs_of_arrays(cached["review_words"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for df in cached.values():  # fill the caches, so that the writes that follow side by side don't compute them twice
            df.count()
        yield cached
    finally:
        for df in cached.values():
            df.unpersist()


def refresh_report(group: str, tables: Inputs, target: str) -> DataFrame:
    """Recompute report ``group`` from ``tables`` and publish it under ``target``.

    Returns the manifest ``result, rows``.
    """
    needed, build = REPORT_GROUPS[group]
    with cached_inputs(tables, needed, review_text=group == TEXT_GROUP, word_lists=group == "review") as inputs:
        return publish_group(build(inputs), target).persist()


# The groups that are rebuilt after the exports are loaded; the word cloud has a job of its own.
LOADED_GROUPS = ("business", "checkin", "user", "score", "review", "restaurant", "yearly", "overview")


def load_exports_and_refresh(tables: Inputs, target: str) -> DataFrame:
    """Merge the exports into the review and user tables, rebuild the reports from them and publish all of it at once.

    Export lines that are not a JSON object or have no id are published beside
    them as ``rejected_reviews`` and ``rejected_users``.  Readers of ``target``
    see the last complete run until this one is complete.  Returns
    ``report, result, rows``; the merged tables and rejected lines are in report ``load``.
    """
    version = new_version()
    # The merges and the rejected lines read the same parsed exports.
    reviews = parse_review_lines(tables["review_feed"], keep_line=True).persist(StorageLevel.MEMORY_AND_DISK)
    users = parse_user_lines(tables["user_feed"], keep_line=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for parsed in (reviews, users):
            parsed.count()
        loaded = write_version({
            "review": upsert_parsed_reviews(tables["review"], reviews),
            "users": upsert_parsed_users(tables["users"], users),
            "rejected_reviews": reviews.filter("review_id IS NULL").select("_line"),
            "rejected_users": users.filter("user_id IS NULL").select("_line"),
        }, target, version)
    finally:
        reviews.unpersist()
        users.unpersist()
    spark = tables["review"].sparkSession
    merged = {name: spark.read.parquet(path) for _, name, path, _ in loaded if name in ("review", "users")}
    with cached_inputs({**{n: tables[n] for n in ("business", "checkin", "tip")}, **merged}, ("business", "review", "users", "checkin", "tip"), word_lists=True) as inputs:
        groups = {g: REPORT_GROUPS[g][1](inputs) for g in LOADED_GROUPS}
        # A result that several groups have is written once.
        reports = write_version({name: df for results in groups.values() for name, df in results.items()}, target, version)
    commit(spark, target, loaded + reports)
    rows = {name: n for _, name, _, n in reports}
    listed = [("load", name, n) for _, name, _, n in loaded] + [(g, name, rows[name]) for g, results in groups.items() for name in results]
    return spark.createDataFrame(listed, "report string, result string, rows bigint")


# Long rankings are cut to this many rows when read, in these orders.
READ_LIMIT = 10
# Numbering a table takes all of its rows to one task, so longer ones are read without positions.
NUMBERED_ROWS = 10_000
READ_ORDERS = {
    "business_checkin_ranking": (("total_checkins", "desc"), ("name", "asc_nulls_last"), ("city", "asc_nulls_last")),
    "city_checkin_ranking": (("total_checkins", "desc"), ("city", "asc_nulls_last")),
    "top_reviewers": (("review_count", "desc_nulls_last"), ("user_id", "asc")),
    "reviewer_leaderboard": (("review_counts", "desc"), ("user_id", "asc")),
}


def read_report(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The newest committed tables under ``target``, long rankings cut to ten rows in a fixed order."""
    out = {}
    for name, path in sorted(latest_paths(spark, target).items()):
        df = spark.read.parquet(path)
        if name in READ_ORDERS:
            df = df.orderBy(*[getattr(F, how)(c) for c, how in READ_ORDERS[name]]).limit(READ_LIMIT)
        out[name] = df
    return out


def report_rows(spark: SparkSession, target: str) -> DataFrame:
    """The tables of :func:`read_report` as rows: ``result, position, row``, each row as a JSON object.

    Tables without an order of their own are ordered by their columns.  Those of
    more than ``NUMBERED_ROWS`` rows are whole too, but their ``position`` is null.
    """
    parts = []
    for name, df in read_report(spark, target).items():
        order = [getattr(F, how)(c) for c, how in READ_ORDERS.get(name, [(c, "asc_nulls_last") for c in df.columns])]
        short = name in READ_ORDERS or df.count() <= NUMBERED_ROWS
        position = F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*order)) if short else F.lit(None).cast("int")
        parts.append(df.select(F.lit(name).alias("result"), position.alias("position"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")))
    return reduce(DataFrame.unionByName, parts)


def table_overview(tables: Inputs, names: tuple[str, ...] = ("business", "review", "users", "checkin", "tip")) -> DataFrame:
    """Row count of each base table: ``table, row_count`` (counts use Parquet metadata)."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
