"""A check of the base tables against the keys, references and formats that the other jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import parse_time
from storelens.operators.sqlparts import ts
from storelens.sources.sinks import publish

# What is checked in which column: the ids that must be unique, the references, the dates and the stars.
UNIQUE_IDS = {"review": "review_id", "checkin": "business_id"}
REFERENCES = {"review": ("user", "business"), "tip": ("user", "business"), "checkin": ("business",)}
DATES = {"review": "date", "tip": "date", "users": "yelping_since"}
STARS = ("review", "business")


def _rules(tables: Mapping[str, DataFrame], name: str) -> tuple[DataFrame, dict[str, Column]]:
    """The table with a mark for each kind of bad id, and the condition of every rule it can break.

    Ids are counted and compared apart from the rows, which then meet only the bad ones.
    """
    rows, rules = tables[name], {}

    def marked(bad: DataFrame, column: str, rule: str) -> DataFrame:
        ids = bad.select(F.col(column).alias(f"_{rule}"))
        rules[rule] = F.col(column).isNull() | F.col(f"_{rule}").isNotNull()
        return rows.join(ids, F.col(column) == F.col(f"_{rule}"), "left")

    if name in UNIQUE_IDS:
        key = UNIQUE_IDS[name]
        rows = marked(tables[name].groupBy(key).agg(F.count("*").alias("n")).filter("n > 1"), key, "repeated_id")
        rules["repeated_id"] = F.col("_repeated_id").isNotNull()
    for kind in REFERENCES.get(name, ()):
        key, known = f"{kind}_id", tables["users" if kind == "user" else kind]
        rows = marked(tables[name].select(key).distinct().join(known.select(key), key, "left_anti"), key, f"unknown_{kind}")
    if name in DATES:
        rules["bad_date"] = parse_time(DATES[name]).isNull()
    if name in STARS:
        rules["bad_stars"] = F.coalesce(~F.col("stars").between(1, 5), F.lit(True))
    return rows, rules


def audit_base_tables(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """``table, rule, rows``: how many rows of each table break each rule, zero included.

    Every such row is published once under ``target`` as ``table, rules, row``,
    the row as a JSON object.  The tables themselves stay as they are.
    """
    parts, listed = [], []
    for name in ("review", "business", "users", "tip", "checkin"):
        rows, rules = _rules(tables, name)
        broken = F.array_compact(F.array(*(F.when(c, F.lit(r)) for r, c in rules.items())))
        row = F.to_json(F.struct(*tables[name].columns), {"ignoreNullFields": "false"})
        parts.append(rows.select(F.lit(name).alias("table"), broken.alias("rules"), row.alias("row")).filter(F.size("rules") > 0))
        listed += [(name, r) for r in rules]
    bad, _ = publish(reduce(DataFrame.unionByName, parts), target)
    counts = bad.select("table", F.explode("rules").alias("rule")).groupBy("table", "rule").agg(F.count("*").alias("n"))
    every = bad.sparkSession.createDataFrame(listed, "table string, rule string")
    return every.join(counts, ["table", "rule"], "left").select("table", "rule", F.coalesce("n", F.lit(0).cast("long")).alias("rows"))


def _count_sql(table: str, rule: str, condition: str) -> str:
    return f"SELECT '{table}' AS \"table\", '{rule}' AS rule, count(*) AS rows FROM {table} t WHERE {condition}"


AUDIT_BASE_TABLES_SQL = " UNION ALL ".join([
    *(_count_sql(t, "repeated_id", f"{k} IN (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)") for t, k in UNIQUE_IDS.items()),
    *(_count_sql(t, "unknown_user", "NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = t.user_id)") for t in ("review", "tip")),
    *(_count_sql(t, "unknown_business", "NOT EXISTS (SELECT 1 FROM business b WHERE b.business_id = t.business_id)") for t in REFERENCES),
    *(_count_sql(t, "bad_date", f"{ts(c)} IS NULL") for t, c in DATES.items()),
    *(_count_sql(t, "bad_stars", "(stars BETWEEN 1 AND 5) IS NOT TRUE") for t in STARS),
])
