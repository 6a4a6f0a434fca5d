"""Parsing of the packed text fields found in the raw tables.

The raw tables store times as zone-less text, and lists (categories, friends,
elite years, check-in times) as comma-separated text.  These helpers turn them
into typed columns with one consistent set of rules:

* a time is accepted only when it is exactly ``yyyy-MM-dd HH:mm:ss`` or
  ``yyyy-MM-dd`` (midnight) and names a real calendar date and time;
* a list is split on every comma, each item is trimmed of white space and
  empty items are dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shapes accepted for a time: a date, optionally followed by a time of day.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Zone-less timestamp of ``c``, or NULL when it is not an exact, real time.

    The shape is checked with a regular expression first; ``try_cast`` then
    rejects impossible dates and times (February 30th, hour 24).  Local times
    that fall in a daylight-saving gap are kept as written, since
    ``timestamp_ntz`` carries no zone.
    """
    c = as_col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_date_prefix(c: str | Column) -> Column:
    """Date formed by the first ten characters of ``c`` when they are a real ``yyyy-MM-dd``."""
    head = F.substring(as_col(c), 1, 10)
    return F.when(head.rlike(DATE_PATTERN), head.try_cast("date"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it, even inside lambdas."""
    return F.transform(F.array(value), use)[0]


def last_of_each_key(m: Column) -> Column:
    """Map ``m`` with the last value of every repeated key; JSON text read as a map keeps them all."""
    def last(m: Column) -> Column:
        keys = F.map_keys(m)
        some = F.filter(F.map_entries(m), lambda e, i: i == F.size(keys) - F.array_position(F.reverse(keys), e["key"]))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), m).otherwise(F.map_from_entries(some))

    return bound(m, last)


# A text in double or single quotes.
QUOTED = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""


def replace_unquoted(text: Column, pattern: str, new: str) -> Column:
    """Every match of ``pattern`` outside quotes replaced with ``new``, in which the pattern's own groups count from 2."""
    return F.regexp_replace(text, rf"""(?s)\G((?:(?!{pattern})(?:{QUOTED}|[^"']))*+){pattern}""", f"$1{new}")


# One JSON object whose values are all strings, and nothing after it.
_JSON_TEXT = r'"(?:[^"\\]|\\.)*+"'
STRING_OBJECT_PATTERN = rf"(?s)^\s*\{{\s*(?:{_JSON_TEXT}\s*:\s*{_JSON_TEXT}\s*(?:,\s*(?=\")|(?=\}})))*+\}}\s*\z"


def opening_hours(c: str | Column) -> Column:
    """Day-to-text map of an ``hours`` text; NULL unless it is one JSON object of strings. A day named twice keeps its last text."""
    c = as_col(c)
    parsed = F.from_json(c, "map<string,string>", {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})
    return F.when(c.rlike(STRING_OBJECT_PATTERN), last_of_each_key(parsed))


def trim_ws(c: str | Column) -> Column:
    """``c`` without leading and trailing white space (space, tab, CR, LF, VT, FF)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def split_items_raw(c: str | Column) -> Column:
    """Comma-split items of ``c``, trimmed; may hold empty items; NULL stays NULL.

    Meant to be exploded and filtered on ``!= ''``.
    """
    return F.split(trim_ws(c), r"\s*,\s*")


def split_items(c: str | Column) -> Column:
    """Comma-split, trimmed, non-empty items of ``c`` in order; NULL gives ``[]``."""
    items = F.array_remove(split_items_raw(c), "")
    return F.coalesce(items, F.array().cast("array<string>"))


def elite_years(c: str | Column) -> Column:
    """Cleaned, sorted, distinct elite years of the packed ``elite`` text.

    White space is removed, the text is split on commas, an item that is exactly
    ``20`` is read as 2020, and empty or non-integer items are dropped.  NULL or
    empty text gives an empty array.
    """
    items = F.split(F.regexp_replace(as_col(c), r"\s+", ""), ",")
    items = F.transform(items, lambda x: F.when(x == "20", F.lit("2020")).otherwise(x))
    years = F.transform(
        F.filter(items, lambda x: x.rlike(r"^[+-]?[0-9]+$")),
        lambda x: x.try_cast("int"),
    )
    years = F.array_sort(F.array_distinct(F.filter(years, lambda x: x.isNotNull())))
    return F.coalesce(years, F.array().cast("array<int>"))
