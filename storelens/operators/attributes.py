"""Business attribute text as data: top-level key/value rows and dotted leaf paths.

Attribute text is JSON-like but often Python-flavoured: single quotes,
``u'...'`` string prefixes and bare ``True``/``False``/``None``.  It is parsed
with Spark's JSON reader into ``map<string,string>`` (which accepts single
quotes); a repeated key keeps its last value.  Text that fails is parsed once
more with Python's bare words rewritten; text that still fails (truncated)
yields nothing.  No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import as_col, trim_ws
from storelens.functions.parsing import bound, last_of_each_key, replace_unquoted

# Text meaning "no attributes at all", compared in lower case after trimming.
EMPTY_ATTRIBUTE_TEXTS = ("", "null", "none")
# An object that is read after the text's own, to see that nothing else stands between them.
END = "end of attributes"
# Stands around a number while it is read as text, so that its digits stay as written.
NUMBER_MARK = "\u2060"
_NUMBER = r"(?<![\w.+-])(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}\]])"


def _json_words(text: Column) -> Column:
    """Python's bare words as JSON's: ``u'x'`` -> ``'x'``, ``True`` -> ``true``; quoted text stays."""
    out = replace_unquoted(text, r"""\bu(?=['"])""", "")
    for word, json_word in (("True", "true"), ("False", "false"), ("None", "null")):
        out = replace_unquoted(out, rf"\b{word}\b", json_word)
    return out


def parse_object(text: str | Column) -> Column:
    """Raw ``map<string,string>`` of an object text; NULL when it is not one object and nothing else.

    Values are string contents, numbers as written, ``true``/``false``, NULL for
    ``null``/``None``, and nested objects or lists as compact JSON text.
    """
    text = as_col(text)
    marked = F.when(text.rlike(r"[:\[,]\s*-?[0-9]"), replace_unquoted(text, _NUMBER, f'"{NUMBER_MARK}$2{NUMBER_MARK}"')).otherwise(text)

    def read(text: Column) -> Column:
        objects = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":""}}]')), "array<map<string,string>>", {"allowNonNumericNumbers": "false"})
        return bound(objects, lambda o: F.when((F.size(o) == 2) & F.map_contains_key(o[1], END), o[0]))

    def plain(value: Column) -> Column:
        return F.regexp_replace(value, f'^{NUMBER_MARK}|{NUMBER_MARK}$|"{NUMBER_MARK}|{NUMBER_MARK}"', "")

    parsed = bound(marked, lambda t: F.coalesce(read(t), read(_json_words(t))))
    return F.when(text.rlike(r"^\s*\{"), F.transform_values(last_of_each_key(parsed), lambda k, v: plain(v)))


def normalize_value(v: str | Column) -> Column:
    """Attribute value as reported: ``u'x'``/``'x'`` unwrapped, ``True``/``False`` lower-cased, ``None`` NULL."""
    v = as_col(v)
    inner = (
        F.when(v.rlike(r"(?s)^u'.*'$"), v.substr(F.lit(3), F.length(v) - 3))
        .when(v.rlike(r"(?s)^'.*'$"), v.substr(F.lit(2), F.length(v) - 2))
        .otherwise(v)
    )
    return (
        F.when(inner == "None", F.lit(None).cast("string"))
        .when(inner == "True", F.lit("true"))
        .when(inner == "False", F.lit("false"))
        .otherwise(inner)
    )


def raw_attribute_map(attributes: str | Column) -> Column:
    """Parsed, un-normalized attribute map; NULL for NULL, empty, ``null``/``none`` or unparsable text."""
    a = as_col(attributes)
    blank = F.lower(trim_ws(a)).isin(*EMPTY_ATTRIBUTE_TEXTS)
    return F.when(a.isNotNull() & ~blank, parse_object(a))


def attribute_map(attributes: str | Column) -> Column:
    """Attribute map with values normalized as in :func:`business_attributes`."""
    return F.transform_values(raw_attribute_map(attributes), lambda k, v: normalize_value(v))


def business_attributes(business: DataFrame) -> DataFrame:
    """One row per business and top-level attribute key: ``business_id, attribute, value``.

    Keys are kept exactly; a repeated key keeps its last value.
    """
    return business.select(
        "business_id",
        F.explode_outer(raw_attribute_map("attributes")).alias("attribute", "raw"),
    ).filter(F.col("attribute").isNotNull()).select(
        "business_id", "attribute", normalize_value("raw").alias("value")
    )


def attribute_paths(business: DataFrame, max_depth: int = 3) -> DataFrame:
    """Nested attributes flattened to dotted leaf paths: ``business_id, attribute_path, value``.

    A value that is an object, or a string that parses as one, is opened and
    each of its keys extends the path, down to ``max_depth`` levels; deeper
    objects stay leaves with their text.  Lists are leaves and empty objects
    give no rows.  Each level is one ``explode`` of an array that holds either
    the row itself (a leaf) or its children, so the plan has no branches.
    """
    rows = business.select(
        "business_id",
        F.explode_outer(raw_attribute_map("attributes")).alias("attribute_path", "raw"),
    ).filter(F.col("attribute_path").isNotNull())
    for _ in range(max_depth - 1):
        child = F.when(F.col("raw").rlike(r"^\s*\{"), parse_object("raw"))
        here = F.array(F.struct(F.col("attribute_path").alias("p"), F.col("raw").alias("r")))
        below = F.transform(
            F.map_entries(child),
            lambda e: F.struct(
                F.concat(F.col("attribute_path"), F.lit("."), e["key"]).alias("p"),
                e["value"].alias("r"),
            ),
        )
        rows = rows.select(
            "business_id", F.explode_outer(F.when(child.isNull(), here).otherwise(below)).alias("e")
        ).filter(F.col("e").isNotNull()).select("business_id", F.col("e.p").alias("attribute_path"), F.col("e.r").alias("raw"))
    return rows.select("business_id", "attribute_path", normalize_value("raw").alias("value"))
