"""Ingestion of the raw JSON-lines exports into typed tables.

Lines are parsed with ``from_json`` against an explicit field list, never by
schema inference, so a malformed line cannot change the table's schema: it
becomes a row of NULLs.  All fields are read as text, with a mark that tells
strings from other JSON values, and converted with ``try_cast`` under explicit
rules, since some change their JSON type between exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from storelens.functions import parse_date_prefix
from storelens.functions.parsing import bound
from storelens.sources.sinks import publish

LINE_COLUMN = "json_body"

# Fields of a review line, in export order.
REVIEW_COLUMNS = (
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date",
)

# The 22 fields of a user line, in export order.
USER_STRING_FIELDS = ("user_id", "name", "yelping_since", "friends", "elite")
COMPLIMENT_KINDS = (
    "hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos",
)
USER_COLUMNS = (
    "user_id", "name", "review_count", "yelping_since", "friends", "useful", "funny", "cool",
    "fans", "elite", "average_stars",
) + tuple(f"compliment_{k}" for k in COMPLIMENT_KINDS)
_INTEGER_TEXT = r"^-?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


# Before every quoted text of a line while it is read, so that texts can be told from numbers, lists and objects.
TEXT_MARK = "~"
# A field of an object that is read after the line's own, to see that nothing else stands between them.
END = "end of line"


def _record(line: Column, fields: tuple[str, ...]) -> Column:
    """The line's fields as text, strings with a mark before them; NULL unless the line is one JSON object in double quotes."""
    marked = F.regexp_replace(line, r'(?s)"((?:[^"\\]++|\\.)*+)"', rf'"{TEXT_MARK}$1"')
    schema = ArrayType(StructType([StructField(TEXT_MARK + f, StringType()) for f in (*fields, END)]))
    records = F.from_json(F.concat(F.lit("["), marked, F.lit(f',{{"{TEXT_MARK}{END}":1}}]')), schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(line.rlike(r"^\s*\{"), bound(records, lambda r: F.when((F.size(r) == 2) & (r[1][TEXT_MARK + END] == "1"), r[0])))


def _text(record: Column, field: str) -> Column:
    """A field that the line writes as a JSON string; NULL if it has another type."""
    value = record[TEXT_MARK + field]
    return F.when(value.startswith(TEXT_MARK), value.substr(F.lit(2), F.length(value)))


def _number(record: Column, field: str, form: str, kind: str, text_too: bool) -> Column:
    """A field that the line writes as a number of some ``form``, or with ``text_too`` as a text of that form."""
    value = record[TEXT_MARK + field]
    value = F.coalesce(_text(record, field), value) if text_too else value
    return F.when(value.rlike(form), value.try_cast(kind))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines export as one ``json_body`` text column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", LINE_COLUMN)


def parse_review_lines(lines: DataFrame, line_col: str = LINE_COLUMN, keep_line: bool = False) -> DataFrame:
    """Typed review rows of raw lines: one row per line, all NULL for a line that is not an object.

    ``text`` has each CR and each LF replaced by one space; ``stars`` accepts a
    number or numeric text; ``review_date`` is the date in the first ten
    characters of ``date``.  ``keep_line`` adds the raw line as ``_line``.
    """
    r, date = F.col("_record"), _text(F.col("_record"), "date")
    return lines.select(F.col(line_col).alias("_line"), _record(F.col(line_col), REVIEW_COLUMNS).alias("_record")).select(
        *(_text(r, c).alias(c) for c in ("review_id", "user_id", "business_id")),
        _number(r, "stars", _DECIMAL_TEXT, "double", text_too=True).alias("stars"),
        *(_number(r, c, _INTEGER_TEXT, "bigint", text_too=False).alias(c) for c in ("useful", "funny", "cool")),
        F.translate(_text(r, "text"), "\r\n", "  ").alias("text"),
        date.alias("date"),
        parse_date_prefix(date).alias("review_date"),
        *(["_line"] if keep_line else []),
    )


def parse_user_lines(lines: DataFrame, line_col: str = LINE_COLUMN, keep_line: bool = False) -> DataFrame:
    """Typed user rows of raw lines, 22 unprefixed columns; all NULL for a line that is not an object.

    Count fields take a JSON integer or text holding only an integer;
    ``average_stars`` takes a number or numeric text.
    """
    def typed(field: str) -> Column:
        if field in USER_STRING_FIELDS:
            return _text(F.col("_record"), field)
        form, kind = (_DECIMAL_TEXT, "double") if field == "average_stars" else (_INTEGER_TEXT, "bigint")
        return _number(F.col("_record"), field, form, kind, text_too=True)

    return lines.select(F.col(line_col).alias("_line"), _record(F.col(line_col), USER_COLUMNS).alias("_record")).select(
        *(typed(c).alias(c) for c in USER_COLUMNS), *(["_line"] if keep_line else []))


def ingest_review_lines(lines: DataFrame, target: str) -> tuple[DataFrame, int]:
    """Parse review lines and publish them as the new contents of the table at ``target``.

    Returns the published table and the number of rows written.
    """
    return publish(parse_review_lines(lines), target)


def ingest_user_lines(lines: DataFrame, target: str) -> tuple[DataFrame, int]:
    """Parse user lines and publish them, as Parquet, as the new contents of ``target``."""
    return publish(parse_user_lines(lines), target)


def ingest_json(
    spark: SparkSession, path: str, table: str, location: str | None = None, schema: str | None = None
) -> DataFrame:
    """Read JSON-lines files (schema inferred unless given) and overwrite a catalog table.

    ``location`` stores the table's files at that path instead of the
    warehouse folder.  Returns the table as now stored.
    """
    reader = spark.read.schema(schema) if schema else spark.read.option("samplingRatio", 1.0)
    df = reader.json(path)
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return spark.read.table(table)
