"""Scans of the base tables.

A table is addressed either by a catalog name or by a Parquet path; a folder
holding one ``<name>.parquet`` per table can be opened as a whole.  Scans are
lazy, so Spark prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The five base tables of the review data, plus the raw exports and the word lexicon.
BASE_TABLES = ("business", "review", "users", "checkin", "tip")
RAW_EXPORTS = ("review_feed", "user_feed")
LEXICON = "lexicon"


def load_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Scan a catalog table by name, or a Parquet dataset by path."""
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        return spark.read.parquet(name_or_path)
    return spark.read.table(name_or_path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder, scanned on first use.

    ``Tables(spark, folder).review`` is ``spark.read.parquet(folder + "/review.parquet")``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_folder_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over as many tasks as the setting ``spark.storelens.spread`` says; unchanged without it.

    For small tables stored as one row group, whose scan is a single task, on a
    machine with many cores.  Large tables have many splits and need no setting.
    """
    tasks = df.sparkSession.conf.get("spark.storelens.spread", None)
    return df.repartition(int(tasks)) if tasks else df
