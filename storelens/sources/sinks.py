"""Publishing results as versioned Parquet tables, and JSON export.

A result table lives in a folder ``root`` as immutable versions::

    root/versions/<version>/   one complete write per version
    root/_commits/             one small Parquet row per committed version

A version is committed by appending its row to ``_commits`` only after its
data write has finished, so a reader (which opens the newest committed
version) sees either the old or the new contents, never a partial write, and
a failed refresh leaves the previous version readable.  Several tables can be
committed together with one append, which makes a report group atomic.
Versions are never rewritten in place, so a retried task or a lost executor
cannot corrupt a published table.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
VERSIONS = "versions"
COMMIT_SCHEMA = "version string, result string, path string, rows bigint, committed_at timestamp"


def new_version() -> str:
    """A version name that sorts by creation time and is unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _version_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/{VERSIONS}/{version}" if name else f"{root.rstrip('/')}/{VERSIONS}/{version}"


def commit(spark: SparkSession, root: str, entries: list[tuple[str, str, str, int]]) -> None:
    """Make written versions the current ones, all at once."""
    rows = [(v, r, p, n) for v, r, p, n in entries]
    (
        spark.createDataFrame(rows, "version string, result string, path string, rows bigint")
        .withColumn("committed_at", F.current_timestamp())
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{root.rstrip('/')}/{COMMITS}")
    )


def write_version(
    results: Mapping[str, DataFrame], root: str, version: str, fmt: str = "parquet", parallel_writes: int = 8
) -> list[tuple[str, str, str, int]]:
    """Write every result under ``root/<name>`` as ``version``, which readers don't see before :func:`commit`.

    The writes are independent Spark jobs submitted from ``parallel_writes``
    threads, so small results share the cluster instead of queueing.  Returns
    ``version, name, path, rows`` per result; rows are counted in the written files.
    """
    if not results:
        raise ValueError("nothing to publish")

    def write(item):
        name, df = item
        path = _version_path(root, name, version)
        df.write.mode("errorifexists").format(fmt).save(path)
        reader = df.sparkSession.read.format(fmt)
        if fmt != "parquet":
            reader = reader.schema(df.schema)
        return version, name, path, reader.load(path).count()

    with ThreadPoolExecutor(max_workers=max(1, min(parallel_writes, len(results)))) as pool:
        return list(pool.map(write, results.items()))


def publish_group(
    results: Mapping[str, DataFrame], root: str, fmt: str = "parquet", parallel_writes: int = 8
) -> DataFrame:
    """Write every result as a new version under ``root/<name>``, then commit them all at once.

    Returns the manifest ``result, rows``.
    """
    entries = write_version(results, root, new_version(), fmt, parallel_writes)
    spark = next(iter(results.values())).sparkSession
    commit(spark, root, entries)
    return spark.createDataFrame([(n, r) for _, n, _, r in entries], "result string, rows bigint")


def publish(df: DataFrame, root: str, fmt: str = "parquet") -> tuple[DataFrame, int]:
    """Publish ``df`` as the new contents of the table at ``root``; returns (table, rows)."""
    spark = df.sparkSession
    version = new_version()
    path = _version_path(root, "", version)
    df.write.mode("errorifexists").format(fmt).save(path)
    reader = spark.read.format(fmt)
    if fmt != "parquet":
        reader = reader.schema(df.schema)
    written = reader.load(path)
    rows = written.count()
    commit(spark, root, [(version, "", path, rows)])
    return written, rows


def committed(spark: SparkSession, root: str) -> DataFrame:
    """The commit log of ``root``: ``version, result, path, rows, committed_at``."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/{COMMITS}")


def latest_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Paths of the newest committed version of each table under ``root`` (a few rows); none before the first commit."""
    try:
        log = committed(spark, root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = log.groupBy("result").agg(F.max_by("path", "version").alias("path"))
    return {r["result"]: r["path"] for r in newest.collect()}


def read_published(spark: SparkSession, root: str, name: str = "", fmt: str = "parquet", schema=None) -> DataFrame:
    """The newest committed contents of table ``name`` under ``root`` (``""`` for a single table)."""
    paths = latest_paths(spark, root)
    if name not in paths:
        raise FileNotFoundError(f"no committed version of {name or root!r}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(paths[name])


def export_json(df: DataFrame, root: str) -> DataFrame:
    """Write each row as one JSON object to a new folder, committed after the write completes.

    Returns the written objects read back with ``df``'s schema.
    """
    written, _ = publish(df, root, fmt="json")
    return written
