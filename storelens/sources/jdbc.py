"""Reading a table from a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKIN_SCHEMA = "business_id string, date string"


def load_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Scan ``table`` over JDBC; with a numeric ``partition_column`` the scan runs as parallel range queries.

    Credentials belong in ``properties`` supplied by the caller, never in code.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def load_checkin_jdbc(spark: SparkSession, url: str, table: str = "checkin", **kwargs) -> DataFrame:
    """The check-in table read over JDBC, cast to the raw check-in schema."""
    df = load_jdbc(spark, url, table, **kwargs)
    return df.selectExpr("CAST(business_id AS STRING) AS business_id", "CAST(date AS STRING) AS date")
