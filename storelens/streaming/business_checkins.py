"""Check-ins per business and hour, counted as they arrive.

Every micro-batch adds one change set with its own counts, in a folder named by
the batch, and Spark replays a batch that a stop cut short into the same folder.
So no check-in is lost or counted twice, however late it comes, and the counts so
far are the sum of the change sets, which can be read at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions import parse_time, split_items_raw

CHECKIN_SCHEMA = "business_id string, date string"
COUNT_SCHEMA = "business_id string, hour timestamp_ntz, checkins bigint"


def start_checkin_stream(spark: SparkSession, source: str, target: str, checkpoint: str, quarantine: str,
                         available_now: bool = False, processing_time: str = "1 minute", max_files: int | None = None) -> StreamingQuery:
    """Start counting the check-in rows of the Parquet files at ``source``; goes on where the last run with ``checkpoint`` stopped.

    Items that aren't times are written to ``quarantine``.  ``available_now``
    counts what is there and stops.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        items = batch.select("business_id", F.explode_outer(split_items_raw("date")).alias("item")).filter(F.col("item") != "").withColumn("time", parse_time("item"))
        items.filter("time is null").select("business_id", "item").write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        hour = F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour")
        counts = items.filter("time is not null and business_id is not null").groupBy("business_id", hour).agg(F.count("*").alias("checkins"))
        counts.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    reader = spark.readStream.schema(CHECKIN_SCHEMA)
    rows = (reader.option("maxFilesPerTrigger", str(max_files)) if max_files else reader).parquet(source)
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def checkins_so_far(spark: SparkSession, target: str) -> DataFrame:
    """``business_id, hour, checkins`` over all that has been counted."""
    return spark.read.schema(COUNT_SCHEMA).parquet(target).groupBy("business_id", "hour").agg(F.sum("checkins").alias("checkins"))
