"""Continuous ingestion of the review export into a table with one current row per review id.

The stream reads export files with an explicit schema and hands each
micro-batch to ``foreachBatch``:

* lines that do not parse or lack a ``review_id`` go to a quarantine folder;
* accepted rows are written as that batch's change set, ``changes/batch=<id>``.

Both writes overwrite a folder named by the batch id, so a batch replayed
after a failure (Spark replays the last uncommitted batch on restart from the
checkpoint) replaces its own earlier output: nothing is lost or applied twice.

The table is merge-on-read: the current row of a review id is the winner
among all its change rows under the feed's rule (latest parseable date, then
the greatest raw line), so the result does not depend on arrival order or
batch sizes, and late rows are never dropped.  ``compact`` folds the change
sets into a published base version so reads stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.merge import FEED_REVIEW_COLUMNS, pick_latest_reviews
from storelens.sources.ingest import LINE_COLUMN, parse_review_lines
from storelens.sources.sinks import latest_paths, publish

CHANGE_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, useful bigint, "
    "funny bigint, cool bigint, text string, date string, review_date date, _line string"
)


def _write_batch(target: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_review_lines(batch, LINE_COLUMN, keep_line=True)
        accepted = parsed.filter(F.col("review_id").isNotNull())
        rejected = parsed.filter(F.col("review_id").isNull()).select(F.col("_line").alias(LINE_COLUMN))
        rejected.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        accepted.write.mode("overwrite").parquet(f"{target}/changes/batch={batch_id}")
    return write


def start_review_feed_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    quarantine: str,
    source_format: str = "text",
    path_glob: str | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
):
    """Start the stream; returns the ``StreamingQuery``.

    ``source_format="text"`` reads JSON-lines files; ``"parquet"`` reads files
    holding a ``json_body`` column.  ``available_now`` processes what exists
    and stops, which suits scheduled runs.
    """
    reader = spark.readStream.format(source_format)
    if source_format == "text":
        reader = reader.schema("value string")
    else:
        reader = reader.schema(f"{LINE_COLUMN} string")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source)
    if source_format == "text":
        lines = lines.withColumnRenamed("value", LINE_COLUMN)
    writer = (
        lines.writeStream.foreachBatch(_write_batch(target, quarantine))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


CHANGE_COLUMNS = tuple(c.split()[0] for c in CHANGE_SCHEMA.split(", "))


def _all_rows(spark: SparkSession, target: str) -> DataFrame:
    """The newest base and the change sets written after it; ``batch`` is the change set, in the base the last one folded in."""
    schema = f"{CHANGE_SCHEMA}, batch bigint"
    changes = spark.read.schema(schema).parquet(f"{target}/changes").select(*CHANGE_COLUMNS, "batch")
    path = latest_paths(spark, f"{target}/base").get("")
    if path is None:
        return changes
    base = spark.read.schema(schema).parquet(path)
    last = base.agg(F.max("batch")).first()[0]
    return base.unionByName(changes if last is None else changes.filter(F.col("batch") > last))


def current_reviews(spark: SparkSession, target: str) -> DataFrame:
    """The table as of now: one row per review id, the winner over the base and the later change sets."""
    return pick_latest_reviews(_all_rows(spark, target)).select(*FEED_REVIEW_COLUMNS)


def compact(spark: SparkSession, target: str) -> int:
    """Publish the current winners (raw line kept) as a new base version; returns its row count.

    Readers see the same rows as before, but no longer read the change sets that
    were folded in.  Run it between runs of the stream, when no change set is
    half written.
    """
    rows = _all_rows(spark, target)
    last = rows.agg(F.max("batch")).first()[0]
    winners = pick_latest_reviews(rows, keep_line=True).select(*CHANGE_COLUMNS, F.lit(last).cast("bigint").alias("batch"))
    return publish(winners, f"{target}/base")[1]
