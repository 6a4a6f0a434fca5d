"""Words that set a business's reviews apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import STOP_WORDS, word_array
from storelens.operators.text import STOP_LIST_SQL, TOKENS_SQL
from storelens.sources.tables import spread

# Reviews that one task counts the words of: its memory grows with the different words of its businesses.
_AT_ONCE = 25_000


def business_keywords(business: DataFrame, review: DataFrame, n: int = 10, at_once: int = _AT_ONCE) -> DataFrame:
    """``business_id, word, occurrences, score``: the ``n`` words per business with the highest score.

    A word scores its occurrences in the business's reviews times the logarithm
    of businesses per business that has the word; words that all have are left
    out.  Words are counted per business before anything is joined, by tasks of
    about ``at_once`` reviews however large the table's files are.
    """
    texts = review.filter("text IS NOT NULL AND business_id IS NOT NULL").select("business_id", "text")
    parts = review.count() // at_once + 1
    texts = texts.repartition(parts) if parts > 1 else spread(texts)
    words = texts.select("business_id", F.explode_outer(word_array("text")).alias("word")).filter((F.col("word") != "") & ~F.col("word").isin(*STOP_WORDS))
    counts = words.groupBy("business_id", "word").agg(F.count("*").alias("occurrences")).join(business.select("business_id"), "business_id")
    # All three read ``occurrences``, so that Spark sees the same counts in them and makes these once.
    counted = F.col("occurrences") > 0
    spread_of = counts.groupBy("word").agg(F.count_if(counted).alias("having"))
    total = counts.agg(F.count_distinct(F.when(counted, F.col("business_id"))).alias("total"))
    score = F.round(F.col("occurrences") * F.log(F.col("total") / F.col("having")), 6)
    scored = counts.join(spread_of.join(F.broadcast(total)), "word").withColumn("score", score).filter("score > 0")
    best = Window.partitionBy("business_id").orderBy(F.desc("score"), "word")
    return scored.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= n).select("business_id", "word", "occurrences", "score")


BUSINESS_KEYWORDS_SQL = f"""
WITH c AS (SELECT business_id, word, count(*) AS occurrences FROM ({TOKENS_SQL})
           WHERE word <> '' AND word NOT IN ({STOP_LIST_SQL}) AND business_id IN (SELECT business_id FROM business) GROUP BY ALL),
s AS (SELECT c.*, round(occurrences * ln((SELECT count(DISTINCT business_id) FROM c) / count(*) OVER (PARTITION BY word)), 6) AS score FROM c)
SELECT * FROM s WHERE score > 0 QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) <= 10
"""
