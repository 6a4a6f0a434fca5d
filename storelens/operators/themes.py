"""Themes of reviews, by latent Dirichlet allocation."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import STOP_WORDS, word_array


def _dealt(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over all cores: its rows take long for their size, and Spark makes tasks by size and by file."""
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism)


def review_themes(review: DataFrame, work: str, themes: int = 10, words: int = 10, vocabulary: int = 20_000) -> DataFrame:
    """``review_id, theme, share, words``: for every review row, how much of it each theme makes up.

    ``words`` are the theme's most typical ones, the first most so.  Themes are
    learned from the ``vocabulary`` words that occur most often, without stop
    words and words that over half of the reviews use.  The shares of a review
    sum to 1; one without any such word has 0 for each theme.  Word counts are
    written below ``work``, a folder on shared storage, as learning reads them
    many times.
    """
    spark = review.sparkSession
    tokens = F.filter(word_array(F.coalesce("text", F.lit(""))), lambda w: (w != "") & ~w.isin(*STOP_WORDS))
    _dealt(review.select("review_id", "text")).select("review_id", tokens.alias("tokens")).write.parquet(f"{work}/tokens")
    texts = spark.read.parquet(f"{work}/tokens")
    if texts.filter(F.size("tokens") > 0).isEmpty():
        return texts.select("review_id", F.explode(F.sequence(F.lit(0), F.lit(themes - 1))).alias("theme"), F.lit(0.0).alias("share"), F.array().cast("array<string>").alias("words"))
    counter = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=vocabulary, maxDF=0.5).fit(texts)
    counter.transform(texts).select("review_id", "features").write.parquet(f"{work}/counts")
    counts = _dealt(spark.read.parquet(f"{work}/counts"))
    model = LDA(k=themes, maxIter=20, subsamplingRate=0.1, optimizer="online", seed=1).fit(counts)
    typical = [(r["theme"], [counter.vocabulary[i] for i in r["termIndices"]]) for r in model.describeTopics(words).toDF("theme", "termIndices", "weights").collect()]  # a row a theme
    shares = model.transform(counts).select("review_id", F.posexplode(vector_to_array("topicDistribution")).alias("theme", "share"))
    return shares.join(F.broadcast(spark.createDataFrame(typical, "theme int, words array<string>")), "theme").select("review_id", "theme", "share", "words")
