"""Star ratings predicted from review text."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import parse_time, word_array
from storelens.sources.tables import spread


def predict_review_stars(review: DataFrame, features: int = 1 << 12, neutral: float = 3.0) -> DataFrame:
    """``review_id, stars, predicted_stars`` for the reviews of the newest year that have a text.

    A linear model of the words learns from all older reviews with text and
    stars, except those whose id comes again in the newest year.  A prediction
    depends on the text alone and lies from 1 to 5; it is ``neutral`` if there is
    nothing to learn from.
    """
    year = F.year(parse_time("date"))
    newest = review.agg(F.max(year)).first()[0]
    dated = review.filter("text IS NOT NULL").withColumn("year", year)
    # Only ids that both parts have need to meet the older rows.
    spans = dated.groupBy("review_id").agg(F.min("year").alias("low"), F.max("year").alias("high"))
    again = spans.filter((F.col("low") < newest) & (F.col("high") == newest)).select("review_id")
    counts = HashingTF(numFeatures=features, inputCol="words", outputCol="counts")

    def encoded(rows: DataFrame) -> DataFrame:
        return counts.transform(spread(rows.select("review_id", "stars", "text")).withColumn("words", word_array("text"))).select("review_id", "stars", "counts")

    wanted = encoded(dated.filter(F.col("year") == newest))
    older = encoded(dated.filter((F.col("year") < newest) & F.col("stars").isNotNull() & ~F.isnan("stars")).join(again, "review_id", "left_anti"))
    if older.isEmpty():
        return wanted.select("review_id", "stars", F.lit(neutral).alias("predicted_stars"))
    model = LinearRegression(featuresCol="counts", labelCol="stars", predictionCol="guess", regParam=0.1, solver="l-bfgs", maxIter=50).fit(older)
    return model.transform(wanted).select("review_id", "stars", F.greatest(F.lit(1.0), F.least(F.lit(5.0), "guess")).alias("predicted_stars"))
