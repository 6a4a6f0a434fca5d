"""Part-of-speech tags in context, against sentences tagged by hand."""

from storelens.operators import text as T


def test_context_picks_the_reading_within_a_sentence(spark):
    lexicon = spark.createDataFrame(
        [("order", "NN"), ("order", "VB"), ("the", "DT"), ("we", "PRP"), ("fresh", "JJ"), ("was", "VBD"), ("it", "PRP"), ("ate", "VBD")], "word string, tag string")
    # Made up for the test. "order" is a verb after "We", a noun after "The", and a noun again where a new sentence starts.
    review = spark.createDataFrame([("We order soup. The order was fresh",), ("We ate it. order soup! Fresh",), (None,), ("",)], "text string")
    tags = {(r.word, r.tag): r["count"] for r in T.tag_review_words(review, lexicon).groupBy("word", "tag").sum("count").withColumnRenamed("sum(count)", "count").collect()}
    assert tags[("order", "VB")] == 1 and tags[("order", "NN")] == 2
    counts = {r.word: r["count"] for r in T.word_cloud_counts(review, lexicon).collect()}
    assert counts == {"order": 2, "soup": 2, "fresh": 1, "Fresh": 1}
