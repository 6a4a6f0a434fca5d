"""Review text: tokens, word frequencies, part-of-speech counts and the word-pair graph.

Tokenising is one projection per review (``lower`` -> delete non ``a-z`` ->
split), exploded straight into a partial aggregate, so no token list is ever
materialised and every count is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import STOP_WORDS, word_array
from storelens.sources.tables import spread

# Tags counted by the word cloud: nouns and adjectives.
WORD_CLOUD_TAGS = ("NN", "NNS", "NNPS", "JJ", "JJS")
# Lexicon tag prefixes counted by pos_word_counts.
NOUN_ADJECTIVE_PREFIXES = ("NN", "JJ")


def _not_stop_word(c: Column) -> Column:
    return ~c.isin(*STOP_WORDS)


def review_tokens(review: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Cleaned lower-case tokens with their 0-based position, stop words removed.

    ``position`` counts tokens before stop words are removed.
    """
    return (
        spread(review.filter(F.col("text").isNotNull()).select("review_id", "text"))
        .select("review_id", F.posexplode_outer(word_array("text")).alias("position", "word"))
        .filter((F.col("word") != "") & ~F.col("word").isin(*stop_words))
    )


def _words(review: DataFrame, keep_stop_words: bool = False) -> DataFrame:
    texts = spread(review.filter(F.col("text").isNotNull()).select("text"))
    return words_of_arrays(texts.select(word_array("text").alias("words")), keep_stop_words)


def words_of_arrays(arrays: DataFrame, keep_stop_words: bool = False) -> DataFrame:
    """One ``word`` row per non-empty token of a ``words`` array column."""
    words = arrays.select(F.explode_outer("words").alias("word")).filter(F.col("word") != "")
    return words if keep_stop_words else words.filter(_not_stop_word(F.col("word")))


def _top(words: DataFrame, n: int) -> DataFrame:
    return (
        words.groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("word"))
        .limit(n)
    )


def top_words(review: DataFrame, n: int = 20) -> DataFrame:
    """Most frequent cleaned words over all reviews, stop words removed."""
    return _top(_words(review), n)


def top_words_of_arrays(arrays: DataFrame, n: int = 20) -> DataFrame:
    """:func:`top_words` over an already tokenised ``words`` array column."""
    return _top(words_of_arrays(arrays), n)


def top_positive_words(review: DataFrame, min_stars: float = 3.0, n: int = 10) -> DataFrame:
    """Most frequent words in reviews rated at least ``min_stars``."""
    return _top(_words(review.filter(F.col("stars") >= min_stars)), n)


def top_negative_words(review: DataFrame, max_stars: float = 3.0, n: int = 10) -> DataFrame:
    """Most frequent words in reviews rated at most ``max_stars``."""
    return _top(_words(review.filter(F.col("stars") <= max_stars)), n)


def pos_word_counts(
    review: DataFrame, lexicon: DataFrame, prefixes: Sequence[str] = NOUN_ADJECTIVE_PREFIXES
) -> DataFrame:
    """Occurrences of words the lexicon tags as nouns or adjectives; stop words kept.

    Words are counted first and then semi-joined to the lexicon, so the join
    sees one row per distinct word rather than one per occurrence.
    """
    tagged = lexicon.filter(F.col("tag").rlike("^(" + "|".join(prefixes) + ")")).select("word")
    counts = _words(review, keep_stop_words=True).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(tagged, "word", "left_semi")


# --- Word cloud: an in-context tagger built from the lexicon -----------------------------------

# A token is a run of letters, optionally joined by apostrophes ("don't", "O'Hara"), or the end of a sentence; case is kept.
SENTENCE_END = r"[.!?]"
TOKEN_PATTERN = r"\p{L}+(?:'\p{L}+)*|" + SENTENCE_END
# Tags after which a noun or adjective reading is preferred (determiners, adjectives, prepositions).
NOMINAL_CONTEXT = ("DT", "JJ", "JJS", "IN", "PRP$")
# Tags after which a verb reading is preferred (pronouns and modals).
VERBAL_CONTEXT = ("PRP", "MD")
# Order in which an ambiguous word's readings are tried when the context decides nothing.
TAG_PREFERENCE = ("NN", "NNS", "NNP", "NNPS", "JJ", "JJS", "VB", "VBD", "RB", "DT", "IN", "PRP", "MD")


def lexicon_tagger(lexicon: DataFrame) -> DataFrame:
    """``word, tags``: each lexicon word with its readings in preference order."""
    rank = F.array_position(F.array(*[F.lit(t) for t in TAG_PREFERENCE]), F.col("tag"))
    return lexicon.groupBy("word").agg(
        F.transform(
            F.array_sort(F.collect_set(F.struct(F.when(rank > 0, rank).otherwise(999).alias("r"), "tag"))),
            lambda s: s["tag"],
        ).alias("tags")
    )


def tag_review_words(review: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``word, tag, count`` over the tokens of every review, tagged in context.

    A token's readings are its lexicon tags (exact case, else its lower-case
    form); unknown tokens read as ``NNP`` when capitalised, else ``NN``.  The
    previous token of the same sentence picks among several by its first reading: after a determiner,
    adjective or preposition a noun or adjective reading wins, after a pronoun
    or modal a verb reading wins, otherwise the preferred reading.  A tag
    depends on nothing else, so words are counted by previous word first and only
    the distinct pairs meet the lexicon.
    """
    tokens = spread(review.filter(F.col("text").isNotNull()).select("text")).select(
        F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0).alias("toks")
    )
    pairs = tokens.select(
        F.explode_outer(
            F.arrays_zip(
                F.col("toks").alias("word"),
                F.concat(F.array(F.lit(None).cast("string")), F.col("toks")).alias("prev"),
            )
        ).alias("p")
    ).select(F.col("p.word").alias("word"), F.col("p.prev").alias("prev")).filter(F.col("word").isNotNull() & ~F.col("word").rlike(SENTENCE_END))
    pairs = pairs.groupBy("word", F.when(~F.col("prev").rlike(SENTENCE_END), F.col("prev")).alias("prev")).agg(F.count(F.lit(1)).alias("count"))
    tagger = lexicon_tagger(lexicon)
    exact = tagger.select(F.col("word").alias("w_exact"), F.col("tags").alias("t_exact"))
    lower = tagger.select(F.col("word").alias("w_lower"), F.col("tags").alias("t_lower"))
    prev_exact = tagger.select(F.col("word").alias("p_exact"), F.col("tags").alias("pt_exact"))
    prev_lower = tagger.select(F.col("word").alias("p_lower"), F.col("tags").alias("pt_lower"))
    j = (
        pairs.join(exact, F.col("word") == F.col("w_exact"), "left")
        .join(lower, F.lower(F.col("word")) == F.col("w_lower"), "left")
        .join(prev_exact, F.col("prev") == F.col("p_exact"), "left")
        .join(prev_lower, F.lower(F.col("prev")) == F.col("p_lower"), "left")
    )
    unknown = F.when(F.col("word").rlike(r"^\p{Lu}"), F.array(F.lit("NNP"))).otherwise(F.array(F.lit("NN")))
    readings = F.coalesce("t_exact", "t_lower", unknown)
    prev_tag = F.coalesce("pt_exact", "pt_lower")[0]
    nominal = F.filter(readings, lambda t: t.startswith("NN") | t.startswith("JJ"))
    verbal = F.filter(readings, lambda t: t.startswith("VB"))
    tag = (
        F.when(prev_tag.isin(*NOMINAL_CONTEXT) & (F.size(nominal) > 0), nominal[0])
        .when(prev_tag.isin(*VERBAL_CONTEXT) & (F.size(verbal) > 0), verbal[0])
        .otherwise(readings[0])
    )
    return j.select("word", tag.alias("tag"), "count")


def word_cloud_counts(
    review: DataFrame,
    lexicon: DataFrame,
    tags: Sequence[str] = WORD_CLOUD_TAGS,
    tagger=tag_review_words,
) -> DataFrame:
    """Nouns and adjectives found by tagging raw review text in context, case preserved.

    ``tagger(review, lexicon)`` must return ``word, tag, count`` rows; the default is
    :func:`tag_review_words`.
    """
    return (
        tagger(review, lexicon)
        .filter(F.col("tag").isin(*tags))
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


# --- Word pairs and the word graph --------------------------------------------------------------

def word_pairs(review: DataFrame, min_count: int = 6) -> DataFrame:
    """Ordered adjacent token pairs within a review seen at least ``min_count`` times.

    Stop words are kept.  Pairs are formed by zipping the token list with
    itself shifted by one, so they never span reviews.
    """
    texts = spread(review.filter(F.col("text").isNotNull()).select("text"))
    return pairs_of_arrays(texts.select(word_array("text").alias("words")), min_count)


def pairs_of_arrays(arrays: DataFrame, min_count: int = 6) -> DataFrame:
    """Ordered adjacent pairs of a ``words`` array column, kept when seen ``min_count`` times."""
    shifted = arrays.select(F.col("words").alias("w")).select(
        F.slice("w", 1, F.size("w") - 1).alias("source"), F.slice("w", 2, F.size("w") - 1).alias("target")
    )
    return (
        shifted.select(F.explode_outer(F.arrays_zip("source", "target")).alias("p"))
        .filter(F.col("p").isNotNull())
        .groupBy(F.col("p.source").alias("source"), F.col("p.target").alias("target"))
        .agg(F.count(F.lit(1)).alias("value"))
        .filter(F.col("value") >= min_count)
    )


def word_graph_nodes(pairs: DataFrame) -> DataFrame:
    """Distinct words that are the source or target of a pair: ``name``."""
    return pairs.select(F.explode(F.array("source", "target")).alias("name")).distinct()


def word_graph_undirected_edges(pairs: DataFrame) -> DataFrame:
    """Undirected edges: both directions of a pair summed under (lesser, greater) words."""
    return pairs.groupBy(
        F.least("source", "target").alias("source"), F.greatest("source", "target").alias("target")
    ).agg(F.sum("value").cast("bigint").alias("value"))


# DuckDB reference SQL over views named like the raw tables, used by the tests.
STOP_LIST_SQL = ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS)
_CLEAN = (
    "trim(regexp_replace(lower(text), '[^a-z \\t\\n\\x0B\\f\\r]', '', 'g'), E' \\t\\n\\x0B\\f\\r')"
)
TOKENS_SQL = f"""
SELECT review_id, business_id, stars, generate_subscripts(t, 1) - 1 AS position, unnest(t) AS word
FROM (SELECT review_id, business_id, stars, regexp_split_to_array({_CLEAN}, '[ \\t\\n\\x0B\\f\\r]+') AS t
      FROM review WHERE text IS NOT NULL)
"""
REVIEW_TOKENS_SQL = f"""
SELECT review_id, CAST(position AS INTEGER) AS position, word FROM ({TOKENS_SQL})
WHERE word <> '' AND word NOT IN ({STOP_LIST_SQL})
"""
TOP_WORDS_SQL = f"""
SELECT word, count(*) AS count FROM ({REVIEW_TOKENS_SQL}) GROUP BY word ORDER BY count DESC, word LIMIT 20
"""
TOP_POSITIVE_WORDS_SQL = f"""
SELECT word, count(*) AS count FROM ({TOKENS_SQL}) WHERE word <> '' AND word NOT IN ({STOP_LIST_SQL})
AND stars >= 3.0 GROUP BY word ORDER BY count DESC, word LIMIT 10
"""
TOP_NEGATIVE_WORDS_SQL = f"""
SELECT word, count(*) AS count FROM ({TOKENS_SQL}) WHERE word <> '' AND word NOT IN ({STOP_LIST_SQL})
AND stars <= 3.0 GROUP BY word ORDER BY count DESC, word LIMIT 10
"""
POS_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM ({TOKENS_SQL}) WHERE word <> ''
AND word IN (SELECT word FROM lexicon WHERE tag LIKE 'NN%' OR tag LIKE 'JJ%') GROUP BY word
"""
WORD_PAIRS_SQL = f"""
WITH t AS (SELECT regexp_split_to_array({_CLEAN}, '[ \\t\\n\\x0B\\f\\r]+') AS w FROM review
           WHERE text IS NOT NULL),
p AS (SELECT w[i] AS source, w[i + 1] AS target FROM t, range(1, len(w)) r(i) WHERE len(w) >= 2)
SELECT source, target, count(*) AS value FROM p GROUP BY ALL HAVING count(*) >= 6
"""
WORD_GRAPH_NODES_SQL = f"""
SELECT DISTINCT name FROM (SELECT source AS name FROM ({WORD_PAIRS_SQL}) UNION ALL
                           SELECT target FROM ({WORD_PAIRS_SQL}))
"""
WORD_GRAPH_UNDIRECTED_EDGES_SQL = f"""
SELECT least(source, target) AS source, greatest(source, target) AS target, CAST(sum(value) AS BIGINT) AS value
FROM ({WORD_PAIRS_SQL}) GROUP BY ALL
"""
