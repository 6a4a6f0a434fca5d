"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a table with the columns of
``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import cross_parsing, line_dedup, simhash_pigeonhole, suffix_repeats, vector_packing
from storelens.llm.common import tokenizer_dir, written
from storelens.llm.queries import BYTE_BPE, END_ID
from storelens.sources.tables import read_folder_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short or mostly repeat themselves."""
    return suffix_repeats.without_repetitive(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is in no language of the corpus, and corrects the language of the others."""
    return cross_parsing.in_known_language(docs, cross_parsing.fit_languages(docs, F.lit(True)))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash_pigeonhole.one_per_group(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out long lines that an earlier document has, and documents of which nothing is left."""
    cut = line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.filter(F.length(F.trim("text")) > 0).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return vector_packing.pack_documents(docs, os.path.join(tokenizer_dir(), BYTE_BPE), END_ID)


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("SimHash near-dedup", near_duplicates),
    ("substring dedup", repeated_lines),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each one's result is written and read again."""
    docs = read_folder_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
