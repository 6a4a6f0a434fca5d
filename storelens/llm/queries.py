"""The jobs of this subpackage applied to a folder of tables: ``job(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (
    capture_index,
    class_ngrams,
    cross_parsing,
    license_notices,
    line_dedup,
    multi_index,
    passage_attention,
    piece_sampling,
    simhash_pigeonhole,
    suffix_repeats,
    token_alignment,
    vector_packing,
)
from storelens.llm.common import remainder, tokenizer_dir, written
from storelens.session import work_dir
from storelens.sources.tables import read_folder_table

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# The id that ends a document in a packed sequence.
END_ID = 1
# Notices whose exact places are reported by themselves.
PLAIN_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_folder_table(spark, folder, "documents")


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability in a class-based bigram model; a seventh of them is held out from learning."""
    docs = _documents(spark, folder)
    held_out = remainder(F.col("doc_id"), 7) == 2
    return class_ngrams.score_documents(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = _documents(spark, folder)
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = cross_parsing.fit_languages(docs, ~held_out)
    return cross_parsing.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict for every document."""
    return suffix_repeats.repetition_rules(_documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return vector_packing.pack_documents(_documents(spark, folder), os.path.join(tokenizer_dir(), BYTE_BPE), END_ID)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the long lines that an earlier one has, and the places taken out."""
    return line_dedup.drop_repeated_lines(_documents(spark, folder)).select("doc_id", "text", "removed")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_pigeonhole.near_duplicate_groups(_documents(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC records and read back through their capture index."""
    pages = read_folder_table(spark, folder, "pages")
    return capture_index.archive_and_read(spark, pages, work_dir(spark, "web_archive")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether its text can be decoded from it exactly."""
    return piece_sampling.sample_pieces(_documents(spark, folder), os.path.join(tokenizer_dir(), PIECE_BPE))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return multi_index.nearest(read_folder_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out from learning."""
    docs, held_out = _documents(spark, folder), remainder(F.col("doc_id"), 5) == 0
    model = passage_attention.fit_quality(docs, read_folder_table(spark, folder, "labels").filter(~held_out))
    return passage_attention.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document: exact places of the plain ones, and the labels of all, with errors or without."""
    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    exact = F.filter("notices", lambda n: n["notice"].isin(*PLAIN_NOTICES) & (n["errors"] == 0))
    right = F.array_max(F.transform("notices", lambda n: 1 - n["errors"] / F.length(n["notice"])))
    places = F.transform("exact", lambda n: n["first_word"])
    return license_notices.find_notices(_documents(spark, folder)).withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(F.col("exact")).alias("base_labels"), labels(F.col("notices")).alias("labels"), F.coalesce(right, F.lit(0.0)).alias("score"))


def document_token_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, and how common its links are in all of them."""
    files = [os.path.join(tokenizer_dir(), f) for f in (BYTE_BPE, PIECE_BPE)]
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    aligned = token_alignment.align_tokens(_documents(spark, folder), *files).withColumn("groups_sha256", digest).drop("groups")
    return token_alignment.weigh_links(written(aligned, "aligned_tokens"), *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
