"""Corpus jobs over the tables of a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (byte_bpe, decontamination, exact_dedup, jaccard_join, language_id, mixing, resampling,
                           surrogates, token_fields, warc)

# The rank file for texts in several languages, and the folder that holds it.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_DIR = "TOKENIZER_DIR"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def rank_file() -> bytes:
    """The ranks of the tokenizer that corpus jobs use."""
    return byte_bpe.read_ranks(os.path.join(os.environ[TOKENIZER_DIR], RANK_FILE))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts with personal data replaced by surrogates.

    The secret key is the session's ``spark.shelfline.surrogateKey``.  Without it a
    new key is drawn, and surrogates can't be linked to those of other runs.
    """
    key = spark.conf.get("spark.shelfline.surrogateKey", None)
    return surrogates.with_surrogates(_documents(spark, data_dir), key.encode() if key else secrets.token_bytes(32))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document, from one encoding of the whole text."""
    return token_fields.section_tokens(_documents(spark, data_dir), rank_file())


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = rank_file()
    encoded = byte_bpe.encode(_documents(spark, data_dir), ranks)
    decoded = byte_bpe.decode(encoded, ranks)
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.duplicates(_documents(spark, data_dir)).select(
        "doc_id", F.col("keep").alias("keep_id"), "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return mixing.mixed_words(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from its text, its label and its source."""
    docs = _documents(spark, data_dir)
    return language_id.identify(language_id.document_evidence(docs), language_id.train(docs), ["doc_id"])


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, host and address suffix."""
    pages = language_id.page_evidence(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return language_id.identify(pages, language_id.train(_documents(spark, data_dir)), ["page_id"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to, and its number of links."""
    return jaccard_join.similar_documents(_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives without repeated payloads, and read their headers back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    records = pages.select(F.col("page_id").alias("id"), "url", F.col("html").cast("binary").alias("payload"))
    return warc.archive_and_read(spark, records).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and in which items."""
    found = decontamination.contamination(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of all documents whose n-grams look most like the benchmark's, by weighted draw."""
    drawn = resampling.resampled(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
