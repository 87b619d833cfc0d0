"""A training corpus from raw documents: filtered, deduplicated, mixed and encoded.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes a
stage's result as Parquet to the shared folder and hands it to the next, so a lost
executor costs no more than the stage at work.  Write a stage's result before you call the
next one: by then the work tables behind it are no longer needed, and the next stage
deletes them.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm import byte_bpe, exact_dedup, jaccard_join, language_id, mixing
from shelfline.llm.queries import rank_file
from shelfline.llm.staging import FOLDERS, drop_folders
from shelfline.session import checkpoint_root

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Work tables of the stage that was called last.
_behind: list[str] = []


def _frees_the_last(step: Stage) -> Stage:
    """Let a stage delete the work tables of the stage before it."""
    @functools.wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        drop_folders(spark, _behind)
        before = set(FOLDERS)
        result = step(spark, docs, data_dir)
        _behind[:] = [folder for folder in FOLDERS if folder not in before]
        return result

    return run_step


@_frees_the_last
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text shows no language."""
    return language_id.in_known_languages(docs)


@_frees_the_last
def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


@_frees_the_last
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones."""
    return jaccard_join.without_similar(docs)


@_frees_the_last
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources have their share of words."""
    return mixing.mixture(docs)


@_frees_the_last
def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_bpe.encode(docs, rank_file())


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, step in STAGES:
        kept = step(spark, docs, data_dir)
        kept.write.parquet(path := f"{results}/{name.replace(' ', '-')}")
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs
