"""Importance resampling: draw the documents whose n-grams look most like a target's.

Every run of one to three words falls into one of a fixed number of buckets.  A
bucket's *gain* is the logarithm of its share in the target texts over its share in all
documents, and a document's weight is the sum of the gains of its n-grams.  Gumbel
noise from the document's id turns the highest scores into a weighted draw without
replacement that reruns repeat.

Method: the texts of a batch are joined with a separator that no word contains.  One
regular expression pass finds all words, a search in the documents' offsets tells whose
each word is, and n-grams that would cross from one document into the next are masked
before counting.  Only bucket totals leave the tasks, a fixed number from each.

Words are runs of digits, the letters a-z and all characters outside ASCII, after A-Z
are lower-cased.  Null and empty texts have no words and weigh 0.  Texts of any length
are read in parts of bounded size.  Repeated rows each count, and equal scores go by
the smaller id.  Without target texts every document is weighed against an empty
target.  Other columns are not read, so their names don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.staging import stage
from shelfline.llm.text_arrays import chunks, text_column
from shelfline.operators.sequence import dense_index

# A byte that UTF-8 never uses stands between documents.
SEPARATOR = b"\xFF"
TOKEN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F\xFF]+|\xFF")
GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
LONGEST = 3
BUCKETS = 10_000
# Bytes of text joined, and of a very long text read, at once.
PART_BYTES = 500_000


def ngrams(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The n-grams of a batch: their size, the place of their text, and their bucket."""
    joined = SEPARATOR.join(texts).lower()
    start, place, held, held_owner = 0, 0, [], np.zeros(0, np.int64)
    while start < len(joined):
        gap = GAP.search(joined, start + PART_BYTES)
        stop = gap.end() if gap else len(joined)
        tokens = TOKEN.findall(joined, start, stop)
        ends = np.array([i for i, token in enumerate(tokens) if token == SEPARATOR], np.int64) - np.arange(
            tokens.count(SEPARATOR))
        new = [token for token in tokens if token != SEPARATOR]
        owner = np.concatenate([held_owner, place + np.searchsorted(ends, np.arange(len(new)), side="right")])
        words, seen = held + new, len(held)
        hashes = list(map(crc32, words))
        spaced = (b" " + b"\0 ".join(words)).split(b"\0")
        for size in range(1, LONGEST + 1):
            if size > 1:  # the checksum of a longer run goes on from the shorter one's
                hashes = list(map(crc32, spaced[size - 1:], hashes))
            whole = owner[:max(0, len(words) - size + 1)] == owner[size - 1:]
            whole[:max(0, seen - size + 1)] = False  # counted with the part before
            buckets = np.fromiter(hashes, np.int64, len(whole)) % BUCKETS
            yield size, owner[size - 1:][whole], buckets[whole]
        start, place, held, held_owner = stop, place + len(ends), words[1 - LONGEST:], owner[1 - LONGEST:]


def bucket_totals(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in chunks(batches, text, PART_BYTES):
            for _, _, buckets in ngrams(text_column(batch, text).cast(pa.large_binary()).to_pylist()):
                totals += np.bincount(buckets, minlength=BUCKETS)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": totals[filled]})

    rows = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in rows.collect():  # at most one row for each bucket
        totals[row.bucket] = row.n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What an n-gram of each bucket adds to a document's weight, in thousandths."""
    share = ((target + 1.0) * (corpus.sum() + float(BUCKETS))) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weighed(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``n_words``, ``n_features`` and ``weight`` by likeness to the target texts."""
    gain = gains(bucket_totals(docs, text), bucket_totals(target, text)).astype(float)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text, PART_BYTES):
            rows = batch.num_rows
            words, features, weight = np.zeros(rows, np.int64), np.zeros(rows, np.int64), np.zeros(rows)
            for size, owner, buckets in ngrams(text_column(batch, text).cast(pa.large_binary()).to_pylist()):
                counts = np.bincount(owner, minlength=rows)
                words += counts * (size == 1)
                features += counts
                weight += np.bincount(owner, gain[buckets], minlength=rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(words), pa.array(features), pa.array(weight.astype(np.int64))],
                [key, "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(weigh, f"`{key}` {kind}, n_words long, n_features long, weight long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
              key: str = "doc_id", text: str = "text") -> DataFrame:
    """Weigh all documents and draw ``percent`` of those with at least ``least_words`` words.

    Returns the id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``: 1 for the
    first one drawn, null for those not drawn.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = stage(weighed(docs, target, key, text).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform)))), "document-scores")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = dense_index(scored.where(able), [F.desc("score"), F.asc(key)], "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
