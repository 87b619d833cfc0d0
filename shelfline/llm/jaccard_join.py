"""Similarity join of documents on word n-grams by chosen paths.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  The join works in four steps:

1. Every text becomes its set of shingle hashes with a min-hash signature.
   Documents with equal sets are one node from here on.
2. Each run puts the sets into buckets by one token of the signature.  Buckets
   that are too large for brute force are split again on sampled tokens, each
   set following every sampled token that it holds.  A bucket that a split
   leaves at half its size or more holds sets that are alike, which further
   splits don't part; it is compared as it is.  Runs are repeated until a
   pair at the threshold meets with the target probability.
3. Signatures compared in small buckets give candidate groups.
4. Each candidate group's full sets are compared exactly, in blocks.

No pairs are written: a step returns at most one row for each row that it read
in a block.  Documents without words link to nothing.  A null text counts as
empty.  Rows that share a key are each treated by their own text.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.components import components
from shelfline.llm.staging import in_blocks, maybe_in, runs, stage
from shelfline.llm.text_arrays import Words, binary_array, chunks, distinct, shingles, text_column, words

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.999
# Tokens in a signature.
TOKENS = 64
# Buckets up to this size are compared by brute force; larger ones are split
# this many times at most and then compared in blocks.
BUCKET = 200
SPLITS = 3
BLOCK = 1000
# The share of a bucket in one part of it from which on its sets count as alike.
ALIKE = 0.5
# Bytes of text hashed at once.  The memory that an idle worker keeps grows with them.
PART_BYTES = 500_000

_SET_FIELDS = "set_id binary, size int, signature binary, shingles binary"


def run_count(threshold: float = THRESHOLD, recall: float = TARGET_RECALL, splits: int = SPLITS) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``."""
    meets = 1.0
    for _ in range(splits):
        meets = 1 - math.exp(-meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold * meets))


def signatures(sets: Words) -> np.ndarray:
    """Min-hash tokens of non-empty sets of 32-bit hashes: one row for each set."""
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 1 << 31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = draw.integers(0, 1 << 32, TOKENS, dtype=np.uint32)
    out = np.empty((len(sets.offsets) - 1, TOKENS), np.uint32)
    for i in range(TOKENS):
        x = (sets.hashes ^ masks[i]) * factors[i]
        out[:, i] = np.minimum.reduceat(x ^ (x >> np.uint32(15)), sets.offsets[:-1])
    return out


def shingle_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each document's shingle set: its digest, size, signature and sorted 32-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text, PART_BYTES):
            found = shingles(words(text_column(batch, text)), SHINGLE_WORDS)
            sets = distinct(Words((found.hashes >> np.uint64(32)).astype(np.uint32), found.offsets))
            sizes = np.diff(sets.offsets)
            filled = np.flatnonzero(sizes)
            column = binary_array(sets.hashes, sets.offsets)
            digests: list[bytes | None] = [None] * len(sizes)
            marks: list[bytes | None] = [None] * len(sizes)
            if len(filled):
                begins = sets.offsets[:-1][filled]
                table = signatures(Words(sets.hashes, np.append(begins, len(sets.hashes))))
                for row, i in enumerate(filled.tolist()):
                    digests[i] = hashlib.md5(column[i].as_buffer()).digest()
                    marks[i] = table[row].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(digests, pa.binary()), pa.array(sizes, pa.int32()),
                 pa.array(marks, pa.binary()), column],
                [key, "set_id", "size", "signature", "shingles"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string").alias(text)).mapInArrow(run, f"`{key}` {kind}, {_SET_FIELDS}")


def _counted(paths: DataFrame) -> DataFrame:
    """Rows of buckets that hold at least two sets, with the bucket's size."""
    paths = stage(paths, "paths")
    sizes = stage(paths.groupBy("path").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    return stage(maybe_in(paths, sizes, "path").join(sizes, "path"), "shared")


def _buckets(nodes: DataFrame, runs_wanted: int) -> DataFrame:
    """Sets by bucket: ``path``, ``set_id`` and ``n``, the bucket's size."""
    def token(i):
        return F.substring("signature", F.lit(1) + i * 4, F.lit(4))

    roots = random.Random(11).sample(range(TOKENS), min(runs_wanted, TOKENS))
    level = nodes.select("set_id", F.explode(F.array(*[F.xxhash64(F.lit(i), token(F.lit(i))) for i in roots])).alias("path"),
                         F.lit(None).cast("bigint").alias("above"))
    leaves, rate = [], round(1_000_000 / (THRESHOLD * TOKENS))
    for depth in range(SPLITS + 1):
        shared = _counted(level)
        splits = (F.col("n") > BUCKET) & F.coalesce(F.col("n") < ALIKE * F.col("above"), F.lit(True))
        leaves.append((shared if depth == SPLITS else shared.where(~splits)).select("path", "set_id", "n"))
        large = shared.where(splits)
        if depth == SPLITS or large.isEmpty():
            break
        sampled = F.filter(F.sequence(F.lit(0), F.lit(TOKENS - 1)),
                           lambda i: F.pmod(F.xxhash64(F.lit("sample"), F.col("path"), i), F.lit(1_000_000)) < rate)
        level = (maybe_in(nodes, large, "set_id").join(large, "set_id")
                 .select("set_id", "signature", "path", "n", F.explode(sampled).alias("i"))
                 .select("set_id", F.xxhash64("path", "i", token(F.col("i"))).alias("path"), F.col("n").alias("above")))
    out = leaves[0]
    for more in leaves[1:]:
        out = out.union(more)
    return out


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row connected to it."""
    roots = np.arange(len(linked))
    while True:
        lowest = np.where(linked, roots[None, :], len(linked)).min(1, initial=len(linked))
        after = np.minimum(roots, lowest)
        after = after[after]
        if np.array_equal(after, roots):
            return roots
        roots = after


def _candidates(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges between sets whose signatures are close, a star for each group in a bucket."""
    slack = 4 * math.sqrt(THRESHOLD * (1 - THRESHOLD) / TOKENS)
    least = (THRESHOLD - slack) * TOKENS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["path", "low", "high"]):
            total = group.num_rows
            if total < 2:
                continue
            marks = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(total, TOKENS)
            if total <= 32:
                same = (marks[:, None, :] == marks[None, :, :]).sum(2)
            else:
                same = np.zeros((total, total), np.uint8)
                for i in range(TOKENS):
                    same += marks[:, i][:, None] == marks[:, i][None, :]
            roots = _local_roots(same >= least)
            moved = np.flatnonzero(roots != np.arange(total))
            if len(moved):
                ids = group["set_id"].combine_chunks()
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(roots[moved]))], ["a", "b"])

    rows = maybe_in(nodes, buckets, "set_id").join(buckets, "set_id").select("path", "n", "set_id", "signature")
    return in_blocks(rows, "path", "n", BLOCK, "set_id").select(
        "path", "low", "high", "set_id", "signature").mapInArrow(run, "a binary, b binary")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many items each two of the sets share."""
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    kept = shared[place]
    owner, column = owner[kept], column[place[kept]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        out += table @ table.T
    return out


def _verified(members: DataFrame, threshold: float) -> DataFrame:
    """Exact links inside candidate groups: ``set_id``, ``links`` and ``root``, once for each block pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["candidate", "low", "high"]):
            sets = [np.frombuffer(x, np.uint32) for x in group["shingles"].to_pylist()]
            sizes = np.array([len(x) for x in sets], np.float32)
            shared = overlaps(sets)
            linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
            np.fill_diagonal(linked, False)
            own = group["own"].to_numpy()
            if group["low"][0].as_py() != group["high"][0].as_py():
                linked &= own[:, None] != own[None, :]
            links = linked @ group["copies"].to_numpy()
            ids = group["set_id"].combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(links, pa.int64()), ids.take(pa.array(_local_roots(linked)))], ["set_id", "links", "root"])

    return in_blocks(members, "candidate", "n", BLOCK, "set_id").select(
        "candidate", "low", "high", "own", "set_id", "copies", "shingles").mapInArrow(
            run, "set_id binary, links long, root binary")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> DataFrame:
    """One row for each document: its class and how many documents it links to.

    ``class_id`` is the smallest key among the documents that links connect.
    ``n_links`` counts the other documents at or above the threshold, copies included.
    """
    sets = stage(shingle_sets(docs, key, text).drop("shingles"), "sets")
    named = sets.where("set_id IS NOT NULL")
    nodes = stage(named.groupBy("set_id").agg(F.min(key).alias("first"), F.count("*").alias("copies"),
                                              F.first("signature").alias("signature")), "nodes")
    buckets = _buckets(nodes, run_count(threshold, recall))
    groups = stage(components(_candidates(buckets, nodes)).withColumnsRenamed(
        {"vertex": "set_id", "root": "candidate"}), "candidates")
    sizes = groups.groupBy("candidate").agg(F.count("*").alias("n"))
    members = stage(groups.join(sizes, "candidate").join(nodes.drop("signature"), "set_id"), "members")
    # Only candidates need their full sets, so those are made again rather than kept for all.
    wanted = maybe_in(docs.select(key, text), members.select(F.col("first").alias(key)), key)
    full = (shingle_sets(wanted, key, text).select("set_id", F.col(key).alias("first"), "shingles")
            .join(members, ["set_id", "first"]).dropDuplicates(["set_id"]))
    linked = stage(_verified(full, threshold), "linked")
    counts = linked.groupBy("set_id").agg(F.sum("links").alias("links"))
    classes = components(linked.select(F.col("set_id").alias("a"), F.col("root").alias("b"))).withColumnsRenamed(
        {"vertex": "set_id", "root": "class"})
    classes = nodes.select("set_id", "first", "copies").join(classes, "set_id").join(counts, "set_id")
    heads = classes.groupBy("class").agg(F.min("first").alias("head"))
    linked_sets = classes.join(heads, "class").select("set_id", "head", "links")
    found = stage(nodes.select("set_id", "first", "copies").join(linked_sets, "set_id", "left").select(
        "set_id", F.coalesce("head", "first").alias("head"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    return sets.select(key, "set_id").join(found, "set_id", "left").select(
        key, F.coalesce("head", F.col(key)).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def without_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest key, with all its columns."""
    gone = stage(similar_documents(docs, key, text).where(F.col(key) != F.col("class_id")).select(key), "similar")
    return docs.join(gone, key, "left_anti").select(*docs.columns)
