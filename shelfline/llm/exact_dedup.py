"""Exact deduplication with a stateful stream.

Arrivals (digest, identifier, content locator) are streamed into keyed state on
disk that never expires: for each digest it retains the smallest identifier with
the locator of its content, and a count.  Wherever a digest was hit more than
once, the full bytes are compared before any document counts as a copy.

Texts are equal when identical after each run of ``[\\x20\\x09-\\x0D]`` becomes
one space.  A null text counts as empty, so null and empty texts are copies of
each other.  Of equal texts the row with the smallest key stays; a null key
comes after all others, and of rows with the same key the first in the files
stays.  No other column is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.staging import maybe_in, new_folder, stage, unused

# Files of arrivals that one micro-batch takes.
FILES_PER_BATCH = 10_000

_STATE_SETTINGS = {
    # Each open database takes 4 MB of local disk at least, so none stays open after its commit.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "100",
}


def _first() -> Column:
    """The smallest key, with the place of its content; null keys come last."""
    return F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "_place")).alias("first")


def normalised(text: str) -> Column:
    """The text with each run of white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    """The 32 bytes of a text's SHA-256 digest."""
    return F.unhex(F.sha2(text, 256))


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def located(docs: DataFrame, name: str = "_place") -> DataFrame:
    """Add a column with the file and row that hold each document's content."""
    def added(rows: DataFrame) -> DataFrame:
        origin = rows.metadataColumn("_metadata")
        return rows.withColumn(name, F.struct(F.xxhash64(origin["file_path"]).alias("file"), origin["row_index"].alias("row")))

    try:
        return added(docs)
    except AnalysisException:  # the rows don't come straight from files
        return added(stage(docs, "documents"))


def first_seen(arrivals: DataFrame, checkpoint: str) -> DataFrame:
    """Run a stream of arrivals to its end; return the state it leaves.

    ``arrivals`` streams ``digest``, ``key`` and ``_place``.  The state keeps
    ``first`` (the smallest key with its locator) and ``copies`` for each digest.
    Starting again with the same checkpoint takes up only what has arrived since.
    """
    spark = arrivals.sparkSession
    kept = arrivals.groupBy("digest").agg(_first(), F.count("*").alias("copies"))
    with _settings(spark, _STATE_SETTINGS):
        kept.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start().awaitTermination()
        state = spark.read.format("statestore").load(checkpoint)
        first, copies = (f.name for f in state.schema["value"].dataType.fields)
        return stage(state.select("key.digest", F.col("value")[first].alias("first"),
                                  F.col("value")[copies].alias("copies")), "first-seen")


def _decisions(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Decide on rows of ``key``, ``text`` and ``_place``."""
    spark = docs.sparkSession
    folder = new_folder(spark, "arrivals")
    docs.select(digest(normalised("text")).alias("digest"), "key", "_place").write.parquet(folder)
    arrivals = spark.read.parquet(folder)
    stream = spark.readStream.schema(arrivals.schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(folder)
    seen = first_seen(stream, new_folder(spark, "state"))
    # The smallest and largest texts of a digest are equal if and only if all its
    # texts are.  Both are found before the shuffle, so large groups cost little.
    content = docs.select(digest(normalised("text")).alias("digest"), normalised("text").alias("content"), "key", "_place")
    hits = seen.where("copies > 1").select("digest")
    differing = stage(maybe_in(content, hits, "digest").groupBy("digest").agg(
        F.min("content").alias("low"), F.max("content").alias("high")).where("low <> high").select("digest"), "differing")
    if differing.isEmpty():
        return arrivals.join(seen, "digest")
    # Different texts share a digest: group those by their bytes.
    shared = stage(content.join(differing, "digest", "left_semi"), "collisions")
    groups = shared.groupBy("content").agg(_first(), F.count("*").alias("copies"))
    settled = shared.join(groups, "content").select("digest", "key", "_place", "first", "copies")
    return arrivals.join(differing, "digest", "left_anti").join(seen, "digest").unionByName(settled)


def duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
               digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row for each document: ``keep`` (the key of the row that stays),
    ``group_size``, ``kept`` and ``digest``."""
    rows = located(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
    return _decisions(rows, digest).select(
        F.col("key").alias(key), F.col("first.key").alias("keep"), F.col("copies").alias("group_size"),
        (F.col("_place") == F.col("first._place")).alias("kept"), "digest")


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    place = unused(docs, "_place")
    docs = located(docs, place)
    found = _decisions(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(place).alias("_place")), sha256)
    gone = found.where("_place <> first._place").select(F.col("_place").alias(place))
    return docs.join(gone, place, "left_anti").drop(place)
