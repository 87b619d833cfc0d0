"""Tables that cut lineage, and rows dealt out by group."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import checkpoint_root

# Buckets of the filter in ``maybe_in``: at most so many integers are broadcast.
FILTER_BUCKETS = 1 << 18


# Every path that this process has made with ``new_folder``, in order.
FOLDERS: list[str] = []


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path in the cluster's shared checkpoint folder."""
    FOLDERS.append(f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}")
    return FOLDERS[-1]


def drop_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete work tables that this process made and that no unfinished result needs."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for folder in folders:
        if folder in FOLDERS:
            FOLDERS.remove(folder)
            path = hadoop.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then survive the loss of executors without repeating earlier ones.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that the table doesn't have."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def maybe_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not among ``keys``, without a shuffle of ``rows``.

    Keys fall into a fixed number of hash buckets, so what is broadcast has a
    fixed bound at any input size.  Rows of wanted keys always stay; callers
    join or group afterwards to settle the rest.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(FILTER_BUCKETS)).cast("int")
    wanted = keys.select(bucket.alias("_bucket")).distinct()
    return (rows.withColumn("_bucket", bucket)
            .join(F.broadcast(wanted), "_bucket", "left_semi").drop("_bucket"))


def in_blocks(rows: DataFrame, group: str, size: str, block: int, member: str) -> DataFrame:
    """Deal each group's rows out so that any two of them meet in one small group.

    A group of up to ``block`` rows stays whole.  A larger one is split into
    blocks by a hash of ``member``, and every pair of blocks forms a group of its
    own.  Adds ``low`` and ``high`` (the pair) and ``own`` (the row's block);
    rows arrive sorted by group and pair.
    """
    parts = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64(F.lit("block"), member), parts).cast("int")
    return (rows.withColumn("_parts", parts).withColumn("own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("low", F.least("own", "_other")).withColumn("high", F.greatest("own", "_other"))
            .drop("_parts", "_other")
            .repartition(F.col(group), F.col("low"), F.col("high"))
            .sortWithinPartitions(group, "low", "high"))


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows from batches that are sorted by ``keys``.

    After the last one, memory that the worker keeps for reuse goes back to the system.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for name in keys:
            column = batch.column(name)
            change[1:] |= column.slice(1).to_numpy(zero_copy_only=False) != column.slice(
                0, batch.num_rows - 1).to_numpy(zero_copy_only=False)
        starts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        first = tuple(batch.column(name)[0].as_py() for name in keys)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip(starts[:-1], starts[1:]):
            if held and start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
        last = tuple(batch.column(name)[-1].as_py() for name in keys)
    if held:
        yield pa.Table.from_batches(held)
    held = []
    pa.default_memory_pool().release_unused()
