"""Dense 1-based sequence numbers in a global order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dense_index(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... following ``order`` (which must be unique).

    The rows are range-partitioned and sorted, then checkpointed to the
    session's checkpoint folder so partition contents are fixed.  Each
    partition's row count (one small row per partition) gives its offset;
    ``monotonically_increasing_id`` gives the position inside a partition.
    No step holds all rows in one task.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, total = {}, 0
    for pid, n in counts:
        offsets[pid] = total
        total += n
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("bigint")).limit(0)
    offset_map = F.create_map(*[x for pid, off in offsets.items()
                                for x in (F.lit(pid), F.lit(off).cast("bigint"))])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.withColumn(name, offset_map[F.col("_pid")] + local + 1).drop("_pid", "_mid")
