"""Large product feed files, split by many tasks.

Spark cuts a file into blocks and each block into rows at closing braces.  Whether a
brace ends an element depends on all text before it, since a quote turns what
follows into a string.  So each block is summed up for both cases, in a string or not;
sums over a file's blocks then tell where each begins, and the blocks are split
independently.  An element that runs over several blocks is put together again.

A file without valid JSON has a NULL record, as has one with an element above
``LONGEST_ELEMENT`` bytes.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LONGEST_ELEMENT = 1 << 30
# Stands for text that is too long; no JSON holds this character.
_BROKEN = "\0"
_ESCAPED = re.compile(r"\\.", re.DOTALL)
_PIECES = "file_path string, origin long, place long, block long, text string, ended boolean"
_SUMMARY = "file_path string, block long, flips int, levels array<long>, lowest array<long>"


def _after(text: str, inside: int, level: int) -> tuple[int, int]:
    """Where text leads: whether into a string, and under how many open brackets."""
    parts = _ESCAPED.sub("", text).split('"')
    plain = "".join(parts[inside::2])
    opened = plain.count("{") + plain.count("[") - plain.count("}") - plain.count("]")
    return (inside + len(parts) - 1) % 2, level + opened


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _summaries(rows: DataFrame) -> DataFrame:
    """For each block, whether it leads in or out of a string, and for both ways to begin, the
    change of level and the lowest level behind a closing brace."""
    schema = pa.schema([("file_path", pa.string()), ("block", pa.int64()), ("flips", pa.int32()),
                        ("levels", pa.list_(pa.int64())), ("lowest", pa.list_(pa.int64()))])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (path, block), group in itertools.groupby(_rows(batches), lambda row: row[:2]):
            inside, levels, lowest = [0, 1], [0, 0], [1 << 60, 1 << 60]
            for number, (_, _, text) in enumerate(group):
                for case in (0, 1):
                    if (block or number) and not inside[case]:
                        levels[case] -= 1
                        lowest[case] = min(lowest[case], levels[case])
                    inside[case], levels[case] = _after(text, inside[case], levels[case])
            yield path, block, inside[0], levels, lowest

    return rows.select("file_path", "block", "text").mapInArrow(lambda b: _batches(summed(b), schema), _SUMMARY)


def _beginnings(summaries: DataFrame) -> DataFrame:
    """Where each block begins: ``inside`` a string or not, its ``level``, the ``origin`` (the last block
    before it in which an element ends, or -1), and whether its first element is ``too_long``."""
    blocks = Window.partitionBy("file_path").orderBy("block")
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    found = summaries.withColumn("inside", (F.coalesce(F.sum("flips").over(before), F.lit(0)) % 2).cast("int"))
    found = found.withColumn("level", F.coalesce(F.sum(F.get("levels", "inside")).over(before), F.lit(0)))
    ending = F.when(F.col("level") + F.get("lowest", "inside") <= 1, F.col("block"))
    found = found.withColumn("ending", ending).withColumn("origin", F.coalesce(F.last("ending", True).over(before), F.lit(-1)))
    until = F.coalesce(F.first("ending", True).over(blocks.rowsBetween(0, Window.unboundedFollowing)),
                       F.max("block").over(Window.partitionBy("file_path")))
    return found.select("file_path", "block", "inside", "level", "origin",
                        (until - F.greatest("origin", F.lit(0)) > LONGEST_ELEMENT).alias("too_long"))


def _pieces(rows: DataFrame) -> DataFrame:
    """Cut ordered rows behind each element.  The text around a block's border belongs to ``place`` -1 of its origin."""
    schema = pa.schema([("file_path", pa.string()), ("origin", pa.int64()), ("place", pa.int64()), ("block", pa.int64()),
                        ("text", pa.string()), ("ended", pa.bool_())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (path, block, inside, level, origin, too_long), group in itertools.groupby(_rows(batches), lambda row: row[:6]):
            place, held = -1, []
            for number, (*_, text) in enumerate(group):
                if block or number:
                    held.append("}")
                    level -= not inside
                    if not inside and level <= 1:
                        yield path, origin, place, block, _BROKEN if too_long and place < 0 else "".join(held), True
                        origin, place, held = block, place + 1, []
                held.append(text)
                inside, level = _after(text, inside, level)
            yield path, origin, -1, block, _BROKEN if too_long and place < 0 else "".join(held), False

    return rows.mapInArrow(lambda b: _batches(cut(b), schema), _PIECES)


def _as_array(text: Column, first: Column, ended: Column) -> Column:
    """A part of a JSON array as an array of its own; empty where it can't follow the part before it."""
    alone = (F.when(first, text)
             .when(text.rlike(r"^[ \t\r\n]*,[ \t\r\n]*[^\] \t\r\n]"), F.regexp_replace(text, r"^[ \t\r\n]*,", "["))
             .when(text.rlike(r"^[ \t\r\n]*\]") & ~ended, F.concat(F.lit("["), text)))
    return F.coalesce(F.concat(alone, F.when(ended, "]").otherwise("")), F.lit(""))


def array_parts(files: DataFrame) -> DataFrame:
    """Split files into arrays of few elements each: ``file_path`` and ``value``.

    ``files`` is a text source with ``}`` as its line separator.  Its rows are
    written to the checkpoint folder, so that all steps see the same blocks.
    """
    rows = files.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("row"), F.col("value").alias("text")).checkpoint()
    ordered = (rows.join(_beginnings(_summaries(rows)), ["file_path", "block"])
               .repartition("file_path", "block").sortWithinPartitions("file_path", "block", "row")
               .select("file_path", "block", "inside", "level", "origin", "too_long", "text"))
    parts = _pieces(ordered).groupBy("file_path", "origin", "place").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "text"))), lambda x: x.text), "").alias("text"),
        F.bool_or("ended").alias("ended"))
    return parts.select("file_path", _as_array(F.col("text"), F.col("origin") < 0, F.col("ended")).alias("value"))
