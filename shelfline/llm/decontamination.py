"""Benchmark decontamination: find passages of test items in training documents.

A passage is a *window* of ten consecutive words of an item; an item of fewer words is
one window as a whole.  A document's word is hit if it lies inside an occurrence of a
window.

Method: winnowing.  Every run of five words is hashed, and of any six consecutive hashes
the smallest is kept as a fingerprint, the first one of equals.  Ten equal words hold the
same six hashes on both sides, so each shared window has at least one fingerprint in
common.  Matching fingerprints are then extended word by word to both sides, which also
settles hash collisions.  For items shorter than a window every run of their length is a
fingerprint.  All steps are DataFrame functions.

A bitmap of fixed size marks the hashes of the items.  Documents are read once and give
off only fingerprints that it marks, each with the few words around it.  A benchmark of any
size works, as the bitmap merely drops fewer of them before the join.

Words are runs of digits, the letters a-z and all characters outside ASCII, after A-Z
are lower-cased.  Null and empty texts have no words and no hits.  Every row is judged by
its own text, also where rows or ids repeat.  Items that share an id count once, and items
without an id are looked for but not counted.  Without items nothing is hit.  Other columns
are not read.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.staging import stage

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
RUN = 5
# Bits of the filter over the items' hashes.
FILTER_BITS = 1 << 18
HIGH_HALF = -(1 << 32)


def words(text: Column) -> Column:
    """The lower-cased words of a text."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, SEPARATORS), ""), F.array().cast("array<string>"))


def _sliding(rows: DataFrame, name: str, size: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace array ``name`` by one value for each ``size`` neighbours in it.

    Neighbours are combined in pairs, then pairs of pairs; the last two parts may overlap.
    """
    rows, span = rows.withColumn("_left", F.greatest(F.size(name) - size + 1, F.lit(0))), 1
    while span < size:
        step = min(span, size - span)
        rows = rows.withColumn(name, F.zip_with(name, F.slice(name, step + 1, F.size(name)), combine))
        span += step
    return rows.withColumn(name, F.slice(name, 1, F.col("_left"))).drop("_left")


def fingerprinted(texts: DataFrame, window: int, marked: Column | None = None) -> DataFrame:
    """Add the fingerprints of ``words`` for windows of so many words to the array ``found``.

    Each has its ``window``, ``hash`` and ``place``.  ``before`` holds the words to its left,
    nearest first, and ``after`` its own and those to its right, as far as a window around
    it can reach.  ``marked`` is a bitmap of the hashes to give off; without it all are.
    """
    run = RUN if window == WINDOW else window
    around = window - run
    rows = texts.withColumn("_picked", F.transform("words", lambda word: F.xxhash64(word)))
    rows = _sliding(rows, "_picked", run, lambda a, b: F.xxhash64(a, b))
    # The place in the lower half of each number makes the first of equal hashes the smallest.
    rows = rows.withColumn("_picked", F.transform("_picked", lambda h, i: h.bitwiseAND(F.lit(HIGH_HALF)).bitwiseOR(i + 1)))
    if around:
        rows = _sliding(rows, "_picked", around + 1, lambda a, b: F.least(a, b))
        rows = rows.withColumn("_picked", F.array_distinct("_picked"))
    if marked is not None:
        rows = rows.withColumn("_picked", F.filter("_picked", lambda code: _is_marked(marked, F.shiftright(code, 32))))

    def found(code: Column) -> Column:
        place = code.bitwiseAND(F.lit(~HIGH_HALF)).cast("int")
        first = F.greatest(place - around, F.lit(1))
        return F.struct(F.lit(window).alias("window"), F.shiftright(code, 32).alias("hash"), place.alias("place"),
                        F.reverse(F.slice("words", first, place - first)).alias("before"),
                        F.slice("words", place, window).alias("after"))

    more = F.transform("_picked", found)
    return rows.withColumn("found", F.concat("found", more) if "found" in texts.columns else more).drop("_picked")


def _is_marked(marked: Column, code: Column) -> Column:
    bit = F.pmod(code, F.lit(FILTER_BITS)).cast("int")
    return F.getbit(F.element_at(marked, (F.shiftright(bit, 6) + 1)), bit.bitwiseAND(F.lit(63))) == 1


def _bitmap(hashes: DataFrame) -> Column:
    """A constant array of FILTER_BITS bits in which those of the given ``hash`` values are set."""
    bit = F.pmod("hash", F.lit(FILTER_BITS)).cast("int")
    parts = hashes.groupBy(F.shiftright(bit, 6).alias("part")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(hash, {FILTER_BITS}) & 63 AS int))")).alias("bits"))
    bits = {row.part: row.bits for row in parts.collect()}  # at most FILTER_BITS / 64 rows
    return F.split(F.lit(",".join(str(bits.get(i, 0)) for i in range(FILTER_BITS // 64))), ",").cast("array<bigint>")


def _equal_ahead(one: Column, other: Column) -> Column:
    """How many words two lists have in common from their start."""
    same = F.zip_with(one, other, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")


def searched(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
             item: str = "item_id", item_text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Read all documents once for windows of the items.

    Returns the documents as id, ``text_hash`` (tells texts with a common id apart) and
    ``n_words``, and the stretches in which windows occur: id, ``text_hash``, ``item``, and the
    words from ``first`` up to before ``end``, counted from 1.  Stretches can overlap.
    """
    size = F.least(F.size("words"), F.lit(WINDOW))
    items = stage(items.select(F.col(item).alias("item"), words(F.col(item_text)).alias("words"))
                  .where(F.size("words") > 0).distinct(), "benchmark-words")
    parts = []
    read = docs.select(key, F.xxhash64(text).alias("text_hash"), words(F.col(text)).alias("words"))
    for row in items.select(size.alias("window")).distinct().collect():  # at most WINDOW rows
        part = stage(fingerprinted(items.where(size == row.window), row.window).select("item", F.inline("found")),
                     "item-fingerprints")
        read = fingerprinted(read, row.window, _bitmap(part))
        parts.append(part)
    if not parts:
        read = read.withColumn("found", F.array().cast(_FOUND))
        parts = [items.select("item", F.inline(F.array().cast(_FOUND)))]
    read = stage(read.select(key, "text_hash", F.size("words").cast("long").alias("n_words"), "found"), "document-fingerprints")
    wanted = reduce(DataFrame.unionAll, parts).select(
        "item", "window", "hash", F.col("before").alias("_before"), F.col("after").alias("_after"))
    matches = read.select(key, "text_hash", F.inline("found")).join(wanted, ["window", "hash"])
    left, right = _equal_ahead(F.col("before"), F.col("_before")), _equal_ahead(F.col("after"), F.col("_after"))
    run = F.when(F.col("window") == WINDOW, RUN).otherwise(F.col("window"))
    stretches = (matches.withColumns({"left": left, "right": right})
                 .where((F.col("right") >= run) & (F.col("left") + F.col("right") >= F.col("window")))
                 .select(key, "text_hash", "item", (F.col("place") - F.col("left")).alias("first"),
                         (F.col("place") + F.col("right")).alias("end")))
    return read.drop("found"), stretches


_FOUND = "array<struct<window:int,hash:bigint,place:int,before:array<string>,after:array<string>>>"


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each document's text stands in benchmark items.

    Returns the id, ``n_words``, ``n_hit`` (words inside shared windows) and ``items`` (the
    sorted ids, as text, of the items found), one row for each row of ``docs``.
    """
    own = [key, "text_hash"]
    read, stretches = searched(docs, items, key, text, item, item_text)
    hits = stage(stretches.distinct(), "shared-stretches")
    before = Window.partitionBy(*own).orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("end") - F.greatest("first", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    covered = (hits.select(*own, "first", "end").distinct().withColumn("new", new)
               .groupBy(*own).agg(F.sum("new").alias("n_hit")))
    named = hits.select(*own, F.col("item").cast("string").alias("item")).distinct().groupBy(*own).agg(
        F.sort_array(F.collect_list("item")).alias("items"))
    for part in (covered, named):
        part = part.withColumnRenamed(key, "_key").withColumnRenamed("text_hash", "_hash")
        same = read[key].eqNullSafe(part["_key"]) & (read["text_hash"] == part["_hash"])
        read = read.join(part, same, "left").drop("_key", "_hash")
    return read.select(key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                       F.coalesce("items", F.array().cast("array<string>")).alias("items"))
