"""Mix sources to target weights, with a cap on repetition.

Sources share all words by weight.  A source stops at ``max_epochs`` times its
own size, and what it cannot take is shared among the others by weight, until no
source is above its cap.  A source's target is met by whole repetitions of all its
documents and one more copy of some, drawn in a seeded order up to the fraction
that is left.  A document that no longer fits is passed over, and the next ones are
tried until none fits.

A null text has size 0; a null source is a source of its own, after all others.
Rows with equal keys draw alike, so they are taken equally often.  Runs with the
same seed agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfline.llm.staging import stage, unused

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
SEED = 17
# Positions are below this.
END = 1 << 62


def word_count(text: str) -> Column:
    """Runs of characters that are no white space."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(key: str, seed: int) -> Column:
    """A seeded position from 0 to 2**62 that depends on the row's key only."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.lit(END))


def _bucket(draw: Column, buckets: Column) -> Column:
    return F.shiftright(F.shiftright(draw, 31) * buckets, 31)


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources in order, null last."""
    spark = sources.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col("source").asc_nulls_last()]
    ranged = stage(sources.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                   .withColumn("_part", F.spark_partition_id()), "sources")
    # One row for each partition, however many sources there are.
    before = ranged.groupBy("_part").agg(F.count("*").alias("n")).select(
        "_part", (F.sum("n").over(Window.orderBy("_part")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1 + F.col("before")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    return ranged.join(before, "_part").withColumn("weight", turn).drop("_part", "before")


def fill(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    The level is the words that a unit of weight receives.  Each round clamps the
    sources whose share is above their cap and raises the level for the rest.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, cap)).alias("clamped"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        after = ((row.total or 0) - (row.clamped or 0.0)) / row.weights if row.weights else level
        if after <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = after


def _stretches(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Stretches of positions in which a source takes all documents that still fit.

    ``rows`` has ``source``, ``draw``, ``size`` and ``bucket``.  Each round sums the
    documents that fit up to the first that exceeds what is left, and goes on behind
    it.  Sums run over ranges of positions; only the range where they end is put in order.
    """
    state = stage(sources.where("rest > 0").select("source", F.lit(0).cast("long").alias("start"), F.col("rest").alias("left")), "left")
    found = None
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    by_draw = Window.partitionBy("source").orderBy("draw")
    while True:
        fits = rows.alias("r").join(F.broadcast(state.alias("s")), F.col("r.source").eqNullSafe(F.col("s.source"))).where(
            "draw >= start AND size > 0 AND size <= left").select("r.*", "start", "left")
        sums = stage(fits.groupBy("source", "bucket").agg(F.sum("size").alias("size"), F.first("start").alias("start"), F.first("left").alias("left"))
                     .withColumn("upto", F.sum("size").over(by_bucket)), "range-sums")
        # The first range that exceeds what is left, if any, and the words before it.
        ends = sums.groupBy("source").agg(
            F.first("start").alias("start"), F.first("left").alias("left"), F.min(F.when(F.col("upto") > F.col("left"), F.col("bucket"))).alias("last"),
            F.coalesce(F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))), F.lit(0)).alias("before"))
        inner = fits.alias("f").join(F.broadcast(ends.alias("e")), F.col("f.source").eqNullSafe(F.col("e.source")) & (F.col("bucket") == F.col("last")))
        inner = inner.select("f.source", "draw", "size", "before", "e.left").withColumn("upto", F.col("before") + F.sum("size").over(by_draw))
        stops = inner.groupBy("source").agg(F.min(F.when(F.col("upto") > F.col("left"), F.col("draw"))).alias("stop"),
                                            F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))).alias("taken"))
        done = stage(ends.alias("e").join(stops.alias("t"), F.col("e.source").eqNullSafe(F.col("t.source")), "left").select(
            "e.source", "start", F.coalesce("stop", F.lit(END)).alias("stop"), F.col("left").alias("most"),
            (F.col("left") - F.coalesce("taken", "before")).alias("left")), "stretches")
        found = done if found is None else found.unionByName(done)
        state = done.where(F.col("stop") < END).select("source", (F.col("stop") + 1).alias("start"), "left")
        if state.isEmpty():
            return found


def plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How each source is taken: ``whole`` repetitions, and one more of some documents.

    ``sized`` has ``source``, ``size`` and ``draw``.  ``more`` holds stretches of
    positions with the ``draws`` that are taken there or, if these are fewer, left out.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = stage(fill(stage(cyclic_weights(sources, weights), "weights"), max_epochs), "targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    sources = (sources.withColumn("whole", whole)
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
               .withColumn("buckets", F.ceil(F.sqrt("n")).cast("long")))
    same = F.col("d.source").eqNullSafe(F.col("s.source"))
    rows = stage(sized.groupBy("source", "draw").agg(F.sum("size").alias("size")).alias("d").join(sources.alias("s"), same).select(
        "s.source", "draw", "size", _bucket(F.col("draw"), F.col("buckets")).alias("bucket")), "positions")
    stretches = stage(_stretches(rows, sources), "all-stretches")
    inside = rows.where("size > 0").alias("d").join(F.broadcast(stretches.alias("s")), same & F.expr("draw >= start AND draw < stop")).select(
        "s.source", "start", "stop", "draw", (F.col("size") <= F.col("most")).alias("taken"))
    # The shorter list: few documents are long beside what is left, or few still fit.
    counts = stage(inside.groupBy("source", "start", "stop").agg((2 * F.count_if("taken") <= F.count("*")).alias("listed")), "lists")
    listed = inside.alias("d").join(F.broadcast(counts.alias("s")), same & (F.col("d.start") == F.col("s.start"))).where("taken = listed")
    lists = listed.groupBy("s.source", "s.start").agg(F.collect_list("draw").alias("draws"))
    none = F.array().cast("array<long>")
    more = counts.alias("s").join(lists.alias("d"), same & (F.col("d.start") == F.col("s.start")), "left").groupBy("s.source").agg(
        F.collect_list(F.struct("s.start", "stop", "listed", F.coalesce("draws", none).alias("draws"))).alias("more"))
    return stage(sources.alias("s").join(more.alias("d"), same, "left").select(
        "s.source", "source_size", "target", "whole", "more"), "mix")


def times(draw: Column, mix: str = "") -> Column:
    """How often a row at this position is taken; ``mix`` prefixes its source's plan."""
    more = F.exists(f"{mix}more", lambda x: (draw >= x.start) & (draw < x.stop) & (F.array_contains(x.draws, draw) == x.listed))
    return F.col(f"{mix}whole") + F.coalesce(more, F.lit(False)).cast("long")


def sized_documents(docs: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    """Each document's size and seeded position."""
    return stage(docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                             word_count(text).alias("size"), _draw(key, seed).alias("draw")), "sizes")


def mixed_words(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """One row for each document: its size, its source's size and target, and the words taken."""
    sized = sized_documents(docs, key, text, source, seed)
    mix = plan(sized, weights).withColumnRenamed("source", "mixed")
    return sized.join(mix, F.col("source").eqNullSafe(F.col("mixed"))).select(
        F.col("key").alias(key), "size", "source_size", "target", (F.col("size") * times(F.col("draw"))).alias("taken"))


def mixture(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
            weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken."""
    mixed, taken, copy = (unused(docs, name) for name in ("_source", "_mix", "_copy"))
    mix = plan(sized_documents(docs, key, text, source, seed), weights).select(
        F.col("source").alias(mixed), F.struct("whole", "more").alias(taken))
    rows = docs.join(mix, F.col(source).cast("string").eqNullSafe(F.col(mixed)))
    copies = F.array_repeat(F.lit(True), times(_draw(key, seed), f"{taken}.").cast("int"))
    return rows.withColumn(copy, F.explode(copies)).select(*[F.col(f"`{name}`") for name in docs.columns])
