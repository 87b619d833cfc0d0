"""Type-2 slowly changing dimension history, computed set-based.

A history table holds one row per version of a key, with a half-open
validity interval ``[valid_from, valid_to)`` and an ``is_current`` flag.  A
*load* merges one batch into the history at load time ``T``:

1. Exact repeats in the batch are dropped.  One *winner* per key is chosen
   (greatest version column, then the tracked columns in order, each
   descending with NULLs last); the other rows are *superseded*.
2. Each winner is compared with its key's current row (keys match
   null-safely).  A key with no current row is *new*: its winner opens a
   version and its superseded rows are kept as zero-length closed versions.
   A *changed* key closes its current row at ``T`` and opens the winner; its
   superseded rows are dropped.  Unchanged and absent keys are untouched.

Because a load only touches each key's current row, a sequence of loads is
independent per key.  :func:`replay` therefore applies any number of loads
in one pass: batch rows of all loads are shuffled and sorted once by key, and
each key's winners are walked in load order with window functions (running
``last`` and ``max``, run ids, ``lead``).  The result
equals applying the loads one at a time, which is what a single incremental
load does too -- it is simply a replay of one load.

Change rules (``HistorySpec.rule``):

``default``
    changed if a tracked column differs null-safely, or the winner's version
    column is later than the current row's.
``ignore_stale``
    as ``default``, but a winner whose version column is earlier than the
    current row's never counts as changed.
``strict``
    changed only if a tracked column is non-NULL on both sides and differs.
    The state after a load then depends on which earlier winners were
    accepted, so this rule walks each key's winners in one Python function per
    partition rather than with window functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.keys import differs
from shelfline.schemas import (PRICE_KEYS, PRICE_TRACKED, PRODUCT_KEYS, PRODUCT_TRACKED,
                               RAW_PRICES, RAW_PRODUCTS)

HISTORY_COLUMNS = ["valid_from", "valid_to", "is_current", "ingestion_timestamp"]
LOAD_COLUMNS = ["load_ts", "load_id"]


@dataclass(frozen=True)
class HistorySpec:
    """What identifies, orders and compares the versions of one entity."""

    table_name: str
    keys: list[str]
    tracked: list[str]
    columns: list[str]
    version_col: str | None = None
    rule: str = "default"
    schema: T.StructType = field(default=None, compare=False)

    def with_rule(self, rule: str) -> "HistorySpec":
        if rule not in ("default", "ignore_stale", "strict"):
            raise ValueError(f"unknown change rule {rule!r}")
        return replace(self, rule=rule)

    @property
    def history_columns(self) -> list[str]:
        return self.columns + HISTORY_COLUMNS

    def winner_order(self) -> list[Column]:
        cols = ([self.version_col] if self.version_col else []) + self.tracked
        return [F.col(c).desc_nulls_last() for c in cols]


PRODUCTS = HistorySpec(
    table_name="products_v2", keys=PRODUCT_KEYS, tracked=PRODUCT_TRACKED,
    columns=[f.name for f in RAW_PRODUCTS.fields], version_col="updated_on",
    schema=RAW_PRODUCTS)
PRICES = HistorySpec(
    table_name="prices", keys=PRICE_KEYS, tracked=PRICE_TRACKED,
    columns=[f.name for f in RAW_PRICES.fields], schema=RAW_PRICES)


@dataclass
class Replay:
    """Result of applying loads to a history.

    ``history``: the whole new history.  ``changes``: only the versions that
    the loads opened or closed, with the load that did either (``opened_by``,
    ``closed_by``).  ``classes``: one row per load and
    batch key -- load_id, load_ts, the key, ``class`` (new, changed,
    unchanged) and ``batch_rows`` (the key's distinct batch rows).
    ``load_stats``: one row per load -- load_id, records_processed (batch
    rows, repeats included), records_inserted, records_updated.
    """

    history: DataFrame
    changes: DataFrame
    classes: DataFrame
    load_stats: DataFrame


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def _load_order() -> list[Column]:
    # Existing current rows carry NULL load columns and come first.
    return [F.col("load_ts").asc_nulls_first(), F.col("load_id").asc_nulls_first()]


def empty_history(spark, spec: HistorySpec) -> DataFrame:
    schema = T.StructType(spec.schema.fields + [
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("ingestion_timestamp", T.TimestampNTZType())])
    return spark.createDataFrame([], schema)


def replay(batches: DataFrame, spec: HistorySpec, history: DataFrame | None = None) -> Replay:
    """Apply every load in ``batches`` to ``history`` (empty when None).

    ``batches`` holds the entity columns plus ``load_ts`` (the load time T,
    TIMESTAMP_NTZ) and ``load_id`` (BIGINT); loads apply in (load_ts,
    load_id) order, all after those in ``history``.
    Rows of failed loads must already be excluded.
    """
    keys, cols = spec.keys, spec.columns
    frame, closed = batches.select(*LOAD_COLUMNS, *cols), None
    if history is not None:
        closed = history.filter(~F.coalesce(F.col("is_current"), F.lit(False)))
        opened_by = F.col("opened_by") if "opened_by" in history.columns else F.lit(None).cast("bigint")
        frame = history.filter(F.col("is_current")).select(
            F.lit(None).cast("timestamp_ntz").alias("load_ts"), F.lit(None).cast("bigint").alias("load_id"), *cols,
            F.lit(True).alias("_init"), opened_by.alias("opened_by"), "valid_from", "valid_to", "ingestion_timestamp",
        ).unionByName(frame.withColumn("_init", F.lit(False)), allowMissingColumns=True)

    # 1. One shuffle by key, of the rows as they came.  The sort below serves every later window.
    frame = frame.repartition(*keys)
    if history is None:
        frame = frame.withColumns({"_init": F.lit(False), "valid_to": F.lit(None).cast("timestamp_ntz"),
                                   "opened_by": F.col("load_id"), "valid_from": F.col("load_ts"),
                                   "ingestion_timestamp": F.col("load_ts")})
    else:
        frame = frame.withColumns({name: F.when(F.col("_init"), F.col(name)).otherwise(F.col(load)) for name, load in (
            ("opened_by", "load_id"), ("valid_from", "load_ts"), ("ingestion_timestamp", "load_ts"))})

    # 2. Each load's winner of a key comes first, and exact repeats follow each other.
    w_load = Window.partitionBy(*keys, *LOAD_COLUMNS)
    w_row, w_key = w_load.orderBy(*_row_order(spec)), _key_window(spec)
    row = F.struct(*cols)
    ranked = (frame
              .withColumn("_rank", F.row_number().over(w_row))
              .withColumn("_repeat", (F.col("_rank") > 1) & ~F.col("_init") & row.eqNullSafe(F.lag(row).over(w_row)))
              .withColumn("_place", F.row_number().over(w_key))
              # All rows of a key's first load count one and the same load as the first.
              .withColumn("_first_new", ~F.col("_init") & (F.col("_place") == F.col("_rank"))))
    classified = _classify(ranked, spec)

    # 3. Versions: existing current rows plus new and changed winners, each closed by the next
    #    version of its key, and the rows that a key's first load superseded.
    superseded = (F.col("_rank") > 1) & F.col("_first_new") & ~F.col("_repeat")
    merged = classified.where(_is_version() | superseded).select(
        *cols, "valid_from",
        F.when(superseded, F.col("load_ts")).otherwise(F.coalesce("_next.load_ts", "valid_to")).alias("valid_to"),
        "ingestion_timestamp", "opened_by",
        F.when(superseded, F.col("load_id")).otherwise(F.col("_next.load_id")).alias("closed_by"),
        (F.col("_init") & F.col("_next").isNull()).alias("_untouched")).withColumn("is_current", F.col("valid_to").isNull())
    changes = merged.filter(~F.col("_untouched")).select(*spec.history_columns, "opened_by", "closed_by")
    new_history = merged.select(*spec.history_columns)
    if closed is not None:
        new_history = closed.select(*spec.history_columns).unionByName(new_history)

    batch_part = classified.withColumn("_rows", F.count_if(~F.col("_repeat")).over(w_load)).filter(
        ~F.col("_init") & (F.col("_rank") == 1))
    classes = batch_part.select(
        "load_id", "load_ts", *keys, F.col("_class").alias("class"),
        F.col("_rows").cast("bigint").alias("batch_rows"))

    # 4. Per-load counts in one aggregate.
    load_stats = classified.filter(~F.col("_init")).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("records_processed"),
        F.count_if(_is_version() | superseded).alias("records_inserted"),
        F.count_if(F.col("_class") == "changed").alias("records_updated"))
    return Replay(history=new_history, changes=changes, classes=classes, load_stats=load_stats)


def _row_columns(spec: HistorySpec) -> list[str]:
    """What orders a load's rows of one key: the winner comes first, equal rows are side by side."""
    ordered = [*([spec.version_col] if spec.version_col else []), *spec.tracked]
    return ordered + [c for c in spec.columns if c not in (*spec.keys, *ordered)]


def _row_order(spec: HistorySpec) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in _row_columns(spec)]


def _key_window(spec: HistorySpec):
    """A key's rows load by load, each load's winner first."""
    return Window.partitionBy(*spec.keys).orderBy(*_load_order(), *_row_order(spec))


def _is_version() -> Column:
    return F.coalesce(F.col("_class").isin("init", "new", "changed"), F.lit(False))


def _classify(ranked: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add ``_class`` (init, new, changed, unchanged) to each load's winner of a key, NULL to
    other rows, and ``_next``: the load of the next version, for rows that are versions."""
    if spec.rule == "strict":
        return _classify_strict(ranked, spec)
    tracked, ver, w_key = spec.tracked, spec.version_col, _key_window(spec)
    before = w_key.rowsBetween(Window.unboundedPreceding, -1)
    winner = F.col("_rank") == 1
    df = ranked.withColumn("_first", F.col("_place") == 1)

    def last_before(condition: Column) -> Column:
        return F.last(F.when(condition, F.struct(*tracked)), ignorenulls=True).over(before)

    if spec.rule == "default":
        df = df.withColumn("_kept", last_before(winner))
        df = df.withColumn("_content_changed", winner & ~F.col("_first") & _any(
            [differs(F.col(c), F.col("_kept").getField(c)) for c in tracked]))
        changed = F.col("_content_changed")
        if ver:
            df = df.withColumn("_run", F.count_if(F.col("_first") | F.col("_content_changed")).over(
                w_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            # Runs only go up, so the greatest pair holds the latest run and its greatest source time.
            newest = F.max(F.when(winner, F.struct("_run", ver))).over(before)
            df = df.withColumn("_newest", newest)
            changed = changed | F.coalesce(
                (F.col("_newest._run") == F.col("_run")) & (F.col(ver) > F.col("_newest").getField(ver)), F.lit(False))
    elif spec.rule == "ignore_stale":
        if not ver:
            raise ValueError("ignore_stale needs a version column")
        df = df.withColumn("_max_before", F.max(F.when(winner, F.col(ver))).over(before))
        df = df.withColumn("_accepted", winner & (F.col("_first") | (F.col(ver) >= F.col("_max_before"))))
        df = df.withColumn("_kept", last_before(F.col("_accepted")))
        content_changed = _any([differs(F.col(c), F.col("_kept").getField(c)) for c in tracked])
        newer = F.coalesce(F.col(ver) > F.col("_max_before"), F.lit(False))
        changed = ~F.col("_first") & F.col("_accepted") & (content_changed | newer)
    else:
        raise ValueError(f"unknown change rule {spec.rule!r}")

    cls = (F.when(~winner, F.lit(None))
           .when(F.col("_first") & F.col("_init"), "init")
           .when(F.col("_first"), "new")
           .when(changed, "changed")
           .otherwise("unchanged"))
    df = df.withColumn("_class", cls).withColumn("_opens", F.when(_is_version(), F.struct(*LOAD_COLUMNS)))
    order = [f"{c} ASC NULLS FIRST" for c in LOAD_COLUMNS] + [f"{c} DESC NULLS LAST" for c in _row_columns(spec)]
    return df.withColumn("_next", F.expr(
        f"lead(_opens) IGNORE NULLS OVER (PARTITION BY {', '.join(spec.keys)} ORDER BY {', '.join(order)})"))


def _classify_strict(ranked: DataFrame, spec: HistorySpec) -> DataFrame:
    """The strict change test, walked per key in load order.

    Rows are already partitioned by key and sorted by key and load order, so one
    call per partition walks every key in sequence, carrying the state across Arrow
    batches and resetting it at each key boundary.  There is no Python call for each
    key.  A key's newest version is held back until the next one is known.
    """
    keys, tracked = spec.keys, spec.tracked
    load = T.StructType([ranked.schema[c] for c in LOAD_COLUMNS])
    out_schema = T.StructType([*ranked.schema.fields, T.StructField("_class", T.StringType()), T.StructField("_next", load)])
    ordered = ranked.sortWithinPartitions(*keys, *_load_order(), *_row_order(spec))

    def with_classes(batch, classes, following):
        none = pa.array([i is None for i in following])
        following = pa.array(following, pa.int64())
        loads = pa.StructArray.from_arrays([batch.column(c).take(following) for c in LOAD_COLUMNS], LOAD_COLUMNS, mask=none)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(classes, pa.string()), loads],
                                          [*batch.schema.names, "_class", "_next"])

    def walk(batches):
        last_key, state, held, held_class = object(), None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            classes, newest = [], 0
            if held is not None:
                batch, classes = pa.concat_batches([held, batch]), [held_class]
            following = [None] * batch.num_rows
            rows = zip(zip(*(batch.column(k).to_pylist() for k in keys)), zip(*(batch.column(c).to_pylist() for c in tracked)),
                       batch.column("_init").to_pylist(), batch.column("_rank").to_pylist())
            for i, (key, values, is_init, rank) in enumerate(rows):
                if i < len(classes):
                    continue
                if rank > 1:
                    classes.append(None)
                elif key != last_key:
                    last_key, state, newest = key, values, i
                    classes.append("init" if is_init else "new")
                elif any(a is not None and b is not None and a != b for a, b in zip(values, state)):
                    following[newest] = i
                    state, newest = values, i
                    classes.append("changed")
                else:
                    classes.append("unchanged")
            held, held_class = batch.slice(newest, 1), classes[newest]
            done = with_classes(batch, classes, following)
            yield done.slice(0, newest)
            yield done.slice(newest + 1)
        if held is not None:
            yield with_classes(held, [held_class], [None])

    return ordered.mapInArrow(walk, out_schema)
