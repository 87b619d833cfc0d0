"""Repair conversations whose turns break the order of roles or hold faulty texts.

A turn's first fault counts: *blank* (nothing but blanks), *duplicate* (an earlier turn has
its role and text) or *truncated* (it ends in none of ``.!?``).  Blank and duplicate turns
have to go; truncated ones may stay at a cost.  ``shelfline.llm.edit_audit`` finds the
cheapest edits that leave an optional system turn and pairs of user and assistant turns.

Turns are taken by their number, those without one first; turns that share a number go by
role and text.  Null texts read as empty, and a null or unknown role can't be kept.  Exact
repeats of a row are duplicates.  Other columns are not read.  An empty table gives none.

One task holds the edits of a whole conversation, about 2 KB a turn, but never its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.edit_audit import cheapest_edits
from shelfline.llm.staging import stage

BLANKS = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = ["su", "ua", "au"]
MUST_GO = "-"
EDITS = "array<struct<letter:string,source:int,place:int,role:string>>"


def examined(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Each turn with its ``place`` in the conversation (from 1), its ``fault`` and if it is ``illegal``
    after the turn before it."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(key, "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text")).repartition(key)
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    in_order = Window.partitionBy(key).orderBy(*order)
    same = Window.partitionBy(key, "role", "text").orderBy(order[0])
    bare = F.trim("text", F.lit(BLANKS))
    fault = (F.when(bare == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated"))
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(in_order), F.substring("role", 1, 1))
    return rows.withColumns({"fault": fault, "place": F.row_number().over(in_order),
                             "illegal": F.coalesce(~pair.isin(LEGAL_PAIRS), F.lit(False))})


def _count(condition: Column) -> Column:
    return F.count_if(condition).cast("long")


def audited(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each conversation of examined turns.

    ``gaps`` (turn numbers left out), the number of ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` turns, the ``cost`` of the cheapest edits, their letters as ``audit``, and
    ``edits``: each edit's letter, the place of its turn before and after, and the turn's role.
    """
    initial = F.substring("role", 1, 1)
    code = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(~initial.isin("s", "u", "a"), "x")
            .otherwise(initial))
    code = F.when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    counted = rows.groupBy(key).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[_count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        _count(F.col("illegal")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))),
                                 lambda turn: turn["code"]), "").alias("codes"))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [cheapest_edits((code.lower(), code == MUST_GO, code.isupper()) for code in codes)
                       for codes in batch.column("codes").to_pylist()]
            edits = [list(_placed(letters, codes.lower()))
                     for (_, letters), codes in zip(results, batch.column("codes").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([cost for cost, _ in results], pa.int64()),
                 pa.array([letters for _, letters in results], pa.string()),
                 pa.array(edits, pa.list_(pa.struct([("letter", pa.string()), ("source", pa.int32()),
                                                     ("place", pa.int32()), ("role", pa.string())])))],
                [*batch.schema.names[:-1], "cost", "audit", "edits"])

    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in counted.schema[:-1])
    return counted.mapInArrow(audit, f"{kept}, cost long, audit string, edits {EDITS}")


def _placed(letters: str, codes: str) -> Iterator[tuple]:
    """Each edit's letter, the places of its turn before and after, and the role that it gives."""
    source = place = 0
    due = "user"
    for letter in letters:
        source += letter != "I"
        if letter == "D":
            yield letter, source, None, None
            continue
        place += 1
        if letter == "K" and codes[source - 1] == "s":
            yield letter, source, place, None
            continue
        yield letter, None if letter == "I" else source, place, None if letter == "K" else due
        due = "assistant" if due == "user" else "user"


def repaired(rows: DataFrame, audits: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns that the edits leave, in ``place`` order, with ``role`` and ``text``."""
    edits = audits.select(F.col(key).alias("_key"), F.inline("edits")).where("letter <> 'D'").withColumnRenamed(
        "place", "_place").withColumnRenamed("role", "_role")
    joined = edits.join(rows, edits["_key"].eqNullSafe(rows[key]) & (edits["source"] == rows["place"]), "left")
    return joined.select(F.col("_key").alias(key), F.col("_place").alias("place"),
                         F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair(turns: DataFrame, key: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Audit and repair all conversations; returns one row for each, and the repaired turns."""
    rows = stage(examined(turns, key), "examined-turns")
    audits = stage(audited(rows, key), "conversation-audits")
    return audits, repaired(rows, audits, key)
