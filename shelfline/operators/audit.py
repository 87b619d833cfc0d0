"""Audit rows: one per non-empty or failed load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def load_counts(batches: DataFrame, changes: DataFrame) -> DataFrame:
    """Each load's counts, from the rows it staged and the versions that were written for it.

    A version that its own load closed again was superseded within the batch, so
    it counts as inserted but not as updated.
    """
    def part(rows: DataFrame, load: str, counted: str) -> DataFrame:
        return rows.select(F.col(load).alias("load_id"), *[
            F.lit(int(name == counted)).cast("bigint").alias(name)
            for name in ("records_processed", "records_inserted", "records_updated")])

    parts = part(batches, "load_id", "records_processed").unionByName(
        part(changes, "opened_by", "records_inserted")).unionByName(
        part(changes.where("closed_by <> opened_by"), "closed_by", "records_updated"))
    return parts.groupBy("load_id").agg(*[F.sum(c).alias(c) for c in parts.columns[1:]])


def audit_rows(loads: DataFrame, stats: DataFrame, table_name: str,
               start_time: dt.datetime, end_time: dt.datetime) -> DataFrame:
    """Audit rows for many loads applied in one pass.

    ``loads``: audit_id, load_id, status ('loaded' or 'failed') and reason.
    ``stats``: load_id with records_processed, records_inserted and
    records_updated (from the merge).  Failed loads get zero counts and an
    error message; start and end are the wall-clock bounds of the run.
    ``load_id`` and ``load_ts`` follow the audit columns.
    """
    j = loads.join(stats, "load_id", "left")
    ok = F.col("status") == "loaded"
    zero = F.lit(0).cast("bigint")
    return j.select(
        F.col("audit_id").cast("bigint"),
        F.lit(table_name).alias("table_name"),
        F.lit("MERGE").alias("operation"),
        F.when(ok, F.coalesce("records_processed", zero)).otherwise(zero).alias("records_processed"),
        F.when(ok, F.coalesce("records_inserted", zero)).otherwise(zero).alias("records_inserted"),
        F.when(ok, F.coalesce("records_updated", zero)).otherwise(zero).alias("records_updated"),
        F.lit(start_time).cast("timestamp_ntz").alias("start_time"),
        F.lit(end_time).cast("timestamp_ntz").alias("end_time"),
        F.when(ok, "SUCCESS").otherwise("ERROR").alias("status"),
        F.when(~ok, F.concat(F.lit("load failed: "), F.coalesce("reason", F.lit("error"))))
        .alias("error_message"),
        "load_id", "load_ts",
    )
