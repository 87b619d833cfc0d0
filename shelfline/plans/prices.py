"""Distributor price queries: validation, raw loads and type-2 price history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.jobs import BatchLoader, HistoryLoader
from shelfline.operators import history_views as hv
from shelfline.operators.scd2 import PRICES, replay
from shelfline.plans.inputs import fresh_workspace, load_in_runs, price_loads, price_tables
from shelfline.schemas import PRICE_KEYS, RAW_PRICES
from shelfline.sources.price_files import file_status

RAW = RAW_PRICES.names
DEFAULT_AS_OF = "2025-07-01 00:00:00"


def validate_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price file classified as loaded, empty or failed (bad_header, bad_price, bad_quantity)."""
    files, lines = price_tables(spark, data_dir)
    return file_status(files, lines).select(
        "price_file_id", "distributor", "file_name", "status", "reason", "lines")


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid price file's typed lines to a new raw prices table."""
    rows, _, _ = price_loads(spark, data_dir)
    loader = BatchLoader(fresh_workspace(spark, "raw"))
    loader.append_prices(rows)
    return loader.raw_prices()


def _history(spark: SparkSession, data_dir: str, rule: str = "default"):
    rows, _, _ = price_loads(spark, data_dir)
    return replay(rows, PRICES.with_rule(rule))


def _history_job(spark, rows, loads, rule: str = "default") -> HistoryLoader:
    loader = HistoryLoader(fresh_workspace(spark, "prices"), PRICES.with_rule(rule), "stg_prices")
    loader.replay(rows, loads)
    return loader


def load_prices_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final price history after replaying every file in delivery order."""
    rows, _, loads = price_loads(spark, data_dir)
    return _history_job(spark, rows, loads).history().select(*PRICES.history_columns)


def load_prices_incremental_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As load_prices_incremental, but a change to or from NULL is no change."""
    rows, _, loads = price_loads(spark, data_dir)
    return _history_job(spark, rows, loads, "strict").history().select(*PRICES.history_columns)


def price_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, loads = price_loads(spark, data_dir)
    return _history_job(spark, rows, loads).audit()


def price_batch_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).classes.select(
        F.col("load_id").alias("price_file_id"), *PRICE_KEYS, "class", "batch_rows")


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return hv.current_rows(_history(spark, data_dir).history, PRICES,
                           ["manufacturer", "sku", "distributor", "price", "quantity",
                            "updated_on", "valid_from"])


def prices_as_of(spark: SparkSession, data_dir: str, moment: str = DEFAULT_AS_OF) -> DataFrame:
    return hv.as_of(_history(spark, data_dir).history, moment,
                    ["manufacturer", "sku", "distributor", "price", "quantity",
                     "valid_from", "valid_to"])


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = hv.version_changes(_history(spark, data_dir).history, PRICES,
                            compare=[], carry=["price", "quantity"])
    return ch.select(*PRICE_KEYS, "changed_at", "old_price", "new_price",
                     "old_quantity", "new_quantity")


def price_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return hv.integrity_problems(_history(spark, data_dir).history, PRICES)


def price_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return hv.key_violations(_history(spark, data_dir).history, PRICES)


def daily_batches(rows: DataFrame, status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One load per UTC day: all of that day's loaded files as one batch.

    T is the latest delivered_at among the day's loaded files and becomes
    every row's updated_on; load_id is the day number.
    """
    day = F.unix_date(F.to_date("delivered_at")).cast("bigint")
    loaded = status.filter(F.col("status") == "loaded")
    days = loaded.groupBy(day.alias("load_id")).agg(F.max("delivered_at").alias("load_ts"))
    # One short row for each day is sent to the price rows, so these stay where they are until the merge.
    tagged = rows.withColumn("load_id", day).drop("load_ts").join(F.broadcast(days), "load_id")
    tagged = tagged.withColumn("updated_on", F.col("load_ts"))
    loads = days.select("load_id", "load_ts", F.lit("loaded").alias("status"),
                        F.lit(None).cast("string").alias("reason"))
    return tagged, loads


def load_prices_incremental_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price history with one merged load per UTC delivery day."""
    rows, status, _ = price_loads(spark, data_dir)
    tagged, loads = daily_batches(rows, status)
    return _history_job(spark, tagged, loads).history().select(*PRICES.history_columns)


def _daily_job(spark: SparkSession, data_dir: str):
    """Load each day's files up to the first failing one; returns the loader and every file's status."""
    rows, status, loads = price_loads(spark, data_dir)
    loader = HistoryLoader(fresh_workspace(spark, "prices"), PRICES, "stg_prices")
    loader.run_daily(rows, loads)
    return loader, status


def multi_distributor_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily runs of price loads; a day's first failing file stops the rest of that day."""
    loader, _ = _daily_job(spark, data_dir)
    return loader.history().select(*PRICES.history_columns)


def run_report(files: DataFrame) -> DataFrame:
    """One row for each UTC day: what its run loaded, where it stopped and what it left out.

    ``files`` has every price file with the ``outcome`` and ``records_processed`` of
    its audited load, NULL where there was none.
    """
    place = F.struct("delivered_at", "price_file_id")
    runs = files.groupBy(F.to_date("delivered_at").alias("run_date")).agg(
        F.count("*").alias("files"),
        F.count_if(F.col("outcome") == "SUCCESS").alias("loaded"),
        F.min(F.when(F.col("outcome") == "ERROR", place)).alias("stop"),
        F.sort_array(F.collect_list(F.when(F.col("outcome").isNull(), place))).alias("idle"),
        F.coalesce(F.sum("records_processed"), F.lit(0)).cast("bigint").alias("records_processed"))
    left_out = F.filter("idle", lambda file: F.coalesce(file > F.col("stop"), F.lit(False)))
    return runs.withColumn("left_out", left_out).select(
        "run_date", "files", "loaded", (F.size("idle") - F.size("left_out")).cast("bigint").alias("skipped"),
        F.when(F.col("stop").isNull(), "SUCCESS").otherwise("ERROR").alias("status"),
        F.col("stop.price_file_id").alias("failed_file_id"),
        F.col("left_out.price_file_id").alias("not_attempted"), "records_processed")


def daily_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each day's price loads up to the first failing file, and report on every run."""
    loader, status = _daily_job(spark, data_dir)
    done = loader.loads().select(
        F.col("load_id").alias("price_file_id"), F.col("status").alias("outcome"), "records_processed")
    return run_report(status.select("price_file_id", "delivered_at").join(done, "price_file_id", "left"))


def restore_price_history(spark: SparkSession, data_dir: str, moment: str = DEFAULT_AS_OF) -> DataFrame:
    """Load every price file, then roll price history back to what the files up to a moment left."""
    rows, _, loads = price_loads(spark, data_dir)
    loader = _history_job(spark, rows, loads)
    loader.restore(moment)
    return loader.history().select(*PRICES.history_columns)


def backfill_from_raw(raw_prices: DataFrame) -> DataFrame:
    """Tag raw price rows with loads: one load per (distributor, updated_on)."""
    return raw_prices.withColumns({
        "load_ts": F.col("updated_on"),
        # Loads of different distributors touch disjoint keys, so any
        # tie-break between them gives the same history.
        "load_id": F.xxhash64("distributor")})


def backfill_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild price history in one pass from the raw prices append table."""
    rows, _, _ = price_loads(spark, data_dir)
    ws = fresh_workspace(spark, "backfill")
    raw = BatchLoader(ws)
    raw.append_prices(rows)
    result = replay(backfill_from_raw(raw.raw_prices()), PRICES)
    snaps = ws.snapshots(PRICES.table_name)
    snaps.write(result.history, 1)
    return snaps.read(result.history.schema).select(*PRICES.history_columns)


def resume_price_loads(spark: SparkSession, data_dir: str, loads_per_run: int = 4) -> DataFrame:
    """Price history replay run as a series of restarts (see resume_product_loads)."""
    ws = fresh_workspace(spark, "prices-resume")
    loader = load_in_runs(lambda: HistoryLoader(ws, PRICES, "stg_prices"),
                          partial(price_loads, spark, data_dir), loads_per_run)
    return loader.history().select(*PRICES.history_columns)


# DuckDB over the delivery tables: each price file's status and line count.
VALIDATE_PRICE_FILES_SQL = """
WITH per_file AS (
  SELECT price_file_id, count(*) AS lines,
    bool_or(NOT (price IS NULL OR price = '' OR price IN ('NA','N/A','n/a','#N/A','NaN','nan','null','NULL','None','<NA>')
                 OR regexp_full_match(price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) AS bad_price,
    bool_or(NOT (quantity IS NULL OR quantity = '' OR quantity IN ('NA','N/A','n/a','#N/A','NaN','nan','null','NULL','None','<NA>')
                 OR regexp_full_match(quantity, '[+-]?[0-9]+([.]0*)?'))) AS bad_quantity
  FROM price_lines GROUP BY price_file_id
)
SELECT f.price_file_id, f.distributor, f.file_name,
  CASE WHEN lower(f.header) <> 'manufacturer,sku,price,quantity' OR coalesce(p.bad_price, false)
            OR coalesce(p.bad_quantity, false) THEN 'failed'
       WHEN coalesce(p.lines, 0) = 0 THEN 'empty' ELSE 'loaded' END AS status,
  CASE WHEN lower(f.header) <> 'manufacturer,sku,price,quantity' THEN 'bad_header'
       WHEN coalesce(p.bad_price, false) THEN 'bad_price'
       WHEN coalesce(p.bad_quantity, false) THEN 'bad_quantity' END AS reason,
  CAST(coalesce(p.lines, 0) AS BIGINT) AS lines
FROM price_files f LEFT JOIN per_file p USING (price_file_id)
"""

# DuckDB over the delivery tables: typed lines of every loaded price file.
LOAD_PRICES_SQL = """
WITH status AS (""" + VALIDATE_PRICE_FILES_SQL + """)
SELECT nullif(l.manufacturer, '') AS manufacturer, nullif(l.sku, '') AS sku,
  CASE WHEN l.price IS NULL OR l.price = '' OR l.price IN ('NA','N/A','n/a','#N/A','NaN','nan','null','NULL','None','<NA>')
       THEN NULL ELSE CAST(l.price AS DOUBLE) END AS price,
  CASE WHEN l.quantity IS NULL OR l.quantity = '' OR l.quantity IN ('NA','N/A','n/a','#N/A','NaN','nan','null','NULL','None','<NA>')
       THEN NULL ELSE CAST(regexp_extract(l.quantity, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS quantity,
  f.distributor, f.delivered_at AS updated_on
FROM price_lines l JOIN price_files f USING (price_file_id)
JOIN status s USING (price_file_id)
WHERE s.status = 'loaded'
"""

# DuckDB, to be followed by more tables and a SELECT: typed lines of loaded price files, with their file.
TYPED_PRICES_SQL = """
WITH status AS (""" + VALIDATE_PRICE_FILES_SQL + """),
typed AS (
  SELECT f.price_file_id, f.file_name, f.delivered_at, f.distributor,
    nullif(l.manufacturer, '') AS manufacturer, nullif(l.sku, '') AS sku,
    CASE WHEN isfinite(try_cast(l.price AS DOUBLE)) THEN try_cast(l.price AS DOUBLE) END AS price,
    CASE WHEN isfinite(try_cast(l.quantity AS DOUBLE)) THEN CAST(try_cast(l.quantity AS DOUBLE) AS BIGINT) END AS quantity
  FROM price_lines l JOIN price_files f USING (price_file_id) JOIN status s USING (price_file_id)
  WHERE s.status = 'loaded'
)"""

# DuckDB, to be followed by more tables and a SELECT: the lasting versions of price history.
PRICE_VERSIONS_SQL = TYPED_PRICES_SQL + """,
winners AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY price_file_id, manufacturer, sku
                             ORDER BY price DESC NULLS LAST, quantity DESC NULLS LAST) = 1
),
changed AS (
  SELECT * FROM winners
  WINDOW offer AS (PARTITION BY manufacturer, sku, distributor ORDER BY delivered_at, price_file_id)
  QUALIFY row_number() OVER offer = 1 OR price IS DISTINCT FROM lag(price) OVER offer
    OR quantity IS DISTINCT FROM lag(quantity) OVER offer
),
versions AS (
  SELECT * FROM (
    SELECT manufacturer, sku, distributor, price, quantity, delivered_at AS valid_from,
      lead(delivered_at) OVER (PARTITION BY manufacturer, sku, distributor ORDER BY delivered_at, price_file_id) AS valid_to
    FROM changed)
  WHERE valid_to IS NULL OR valid_from <> valid_to
)"""
