"""Product catalog queries: parsing, raw loads and type-2 product history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.jobs import BatchLoader, HistoryLoader
from shelfline.operators import history_views as hv
from shelfline.operators.scd2 import PRODUCTS, replay
from shelfline.plans.inputs import fresh_workspace, load_in_runs, product_loads, product_tables
from shelfline.schemas import PRODUCT_KEYS, RAW_PRODUCTS
from shelfline.sources.product_feeds import dropped_records, feed_status, parse_records

RAW = RAW_PRODUCTS.names
DEFAULT_AS_OF = "2025-07-01 00:00:00"


def validate_product_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed classified as loaded, empty or failed (invalid_json, invalid_timestamp)."""
    feeds, records = product_tables(spark, data_dir)
    return feed_status(feeds, parse_records(records)).select(
        "feed_id", "file_name", "status", "reason", "elements", "complete")


def dropped_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements that loads drop for a missing required key, with the keys missing."""
    feeds, records = product_tables(spark, data_dir)
    return dropped_records(feeds, records)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every loadable feed's complete records to a new raw products table."""
    rows, _, _ = product_loads(spark, data_dir)
    loader = BatchLoader(fresh_workspace(spark, "raw"))
    loader.append_products(rows)
    return loader.raw_products()


def flag_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows flagged when they carry their key's latest time within the feed."""
    rows, _, _ = product_loads(spark, data_dir)
    w = Window.partitionBy("feed_id", *PRODUCT_KEYS)
    return rows.select(
        "feed_id", *RAW,
        (F.col("updated_on") == F.max("updated_on").over(w)).alias("is_latest"))


def _history(spark: SparkSession, data_dir: str, rule: str = "default"):
    rows, _, _ = product_loads(spark, data_dir)
    return replay(rows, PRODUCTS.with_rule(rule))


def _history_job(spark: SparkSession, data_dir: str, rule: str = "default") -> HistoryLoader:
    rows, _, loads = product_loads(spark, data_dir)
    loader = HistoryLoader(fresh_workspace(spark, "products"), PRODUCTS.with_rule(rule),
                           "stg_products")
    loader.replay(rows, loads)
    return loader


def load_products_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final product history after replaying every feed in delivery order."""
    return _history_job(spark, data_dir).history().select(*PRODUCTS.history_columns)


def load_products_incremental_ignore_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """As load_products_incremental, but an older record never replaces a newer one."""
    return _history_job(spark, data_dir, "ignore_stale").history().select(
        *PRODUCTS.history_columns)


def product_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of the product history replay, one per non-empty or failed feed."""
    return _history_job(spark, data_dir).audit()


def product_batch_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch key of each load classified as new, changed or unchanged."""
    return _history(spark, data_dir).classes.select(
        F.col("load_id").alias("feed_id"), *PRODUCT_KEYS, "class", "batch_rows")


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return hv.current_rows(_history(spark, data_dir).history, PRODUCTS,
                           RAW + ["valid_from"])


def products_as_of(spark: SparkSession, data_dir: str, moment: str = DEFAULT_AS_OF) -> DataFrame:
    return hv.as_of(_history(spark, data_dir).history, moment,
                    RAW + ["valid_from", "valid_to"])


def product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = hv.version_changes(_history(spark, data_dir).history, PRODUCTS,
                            compare=["category", "title", "details"], carry=["updated_on"])
    return ch.select(*PRODUCT_KEYS, "changed_at", "category_changed", "title_changed",
                     "details_changed", "old_updated_on", "new_updated_on")


def product_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return hv.integrity_problems(_history(spark, data_dir).history, PRODUCTS)


def product_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return hv.key_violations(_history(spark, data_dir).history, PRODUCTS)


def restore_product_history(spark: SparkSession, data_dir: str, moment: str = DEFAULT_AS_OF) -> DataFrame:
    """Load every feed, then roll product history back to what the feeds up to a moment left."""
    loader = _history_job(spark, data_dir)
    loader.restore(moment)
    return loader.history().select(*PRODUCTS.history_columns)


def history_by_source_time(raw: DataFrame) -> DataFrame:
    """One version for each key and source time, each valid until the key's next one.

    Of rows that share both, the one with the greatest category, title and details
    counts, NULL lowest.  The order in which rows arrived makes no difference.
    """
    content = ["category", "title", "details"]
    versions = raw.groupBy(*PRODUCT_KEYS, "updated_on").agg(F.max(F.struct(*content)).alias("_row"))
    after = F.lead("updated_on").over(Window.partitionBy(*PRODUCT_KEYS).orderBy("updated_on"))
    return (versions.withColumn("valid_to", after)
            .select(*PRODUCT_KEYS, *[F.col("_row")[c].alias(c) for c in content], "updated_on",
                    F.col("updated_on").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")))


def backfill_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild product history by source time from the raw products table."""
    rows, _, _ = product_loads(spark, data_dir)
    ws = fresh_workspace(spark, "backfill")
    raw = BatchLoader(ws)
    raw.append_products(rows)
    history = history_by_source_time(raw.raw_products())
    snaps = ws.snapshots(PRODUCTS.table_name)
    snaps.write(history, 1)
    return snaps.read(history.schema).select(*history.columns)


def resume_product_loads(spark: SparkSession, data_dir: str, loads_per_run: int = 4) -> DataFrame:
    """Product history replay run as a series of restarts.

    Each run is a fresh loader on the same workspace that finds the completed loads,
    applies further feeds and stops: ``loads_per_run`` in the first run and more in each
    later one.  The series ends when every feed is complete.  The final history
    equals an uninterrupted replay.
    """
    ws = fresh_workspace(spark, "products-resume")
    loader = load_in_runs(lambda: HistoryLoader(ws, PRODUCTS, "stg_products"),
                          partial(product_loads, spark, data_dir), loads_per_run)
    return loader.history().select(*PRODUCTS.history_columns)


# DuckDB over the delivery tables: elements of valid-JSON feeds that lack a
# required key (exact case; a key holding null is present).
DROPPED_PRODUCT_RECORDS_SQL = """
WITH bad_feeds AS (
  SELECT DISTINCT feed_id FROM product_records WHERE NOT coalesce(json_valid(record), false)
),
valid AS (
  SELECT record_id, feed_id, position, CASE WHEN json_valid(record) THEN record END AS doc
  FROM product_records
  WHERE feed_id NOT IN (SELECT feed_id FROM bad_feeds)
),
checked AS (
  SELECT record_id, feed_id, position,
    list_filter([
      CASE WHEN json_type(doc) = 'OBJECT' AND json_exists(doc, '$."Manufacturer"') THEN NULL ELSE 'Manufacturer' END,
      CASE WHEN json_type(doc) = 'OBJECT' AND json_exists(doc, '$."SKU"') THEN NULL ELSE 'SKU' END,
      CASE WHEN json_type(doc) = 'OBJECT' AND json_exists(doc, '$."Category"') THEN NULL ELSE 'Category' END,
      CASE WHEN json_type(doc) = 'OBJECT' AND json_exists(doc, '$."Title"') THEN NULL ELSE 'Title' END,
      CASE WHEN json_type(doc) = 'OBJECT' AND json_exists(doc, '$."Details"') THEN NULL ELSE 'Details' END,
      CASE WHEN json_type(doc) = 'OBJECT' AND json_exists(doc, '$."UpdatedOnUTC"') THEN NULL ELSE 'UpdatedOnUTC' END
    ], lambda x: x IS NOT NULL) AS missing
  FROM valid
)
SELECT record_id, feed_id, position, missing FROM checked WHERE len(missing) > 0
"""
