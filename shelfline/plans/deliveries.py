"""Deliveries seen as files: which came twice, and price history by the date of each list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.jobs import HistoryLoader
from shelfline.operators.history_views import lasting
from shelfline.operators.scd2 import PRICES
from shelfline.plans.inputs import fresh_workspace, price_loads, price_tables, product_tables
from shelfline.plans.prices import TYPED_PRICES_SQL
from shelfline.schemas import PRICE_KEYS
from shelfline.sources.price_files import file_status
from shelfline.sources.product_feeds import feed_status, parse_records


def _contents(parts: DataFrame, file_id: str, cells: list[str]) -> DataFrame:
    """A digest of each file's parts, whatever their order: the sums of their SHA-256 by 32-bit words.

    Sums are formed before the shuffle, so no file is ever gathered in one place.
    """
    # JSON leaves a NULL cell out, so that it differs from an empty one.
    rows = parts.select(file_id, F.sha2(F.to_json(F.struct(*cells)), 256).alias("digest"))
    words = [F.sum(F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint")) for i in range(8)]
    return rows.groupBy(file_id).agg(F.array(*words).alias("contents"))


def repeats(files: DataFrame, kind: str, file_id: str, alike: list[str]) -> DataFrame:
    """Files that equal an earlier one in the columns ``alike``, with the earliest such file."""
    first = F.min(F.struct("delivered_at", file_id)).over(Window.partitionBy(*alike)).getField(file_id)
    return files.withColumn("first_file_id", first).where(F.col("first_file_id") != F.col(file_id)).select(
        F.lit(kind).alias("kind"), F.col(file_id).alias("file_id"), "first_file_id", "extra_rows")


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds and price files delivered again unchanged, and the rows that each adds to the raw tables."""
    def added(rows: str) -> Column:
        return F.when(F.col("status") == "loaded", F.col(rows)).otherwise(0).cast("bigint").alias("extra_rows")

    feeds, records = product_tables(spark, data_dir)
    status = feed_status(feeds, parse_records(records)).select("feed_id", added("complete"))
    products = feeds.join(_contents(records, "feed_id", ["position", "record"]), "feed_id").join(status, "feed_id")
    files, lines = price_tables(spark, data_dir)
    status = file_status(files, lines).select("price_file_id", added("lines"))
    cells = ["line_no", "manufacturer", "sku", "price", "quantity"]
    prices = files.join(_contents(lines, "price_file_id", cells), "price_file_id").join(status, "price_file_id")
    return repeats(products, "product", "feed_id", ["contents"]).unionByName(
        repeats(prices, "price", "price_file_id", ["distributor", "header", "contents"]))


def list_date(file_name: Column, delivered_at: Column) -> Column:
    """The date in a price list's name, or the day it was delivered if there is none."""
    digits = F.regexp_extract(file_name, r"([0-9]{8})\.csv\z", 1)
    return F.coalesce(F.try_to_timestamp(F.when(digits != "", digits), F.lit("yyyyMMdd")).cast("date"), F.to_date(delivered_at))


def load_by_list_date(loader: HistoryLoader, rows: DataFrame, status: DataFrame) -> None:
    """Load price lists that the history doesn't hold yet, each at its own date.

    A list that arrives after newer ones takes its true place.  If a distributor sends
    several lists of one date in a run, the one delivered last counts; the others are
    audited without rows.  So are failed files, which leave the history as it was.  A list
    of a date that an earlier run has loaded is merged with the one before it, so keys that
    only the older list holds stay.
    """
    dated = status.where("status IN ('loaded', 'failed')").withColumn(
        "load_ts", list_date(F.col("file_name"), F.col("delivered_at")).cast("timestamp_ntz"))
    counting = dated.where("status = 'loaded'").groupBy("distributor", "load_ts").agg(
        F.max(F.struct("delivered_at", "price_file_id")).getField("price_file_id").alias("load_id"))
    loads = dated.select(F.col("price_file_id").alias("load_id"), "load_ts", "status", "reason")
    loader.replay(rows.drop("load_ts").join(counting.select("load_id", "load_ts"), "load_id"), loads)


def versions_by_list_date(loader: HistoryLoader) -> DataFrame:
    """The price history of :func:`load_by_list_date`, with the list that gave each version."""
    return lasting(loader.versions()).select(
        *PRICE_KEYS, "price", "quantity", F.to_date("valid_from").alias("valid_from"), F.to_date("valid_to").alias("valid_to"),
        "is_current", F.col("opened_by").alias("price_file_id"))


def price_history_by_list_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price history by the date of each price list, whatever the order of delivery."""
    rows, status, _ = price_loads(spark, data_dir)
    loader = HistoryLoader(fresh_workspace(spark, "prices-by-date"), PRICES, "stg_prices")
    load_by_list_date(loader, rows, status)
    return versions_by_list_date(loader)


# DuckDB over the delivery tables: versions of each offer by list date.
PRICE_HISTORY_BY_LIST_DATE_SQL = TYPED_PRICES_SQL + """,
dated AS (
  SELECT *, coalesce(CAST(try_strptime(nullif(regexp_extract(file_name, '([0-9]{8})[.]csv$', 1), ''), '%Y%m%d') AS DATE),
                     CAST(delivered_at AS DATE)) AS list_date
  FROM typed
),
counting AS (
  SELECT * FROM dated
  QUALIFY dense_rank() OVER (PARTITION BY distributor, list_date ORDER BY delivered_at DESC, price_file_id DESC) = 1
),
winners AS (
  SELECT * FROM counting
  QUALIFY row_number() OVER (PARTITION BY price_file_id, manufacturer, sku
                             ORDER BY price DESC NULLS LAST, quantity DESC NULLS LAST) = 1
),
changed AS (
  SELECT * FROM winners
  WINDOW offer AS (PARTITION BY manufacturer, sku, distributor ORDER BY list_date)
  QUALIFY row_number() OVER offer = 1 OR price IS DISTINCT FROM lag(price) OVER offer
    OR quantity IS DISTINCT FROM lag(quantity) OVER offer
)
SELECT manufacturer, sku, distributor, price, quantity, list_date AS valid_from,
  lead(list_date) OVER offer AS valid_to, lead(list_date) OVER offer IS NULL AS is_current, price_file_id
FROM changed WINDOW offer AS (PARTITION BY manufacturer, sku, distributor ORDER BY list_date)
"""
