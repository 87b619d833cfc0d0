"""Reports that compare distributors' offers with each other and with the catalog."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.plans.inputs import price_loads
from shelfline.plans.prices import current_prices, load_prices_incremental
from shelfline.plans.products import current_products, load_products

BLANKS = " \t\n\r"


def price_spread_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest current price of every product, and how many distributors quote one."""
    return current_prices(spark, data_dir).groupBy("manufacturer", "sku").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.count("price").alias("distributors"))


def best_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest offer in stock of every catalog product."""
    offers = current_prices(spark, data_dir).where("price IS NOT NULL AND quantity > 0").groupBy("manufacturer", "sku").agg(
        F.min(F.struct("price", "distributor", "quantity")).alias("best"), F.count("*").alias("offers"))
    products = current_products(spark, data_dir).select("manufacturer", "sku", "category", "title")
    return products.join(offers, ["manufacturer", "sku"], "left").select(
        "manufacturer", "sku", "category", "title", "best.price", "best.distributor", "best.quantity",
        F.coalesce("offers", F.lit(0)).alias("offers"))


def product_category_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per category regardless of case and outer blanks, with the spellings found."""
    spelled = load_products(spark, data_dir).groupBy("category").agg(F.count("sku").alias("product_count"))
    name = F.lower(F.trim("category", F.lit(BLANKS)))
    return spelled.groupBy(name.alias("name")).agg(
        F.sum("product_count").alias("product_count"),
        F.sort_array(F.collect_list(F.struct("category", "product_count"))).alias("spellings")).select(
            F.col("name").alias("category"), "product_count", "spellings")


def monthly_offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offer's average price by time in force, with the lowest and highest, for every month."""
    _, status, _ = price_loads(spark, data_dir)
    end = status.where("status = 'loaded'").agg(F.max("delivered_at").alias("end"))
    versions = load_prices_incremental(spark, data_dir).where("price IS NOT NULL").crossJoin(end).withColumn(
        "until", F.coalesce("valid_to", "end")).where("valid_from < until")
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    parts = versions.withColumn("month", F.explode(months)).withColumns({
        "from": F.greatest("valid_from", F.col("month").cast("timestamp_ntz")),
        "to": F.least("until", F.add_months("month", 1).cast("timestamp_ntz"))}).where("`from` < `to`")
    micros = F.timestamp_diff("MICROSECOND", F.col("from"), F.col("to"))
    return parts.withColumn("micros", micros.cast("double")).groupBy("manufacturer", "sku", "distributor", "month").agg(
        (F.sum(F.col("price") * F.col("micros")) / F.sum("micros")).alias("avg_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def delisted_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current offers that their distributor's latest price list no longer holds."""
    rows, status, _ = price_loads(spark, data_dir)
    latest = status.where("status = 'loaded'").groupBy("distributor").agg(
        F.max(F.struct("delivered_at", "price_file_id")).alias("latest"))
    listed = rows.groupBy("manufacturer", "sku", "distributor").agg(
        F.max(F.struct("delivered_at", "price_file_id")).alias("last"))
    offers = current_prices(spark, data_dir).select("manufacturer", "sku", "distributor", "price", "quantity")
    same = [offers[c].eqNullSafe(listed[c]) for c in ("manufacturer", "sku", "distributor")]
    found = offers.join(listed, same[0] & same[1] & same[2]).select(*[offers[c] for c in offers.columns], "last")
    return found.join(latest, "distributor").where("last <> latest").select(
        *offers.columns, F.col("last.delivered_at").alias("last_listed_at"), F.col("latest.delivered_at").alias("latest_list_at"))


@F.pandas_udf(T.StringType())
def _folded(values: pd.Series) -> pd.Series:
    """Text without outer blanks, in composed form and lower case."""
    return values.map(lambda v: None if v is None else unicodedata.normalize(
        "NFC", unicodedata.normalize("NFC", v.strip(BLANKS)).lower()))


def _number(sku: Column) -> Column:
    """An all-digit SKU without leading zeros."""
    return F.when(sku.rlike("^[0-9]+$"), F.regexp_replace(sku, "^0+(?=[0-9])", "")).otherwise(sku)


def unmatched_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered products that the catalog lacks, with catalog products that differ only in spelling."""
    keys = ["manufacturer", "sku"]
    offered = current_prices(spark, data_dir).groupBy(*keys).agg(F.count("*").alias("offers"))
    catalog = current_products(spark, data_dir).select(*keys).distinct()
    folded = {"m": _folded("manufacturer"), "s": _folded("sku")}
    lacking = offered.join(catalog, keys, "left_anti").withColumns(folded).withColumn("s", _number(F.col("s")))
    known = catalog.where("manufacturer IS NOT NULL AND sku IS NOT NULL").withColumns(folded).withColumn(
        "s", _number(F.col("s"))).groupBy("m", "s").agg(F.sort_array(F.collect_list(F.struct(*keys))).alias("candidates"))
    none = F.array().cast("array<struct<manufacturer:string,sku:string>>")
    return lacking.join(known, ["m", "s"], "left").select(*keys, "offers", F.coalesce("candidates", none).alias("candidates"))
