"""Reports over the whole history of offers: prices beside the catalog, stock-outs and a price index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators.history_views import lasting
from shelfline.plans.offers import monthly_offer_prices
from shelfline.plans.prices import PRICE_VERSIONS_SQL, load_prices_incremental
from shelfline.plans.products import current_products, load_products_incremental
from shelfline.schemas import PRICE_KEYS, PRODUCT_KEYS


def timeline(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Each price version cut at the times when its product's catalog entry changed.

    Both histories have no zero-length versions.  The time of a price version without a
    catalog entry becomes rows of its own, so its rows always cover exactly its time.
    NULL keys have no catalog entry.
    """
    # The catalog entries of a product and the gaps before them; NULL bounds are open.
    before = F.lag("valid_to").over(Window.partitionBy(*PRODUCT_KEYS).orderBy("valid_from"))
    entry = F.struct(F.col("valid_from").alias("since"), F.col("valid_to").alias("until"),
                     F.lit(True).alias("in_catalog"), "category", "title")
    no_text = F.lit(None).cast("string")
    gap = F.struct(F.col("before").alias("since"), F.col("valid_from").alias("until"),
                   F.lit(False).alias("in_catalog"), no_text.alias("category"), no_text.alias("title"))
    catalog = (products.withColumn("before", before)
               .select(*[F.col(key).alias(f"_{key}") for key in PRODUCT_KEYS], F.inline(F.array(entry, gap)))
               .where("since IS NULL OR until IS NULL OR since < until"))
    same_product = [F.col(key) == F.col(f"_{key}") for key in PRODUCT_KEYS]
    overlap = F.expr("(until IS NULL OR valid_from < until) AND (since IS NULL OR valid_to IS NULL OR since < valid_to)")
    return prices.join(catalog, [*same_product, overlap], "left").select(
        *PRICE_KEYS, F.greatest("valid_from", "since").alias("valid_from"), F.least("valid_to", "until").alias("valid_to"),
        "price", "quantity", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "category", "title")


def offer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each offer cost at any time, with the category and title its product had then."""
    return timeline(lasting(load_prices_incremental(spark, data_dir)), lasting(load_products_incremental(spark, data_dir)))


def out_of_stock(prices: DataFrame) -> DataFrame:
    """Every unbroken time that an offer was out of stock, with the other distributors in stock as it began.

    ``prices`` has no zero-length versions.  An unknown quantity is neither in nor out of stock.
    """
    of_offer = Window.partitionBy(*PRICE_KEYS).orderBy("valid_from")
    empty = prices.where("quantity <= 0")
    begins = ~F.lag("valid_to").over(of_offer).eqNullSafe(F.col("valid_from"))
    periods = (empty.withColumn("begins", begins)
               .withColumn("period", F.count_if("begins").over(of_offer))
               .groupBy(*PRICE_KEYS, "period").agg(
                   F.min("valid_from").alias("out_from"),
                   F.max(F.struct("valid_from", "valid_to")).getField("valid_to").alias("out_until")))
    # Offers in stock are counted along each product's time: one more at each start, one less at each end.
    supply = prices.where("quantity > 0").select(*PRODUCT_KEYS, F.inline(F.array(
        F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("step"))))).where("at IS NOT NULL")
    asked = periods.select("*", F.col("out_from").alias("at"), F.lit(0).alias("step"), F.lit(True).alias("asked"))
    in_stock = F.sum("step").over(Window.partitionBy(*PRODUCT_KEYS).orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow))
    return asked.unionByName(supply, allowMissingColumns=True).withColumn("alternatives", in_stock).where("asked").select(
        *PRICE_KEYS, "out_from", "out_until", "alternatives")


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each offer was out of stock, and how many other distributors could have supplied the product."""
    return out_of_stock(lasting(load_prices_incremental(spark, data_dir)))


def chained_index(monthly: DataFrame, products: DataFrame) -> DataFrame:
    """A monthly price index of each category that compares every offer only with itself.

    An offer counts in a month if it had a price above 0 in that month and the one before.
    ``change`` is the geometric mean of its price ratios; the index chains the changes from 100.
    """
    of_offer = Window.partitionBy(*PRICE_KEYS).orderBy("month")
    ratios = monthly.withColumns({"last_month": F.lag("month").over(of_offer), "last_price": F.lag("avg_price").over(of_offer)}).where(
        (F.col("last_month") == F.add_months("month", -1)) & (F.col("last_price") > 0) & (F.col("avg_price") > 0))
    months = ratios.join(products.select(*PRODUCT_KEYS, "category"), PRODUCT_KEYS).groupBy("category", "month").agg(
        F.count("*").alias("offers"), F.avg(F.ln("avg_price") - F.ln("last_price")).alias("log_change"))
    so_far = F.sum("log_change").over(Window.partitionBy("category").orderBy("month"))
    return months.select("category", "month", "offers", F.exp("log_change").alias("change"), (100 * F.exp(so_far)).alias("price_index"))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index of each catalog category over all distributors."""
    return chained_index(monthly_offer_prices(spark, data_dir), current_products(spark, data_dir))


# DuckDB over the delivery tables: times without stock, with the other distributors that had some.
STOCKOUT_PERIODS_SQL = PRICE_VERSIONS_SQL + """,
marked AS (
  SELECT *, quantity IS NOT NULL AND quantity <= 0 AS is_out,
    row_number() OVER (PARTITION BY manufacturer, sku, distributor ORDER BY valid_from)
    - row_number() OVER (PARTITION BY manufacturer, sku, distributor, quantity IS NOT NULL AND quantity <= 0
                         ORDER BY valid_from) AS stretch
  FROM versions
),
periods AS (
  SELECT manufacturer, sku, distributor, min(valid_from) AS out_from,
    CASE WHEN count(valid_to) = count(*) THEN max(valid_to) END AS out_until
  FROM marked WHERE is_out GROUP BY manufacturer, sku, distributor, stretch
)
SELECT p.manufacturer, p.sku, p.distributor, p.out_from, p.out_until, count(v.distributor) AS alternatives
FROM periods p LEFT JOIN versions v
  ON v.manufacturer IS NOT DISTINCT FROM p.manufacturer AND v.sku IS NOT DISTINCT FROM p.sku
  AND v.distributor <> p.distributor AND v.quantity > 0
  AND v.valid_from <= p.out_from AND (v.valid_to IS NULL OR v.valid_to > p.out_from)
GROUP BY ALL
"""
