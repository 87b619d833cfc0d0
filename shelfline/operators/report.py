"""The catalog summary report: five distinct counts and three per-group counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.schemas import REPORT

DISTINCT_METRICS = ["unique_product_records", "unique_manufacturers", "unique_categories",
                    "unique_price_records", "unique_distributors"]


def _groups(condition: F.Column, group: str, count: str) -> F.Column:
    """The (group, count) pairs of some rows as one array, sorted by group, NULL first."""
    return F.sort_array(F.collect_list(F.when(condition, F.struct(F.col(group), F.col(count)))))


def summary_report(products: DataFrame, prices: DataFrame) -> DataFrame:
    """One report row over raw (or current) product and price rows.

    Distinct counts skip NULLs; (sku, distributor) pairs count only when both
    are non-NULL.  Per-category and per-manufacturer counts count rows with
    a non-NULL sku, NULL groups included; per-distributor counts are distinct
    non-NULL skus.

    Each table is read once.  Products are grouped by SKU, manufacturer and category
    in one pass, and the number of groups is the distinct count.  The distinct
    (sku, distributor) pairs give all counts over prices.
    """
    columns = ["sku", "manufacturer", "category"]
    grouped = products.groupingSets([[c] for c in columns], *columns).agg(
        F.count("sku").alias("product_count"), *[(F.grouping(c) == 0).alias(f"by_{c}") for c in columns])
    product_part = grouped.agg(
        *[F.count_if(F.col(f"by_{c}") & F.col(c).isNotNull()).alias(name) for c, name in zip(columns, DISTINCT_METRICS)],
        _groups(F.col("by_category"), "category", "product_count").alias("product_records_per_category"),
        _groups(F.col("by_manufacturer"), "manufacturer", "product_count").alias("product_records_per_manufacturer"))
    offered = prices.select("sku", "distributor").distinct().groupBy("distributor").agg(F.count("sku").alias("price_count"))
    price_part = offered.agg(
        F.coalesce(F.sum(F.when(F.col("distributor").isNotNull(), F.col("price_count"))), F.lit(0)).alias("unique_price_records"),
        F.count("distributor").alias("unique_distributors"),
        _groups(F.lit(True), "distributor", "price_count").alias("price_records_per_distributor"))
    row = product_part.crossJoin(price_part)  # both are single rows
    return row.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT.fields])


def approx_distinct_counts(products: DataFrame, prices: DataFrame, rsd: float = 0.02) -> DataFrame:
    """The report's distinct counts as HyperLogLog++ estimates, in one pass per table.

    Rows: (metric, distributor, value); the five report metrics with
    distributor NULL, and ``price_count`` per distributor value (NULL
    included).  ``rsd`` is the relative standard deviation of the sketch.
    Distributors share no (sku, distributor) pair, so the pairs are the sum of their SKUs.
    """
    product_part = products.agg(*[F.approx_count_distinct(c, rsd).alias(name) for c, name in
                                  zip(["sku", "manufacturer", "category"], DISTINCT_METRICS)])
    offered = prices.groupBy("distributor").agg(F.approx_count_distinct("sku", rsd).cast("double").alias("value"))
    price_part = offered.agg(
        F.coalesce(F.sum(F.when(F.col("distributor").isNotNull(), F.col("value"))), F.lit(0)).alias("unique_price_records"),
        F.count("distributor").alias("unique_distributors"),
        F.collect_list(F.struct(F.lit("price_count").alias("metric"), "distributor", "value")).alias("price_counts"))
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("distributor"),
                                 F.col(m).cast("double").alias("value")) for m in DISTINCT_METRICS])
    return product_part.crossJoin(price_part).select(F.inline(F.concat(metrics, "price_counts")))


def flatten_report(report: DataFrame) -> DataFrame:
    """The report as (metric, dimension, value) rows, for comparisons and hashing."""
    scal = report.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("dimension"),
                 F.col(m).alias("value")) for m in DISTINCT_METRICS])).alias("r")).select("r.*")
    parts = [scal]
    for col, group, count in [("product_records_per_category", "category", "product_count"),
                              ("price_records_per_distributor", "distributor", "price_count"),
                              ("product_records_per_manufacturer", "manufacturer", "product_count")]:
        parts.append(report.select(F.explode(col).alias("e")).select(
            F.lit(col).alias("metric"), F.col(f"e.{group}").alias("dimension"),
            F.col(f"e.{count}").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
