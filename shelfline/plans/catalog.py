"""Catalog-wide reports over raw appends or current history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.jobs import BatchLoader, export_report
from shelfline.operators.report import approx_distinct_counts as approx_counts
from shelfline.operators.report import summary_report as report_of
from shelfline.operators.scd2 import PRICES, PRODUCTS, replay
from shelfline.plans.inputs import fresh_workspace, price_loads, product_loads
from shelfline.schemas import REPORT
from shelfline.sources.price_files import price_outcomes
from shelfline.sources.product_feeds import feed_outcomes


def _raw_tables(spark: SparkSession, data_dir: str, outcomes: bool = False) -> BatchLoader:
    """Append every product feed, then every price file, to new raw tables.

    With ``outcomes``, also record which of them loaded, were empty or failed.
    """
    loader = BatchLoader(fresh_workspace(spark, "raw"))
    products, feeds, _ = product_loads(spark, data_dir)
    loader.append_products(products)
    prices, files, _ = price_loads(spark, data_dir)
    loader.append_prices(prices)
    if outcomes:
        loader.record(feed_outcomes(feeds).unionByName(price_outcomes(files)))
    return loader


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight report statistics over the raw append tables."""
    return _raw_tables(spark, data_dir).report()


def batch_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load everything into empty raw tables, record failures, report, and export the report as JSON."""
    loader = _raw_tables(spark, data_dir, outcomes=True)
    report = loader.report()
    export_report(report, loader.ws.path("report"))
    return report


def export_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report to a folder (twice, to show replacement) and read it back."""
    loader = _raw_tables(spark, data_dir)
    folder = loader.ws.path("report_export")
    export_report(loader.report(), folder)
    return loader.export_report(folder)


def current_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's statistics over current history rows instead of raw appends."""
    products, _, _ = product_loads(spark, data_dir)
    prices, _, _ = price_loads(spark, data_dir)
    p = replay(products, PRODUCTS).history.filter(F.col("is_current"))
    q = replay(prices, PRICES).history.filter(F.col("is_current"))
    return report_of(p, q)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimates of the report's distinct counts, in one pass per table."""
    loader = _raw_tables(spark, data_dir)
    return approx_counts(loader.raw_products(), loader.raw_prices())
