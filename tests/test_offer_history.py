"""Reports over offer history, file repeats and attributes on small made-up rows."""

import datetime as dt

import pytest

from shelfline.jobs import HistoryLoader
from shelfline.operators.scd2 import PRICES
from shelfline.plans import attributes, deliveries, offer_history
from shelfline.sources.price_files import price_batches
from shelfline.tables import Workspace
from tests.conftest import data_path
from tests.fixtures import PRODUCT_DAY1, PRODUCT_DAY2, price_tables, product_tables

VERSION = ("manufacturer string, sku string, distributor string, price double, quantity bigint, "
           "valid_from timestamp_ntz, valid_to timestamp_ntz")


def day(n):
    return dt.datetime(2024, 3, n)


def test_timeline_cuts_prices_at_catalog_changes(spark):
    prices = spark.createDataFrame([("A", "1", "N", 5.0, 1, day(1), day(9)), ("A", "1", "N", 6.0, 1, day(9), None),
                                    (None, "2", "N", 7.0, None, day(1), None)], VERSION)
    products = spark.createDataFrame(
        [("A", "1", "Tools", "Saw", day(3), day(5)), ("A", "1", None, "Saw", day(5), None), (None, "2", "Tools", "Nut", day(1), None)],
        "manufacturer string, sku string, category string, title string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {(r.price, r.valid_from): (r.valid_to, r.in_catalog, r.category, r.title)
           for r in offer_history.timeline(prices, products).collect()}
    assert got == {(5.0, day(1)): (day(3), False, None, None), (5.0, day(3)): (day(5), True, "Tools", "Saw"),
                   (5.0, day(5)): (day(9), True, None, "Saw"), (6.0, day(9)): (None, True, None, "Saw"),
                   (7.0, day(1)): (None, False, None, None)}


def test_timeline_covers_the_time_of_each_price(spark):
    """At every start of a row, an offer has the price that its history gives for that moment."""
    folder = data_path("odd")
    rows = offer_history.offer_timeline(spark, folder).toPandas()
    held = offer_history.lasting(offer_history.load_prices_incremental(spark, folder)).toPandas()
    end = dt.datetime(2030, 1, 1)
    keys = ["manufacturer", "sku", "distributor"]
    spent = [(t.valid_to.fillna(end) - t.valid_from).groupby([t[k].fillna("-") for k in keys]).sum() for t in (rows, held)]
    assert len(held) and spent[0].equals(spent[1])
    assert not rows.duplicated([*keys, "valid_from"]).any()


def test_price_changes_do_not_split_a_stockout(spark):
    prices = spark.createDataFrame(
        [("A", "1", "N", 5.0, 0, day(1), day(3)), ("A", "1", "N", 6.0, -1, day(3), day(5)), ("A", "1", "N", 6.0, None, day(5), day(6)),
         ("A", "1", "N", 6.0, 0, day(6), None), ("A", "1", "S", None, 4, day(1), day(6)), ("A", "1", "W", 1.0, 4, day(2), None)], VERSION)
    got = {tuple(r)[2:] for r in offer_history.out_of_stock(prices).collect()}
    assert got == {("N", day(1), day(5), 1), ("N", day(6), None, 1)}


def test_index_compares_offers_with_themselves(spark):
    def month(n):
        return dt.date(2024, n, 1)

    monthly = [("A", "1", "N", month(1), 10.0), ("A", "1", "N", month(2), 20.0), ("A", "1", "N", month(3), 20.0),
               ("A", "2", "N", month(1), 8.0), ("A", "2", "N", month(2), 4.0 * 2 / 4), ("A", "1", "S", month(3), 99.0),
               ("A", "3", "N", month(1), 5.0), ("A", "3", "N", month(3), 50.0), ("B", "1", "N", month(1), 1.0), ("B", "1", "N", month(2), 2.0)]
    prices = spark.createDataFrame(monthly, "manufacturer string, sku string, distributor string, month date, avg_price double")
    products = spark.createDataFrame([("A", "1", "T"), ("A", "2", "T"), ("A", "3", "T")], "manufacturer string, sku string, category string")
    got = {r.month: tuple(r)[2:] for r in offer_history.chained_index(prices, products).collect()}
    half = (2 * 0.25) ** 0.5
    assert got == {month(2): pytest.approx((2, half, 100 * half)), month(3): pytest.approx((1, 1.0, 100 * half))}


def test_attributes_of_nested_details(spark):
    rows = [("T", '{"a":{"b":5,"c":null},"a.b":"5","list":[{"x":1}]}'), ("T", '{"a":{"b":5}}'), ("T", '[1]'), ("T", "null"), ("T", None),
            (None, '{"a":true}')]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in attributes.attribute_profile(
        spark.createDataFrame(rows, "category string, details string")).collect()}
    assert got == {("T", "a.b"): (2, 0.4, 2, 5.0, 5.0), ("T", "list"): (1, 0.2, 1, None, None), (None, "a"): (1, 1.0, 1, None, None)}


def test_repeated_deliveries(spark, scratch_dir):
    header, lines = "Manufacturer,SKU,Price,Quantity", [("Acme", "A-1", "1.5", None), ("Acme", "A-2", "2", "")]
    files = [(1, "North", header, day(3), lines), (2, "North", header, day(2), lines), (3, "South", header, day(4), lines),
             (4, "North", header, day(5), lines[::-1]), (5, "North", header, day(6), lines), (6, "North", header, day(7), []),
             (7, "North", header, day(8), []), (8, "North", "other", day(1), lines), (9, "North", "other", day(9), lines),
             (10, "North", header, day(9), [lines[0], ("Acme", "A-2", "2", None)])]
    feeds = [(1, day(1), PRODUCT_DAY1[:5]), (2, day(2), PRODUCT_DAY2), (3, day(3), PRODUCT_DAY1[:5]), (4, day(4), PRODUCT_DAY1[:4])]
    for name, table in zip(("product_feeds", "product_records", "price_files", "price_lines"),
                           product_tables(spark, feeds) + price_tables(spark, files)):
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    got = {tuple(r) for r in deliveries.repeated_deliveries(spark, scratch_dir).collect()}
    assert got == {("product", 3, 1, 5), ("price", 1, 2, 2), ("price", 5, 2, 2), ("price", 9, 8, 0)}


def test_late_lists_take_their_place(spark, scratch_dir):
    """Lists that arrive in a later run leave the history that all lists together give."""
    header = "Manufacturer,SKU,Price,Quantity"
    files, lines = price_tables(spark, [
        (1, "North", header, day(5), [("Acme", "A-1", "1", "1")]), (2, "North", header, day(6), [("Acme", "A-1", "3", "1")]),
        (3, "North", header, day(7), [("Acme", "A-1", "2", "1"), ("Acme", "A-2", "2", "1")])])
    names = {1: "north_20240301.csv", 2: "north_20240303.csv", 3: "north_20240302.csv"}
    files = spark.createDataFrame([r.asDict() | {"file_name": names[r.price_file_id]} for r in files.collect()], files.schema)
    got = []
    for label, runs in (("once", ["true"]), ("late", ["price_file_id < 3", "price_file_id = 3"])):
        loader = HistoryLoader(Workspace(spark, f"{scratch_dir}/{label}"), PRICES, "stg_prices")
        for run in runs:
            rows, status = price_batches(files.where(run), lines)
            deliveries.load_by_list_date(loader, rows.withColumn("load_id", rows.price_file_id), status)
        assert loader.audit().count() == 3
        got.append({tuple(r)[1:] for r in deliveries.versions_by_list_date(loader).collect()})
    first, second, third = (dt.date(2024, 3, n) for n in (1, 2, 3))
    assert got[0] == got[1] == {("A-1", "North", 1.0, 1, first, second, False, 1), ("A-1", "North", 2.0, 1, second, third, False, 3),
                                ("A-1", "North", 3.0, 1, third, None, True, 2), ("A-2", "North", 2.0, 1, second, None, True, 3)}
