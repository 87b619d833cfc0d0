"""Hand-written feeds: parsing, history and report values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from shelfline.operators.report import flatten_report, summary_report
from shelfline.operators.scd2 import PRICES, PRODUCTS, replay
from shelfline.sources.price_files import file_status, price_batches
from shelfline.sources.product_feeds import feed_batches, feed_status, parse_records
from tests import fixtures as fx

D = dt.datetime


def _product_rows(spark, feeds):
    f, r = fx.product_tables(spark, feeds)
    rows, status = feed_batches(f, r)
    return rows.withColumns({"load_ts": F.col("delivered_at"), "load_id": F.col("feed_id")}), status


def test_product_parsing(spark):
    rows, status = _product_rows(spark, [(1, fx.DAY1, fx.PRODUCT_DAY1)])
    got = sorted((r["manufacturer"], r["sku"], r["category"], r["title"], r["details"], r["updated_on"])
                 for r in rows.collect())
    assert got == sorted([
        ("Acme", "A-1", "Tools", "Hammer", '{"color":"red","kg":1.5}', D(2024, 1, 1)),
        ("Acme", "A-2", "Tools", "Saw v1", "{}", D(2024, 1, 1)),
        ("Acme", "A-2", "Tools", "Saw v2", "{}", D(2024, 1, 2)),
        ("Bolt", "A-1", "Parts", "Nut", '["m4"]', D(2024, 1, 5)),
        ("Bolt", "7", None, "Washer", "null", D(2024, 1, 1)),
    ])
    st = status.collect()[0]
    assert (st["status"], st["reason"], st["elements"], st["complete"]) == ("loaded", None, 6, 5)


def test_feed_failures(spark):
    bad_ts = fx.PRODUCT_DAY1[:1] + [fx.PRODUCT_DAY1[0].replace("2024-01-01T00:00:00Z", "2024-02-30T00:00:00Z")]
    truncated = fx.PRODUCT_DAY1[:2] + ['{"Manufacturer": "Acme", "SKU']
    null_ts = [fx.PRODUCT_DAY1[0].replace('"2024-01-01T00:00:00Z"', "null")]
    f, r = fx.product_tables(spark, [(1, fx.DAY1, bad_ts), (2, fx.DAY1, truncated), (3, fx.DAY1, []),
                                     (4, fx.DAY1, null_ts), (5, fx.DAY1, ['{"SKU": 1}'])])
    got = {x["feed_id"]: (x["status"], x["reason"], x["elements"], x["complete"])
           for x in feed_status(f, parse_records(r)).collect()}
    assert got == {1: ("failed", "invalid_timestamp", 2, 2), 2: ("failed", "invalid_json", 3, None),
                   3: ("empty", None, 0, 0), 4: ("failed", "invalid_timestamp", 1, 1),
                   5: ("empty", None, 1, 0)}


def test_timestamp_forms(spark):
    from shelfline.functions.timestamps import parse_iso_utc
    cases = {
        "2024-01-05T02:00:00+02:00": D(2024, 1, 5), "2024-01-05T00:00:00Z": D(2024, 1, 5),
        "2024-01-04T10:00:00-14:00": D(2024, 1, 5), "2024-01-05T00:00:00.250Z": D(2024, 1, 5, 0, 0, 0, 250000),
        "2024-01-05T00:00:00": D(2024, 1, 5), "2024-01-05 00:00:00": D(2024, 1, 5),
        "2024-01-05": None, "not a date": None, "2024-13-01T00:00:00Z": None,
        "2024-01-05T24:00:00Z": None, "": None, "2024-01-05T00:00:00+01:75": None,
        "20240105T020000+0200": D(2024, 1, 5), "20240105T000000.250": D(2024, 1, 5, 0, 0, 0, 250000), "20240105T0000001": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_iso_utc(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_product_history_two_days(spark):
    rows, _ = _product_rows(spark, [(1, fx.DAY1, fx.PRODUCT_DAY1), (2, fx.DAY2, fx.PRODUCT_DAY2)])
    result = replay(rows, PRODUCTS)
    got = sorted((r["manufacturer"], r["sku"], r["title"], r["updated_on"], r["valid_from"],
                  r["valid_to"], r["is_current"]) for r in result.history.collect())
    d1, d2 = fx.DAY1, fx.DAY2
    assert got == sorted([
        ("Acme", "A-1", "Hammer", D(2024, 1, 1), d1, None, True),
        ("Acme", "A-2", "Saw v1", D(2024, 1, 1), d1, d1, False),
        ("Acme", "A-2", "Saw v2", D(2024, 1, 2), d1, d2, False),
        ("Acme", "A-2", "Saw v2", D(2024, 1, 9), d2, None, True),
        ("Bolt", "7", "Washer", D(2024, 1, 1), d1, None, True),
        ("Bolt", "A-1", "Nut", D(2024, 1, 5), d1, d2, False),
        ("Bolt", "A-1", "Old nut", D(2024, 1, 3), d2, None, True),
        ("Core", "C-1", "Gear", D(2024, 1, 9), d2, None, True),
    ])
    stats = {r["load_id"]: (r["records_processed"], r["records_inserted"], r["records_updated"])
             for r in result.load_stats.collect()}
    assert stats == {1: (5, 5, 0), 2: (4, 3, 2)}
    stale = replay(rows, PRODUCTS.with_rule("ignore_stale"))
    stats = {r["load_id"]: (r["records_inserted"], r["records_updated"])
             for r in stale.load_stats.collect()}
    assert stats == {1: (5, 0), 2: (2, 1)}
    assert stale.history.count() == 7


def test_price_typing_and_history(spark):
    f, l = fx.price_tables(spark, fx.PRICE_FILES)
    rows, status = price_batches(f, l)
    assert {r["status"] for r in status.collect()} == {"loaded"}
    typed = {(r["manufacturer"], r["sku"], r["price"], r["quantity"])
             for r in rows.filter("price_file_id = 1").collect()}
    assert typed == {("Acme", "A-1", 19.99, 5), ("Acme", "A-2", 7.5, 0), ("Bolt", "007", None, 3),
                     ("Core, Inc.", 'C-"1"', 4.25, None)}
    rows = rows.withColumns({"load_ts": F.col("delivered_at"), "load_id": F.col("price_file_id")})
    for rule, expected, size in [("default", {1: (4, 4, 0), 2: (2, 2, 0), 3: (4, 3, 2)}, 9),
                                 ("strict", {1: (4, 4, 0), 2: (2, 2, 0), 3: (4, 2, 1)}, 8)]:
        result = replay(rows, PRICES.with_rule(rule))
        stats = {r["load_id"]: (r["records_processed"], r["records_inserted"], r["records_updated"])
                 for r in result.load_stats.collect()}
        assert stats == expected, rule
        assert result.history.count() == size
        assert result.history.filter("is_current").count() == 7


def test_price_file_failures(spark):
    files = [(1, "X", "manufacturer,sku,price", fx.DAY1, [("A", "1", "1", "1")]),
             (2, "X", "SKU,Manufacturer,Price,Quantity", fx.DAY1, [("A", "1", "1", "1")]),
             (3, "X", "MANUFACTURER,SKU,PRICE,QUANTITY", fx.DAY1, [("A", "1", "abc", "1")]),
             (4, "X", "Manufacturer,Sku,Price,Quantity", fx.DAY1, [("A", "1", "1", "1.5")]),
             (5, "X", "Manufacturer,Sku,Price,Quantity", fx.DAY1, []),
             (6, "X", "Manufacturer,Sku,Price,Quantity", fx.DAY1,
              [("A", "", "NaN", None), ("", "2", "12,50", "3")])]
    f, l = fx.price_tables(spark, files)
    got = {r["price_file_id"]: (r["status"], r["reason"], r["lines"]) for r in file_status(f, l).collect()}
    assert got == {1: ("failed", "bad_header", 1), 2: ("failed", "bad_header", 1),
                   3: ("failed", "bad_price", 1), 4: ("failed", "bad_quantity", 1),
                   5: ("empty", None, 0), 6: ("failed", "bad_price", 2)}


def test_report_over_day_one(spark):
    prod, _ = _product_rows(spark, [(1, fx.DAY1, fx.PRODUCT_DAY1)])
    f, l = fx.price_tables(spark, fx.PRICE_FILES[:2])
    prices, _ = price_batches(f, l)
    flat = {(r["metric"], r["dimension"]): r["value"]
            for r in flatten_report(summary_report(prod, prices)).collect()}
    assert flat == {
        ("unique_product_records", None): 3, ("unique_manufacturers", None): 2,
        ("unique_categories", None): 2, ("unique_price_records", None): 5,
        ("unique_distributors", None): 2,
        ("product_records_per_category", None): 1, ("product_records_per_category", "Parts"): 1,
        ("product_records_per_category", "Tools"): 3,
        ("price_records_per_distributor", "North"): 4, ("price_records_per_distributor", "South"): 1,
        ("product_records_per_manufacturer", "Acme"): 3, ("product_records_per_manufacturer", "Bolt"): 2,
    }
    report = summary_report(prod, prices).collect()[0]
    assert [e["category"] for e in report["product_records_per_category"]] == [None, "Parts", "Tools"]


def test_staged_timestamp_parse_matches_column_form(spark):
    from shelfline.functions.timestamps import parse_iso_utc, with_iso_utc
    texts = ["2024-01-05T02:00:00+02:00", "2024-01-04T10:00:00-14:00", "2024-01-05T00:00:00+0530",
             "2024-01-05T00:00:00+05", "2024-01-05T00:00:00.123456Z", "2024-01-05T00:00", "x", None,
             "2024-01-05T00:00:00+25:00", "20240105T020000+0200", "2024-01-05T00:00:00+01:75"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = with_iso_utc(df, "s", "a").select("s", "a", parse_iso_utc(F.col("s")).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in got)
    by = {r["s"]: r["a"] for r in got}
    assert by["2024-01-05T00:00:00+0530"] == D(2024, 1, 4, 18, 30)
    assert by["2024-01-05T00:00:00+05"] == D(2024, 1, 4, 19, 0)
    assert by["2024-01-05T00:00:00+25:00"] is None
