"""Small hand-written feeds covering the parsing and history edge cases.

All names, SKUs and prices are made up for the tests.
"""

import datetime as dt

PRODUCT_DAY1 = [
    '{"Manufacturer": "Acme", "SKU": "A-1", "Category": "Tools", "Title": "Hammer", "Details": {"kg": 1.5, "color": "red"}, "UpdatedOnUTC": "2024-01-01T00:00:00Z"}',
    '{"Manufacturer": "Acme", "SKU": "A-2", "Category": "Tools", "Title": "Saw v1", "Details": {}, "UpdatedOnUTC": "2024-01-01T00:00:00Z"}',
    '{"Manufacturer": "Acme", "SKU": "A-2", "Category": "Tools", "Title": "Saw v2", "Details": {}, "UpdatedOnUTC": "2024-01-02T00:00:00Z"}',
    '{"Manufacturer": "Bolt", "SKU": "A-1", "Category": "Parts", "Title": "Nut", "Details": ["m4"], "UpdatedOnUTC": "2024-01-05T02:00:00+02:00"}',
    '{"Manufacturer": "Bolt", "SKU": 7, "Category": null, "Title": "Washer", "Details": null, "UpdatedOnUTC": "2024-01-01T00:00:00Z", "Extra": 1}',
    '{"Manufacturer": "Bolt", "SKU": "B-9", "Category": "Parts", "Details": {}, "UpdatedOnUTC": "not a date"}',
]
PRODUCT_DAY2 = [
    '{"Manufacturer": "Acme", "SKU": "A-1", "Category": "Tools", "Title": "Hammer", "Details": {"color": "red", "kg": 1.5}, "UpdatedOnUTC": "2024-01-01T00:00:00Z"}',
    '{"Manufacturer": "Acme", "SKU": "A-2", "Category": "Tools", "Title": "Saw v2", "Details": {}, "UpdatedOnUTC": "2024-01-09T00:00:00Z"}',
    '{"Manufacturer": "Bolt", "SKU": "A-1", "Category": "Parts", "Title": "Old nut", "Details": ["m4"], "UpdatedOnUTC": "2024-01-03T00:00:00Z"}',
    '{"Manufacturer": "Core", "SKU": "C-1", "Category": "Parts", "Title": "Gear", "Details": "n/a", "UpdatedOnUTC": "2024-01-09T00:00:00Z"}',
]
DAY1 = dt.datetime(2024, 2, 1)
DAY2 = dt.datetime(2024, 2, 2)

# (price_file_id, distributor, header, delivered_at, lines as (manufacturer, sku, price, quantity))
PRICE_FILES = [
    (1, "North", "Manufacturer,SKU,Price,Quantity", DAY1,
     [("Acme", "A-1", "19.99", "5"), ("Acme", "A-2", "7.50", "0"), ("Bolt", "007", "N/A", "3"),
      ("Core, Inc.", 'C-"1"', "4.25", "")]),
    (2, "South", "Manufacturer,SKU,Price,Quantity", DAY1 + dt.timedelta(hours=1),
     [("Acme", "A-1", "18.99", "2"), ("Bolt", "A-1", "0.10", "900")]),
    (3, "North", "Manufacturer,SKU,Price,Quantity", DAY2,
     [("Acme", "A-1", "21.00", "5"), ("Acme", "A-2", "7.5", "0.0"), ("Bolt", "007", "0.05", "3"),
      ("Dyno", "D-1", "3.00", "1")]),
]


def product_tables(spark, feeds):
    """feeds: list of (feed_id, delivered_at, [record texts])."""
    f = spark.createDataFrame([(fid, f"feed_{fid}.json", ts) for fid, ts, _ in feeds],
                              "feed_id bigint, file_name string, delivered_at timestamp_ntz")
    r = spark.createDataFrame(
        [(fid * 1000 + i, fid, i, text) for fid, _, texts in feeds for i, text in enumerate(texts)],
        "record_id bigint, feed_id bigint, position int, record string")
    return f, r


def price_tables(spark, files):
    f = spark.createDataFrame([(pid, d, f"{d.lower()}_{pid}.csv", h, ts) for pid, d, h, ts, _ in files],
                              "price_file_id bigint, distributor string, file_name string, "
                              "header string, delivered_at timestamp_ntz")
    lines = [(pid * 1000 + i, pid, i + 1, m, s, p, q)
             for pid, _, _, _, ls in files for i, (m, s, p, q) in enumerate(ls)]
    l = spark.createDataFrame(lines, "line_id bigint, price_file_id bigint, line_no int, "
                                     "manufacturer string, sku string, price string, quantity string")
    return f, l
