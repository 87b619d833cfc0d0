"""Queries compared with their DuckDB statements over the same tables."""

from collections import Counter
import math

import duckdb
import pytest

from shelfline.plans import deliveries, offer_history, prices, products
from tests.conftest import data_path

TABLES = ["product_feeds", "product_records", "price_files", "price_lines"]


def _duck(sql, data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,fn,sql", [
    ("validate_price_files", prices.validate_price_files, prices.VALIDATE_PRICE_FILES_SQL),
    ("load_prices", prices.load_prices, prices.LOAD_PRICES_SQL),
    ("dropped_product_records", products.dropped_product_records, products.DROPPED_PRODUCT_RECORDS_SQL),
    ("stockout_periods", offer_history.stockout_periods, offer_history.STOCKOUT_PERIODS_SQL),
    ("price_history_by_list_date", deliveries.price_history_by_list_date, deliveries.PRICE_HISTORY_BY_LIST_DATE_SQL),
])
def test_query_matches_duckdb(spark, dataset, name, fn, sql):
    d = data_path(dataset)
    cols, expected = _duck(sql, d)
    got = fn(spark, d).select(*cols).collect()
    assert Counter(tuple(_norm(v) for v in r) for r in got) == \
        Counter(tuple(_norm(v) for v in r) for r in expected)
