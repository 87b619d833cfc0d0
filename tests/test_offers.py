"""Offer reports on a few hand-written deliveries."""

import datetime as dt

import pytest

from shelfline.plans import offers, prices, products
from tests.fixtures import DAY1, DAY2, PRICE_FILES, PRODUCT_DAY1, PRODUCT_DAY2, price_tables, product_tables


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """The fixtures' files as delivery tables, without the feed that has a bad time."""
    folder = str(tmp_path_factory.mktemp("deliveries"))
    tables = product_tables(spark, [(1, DAY1, PRODUCT_DAY1[:5]), (2, DAY2, PRODUCT_DAY2)]) + price_tables(spark, PRICE_FILES)
    for name, table in zip(("product_feeds", "product_records", "price_files", "price_lines"), tables):
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return {tuple(r)[:2]: tuple(r)[2:] for r in df.collect()}


def test_price_spread(spark, deliveries):
    got = _rows(offers.price_spread_by_key(spark, deliveries))
    assert got[("Acme", "A-1")] == (18.99, 21.0, 2)
    assert got[("Bolt", "007")] == (0.05, 0.05, 1)


def test_best_offers(spark, deliveries):
    got = _rows(offers.best_offers(spark, deliveries))
    assert got[("Acme", "A-1")] == ("Tools", "Hammer", 18.99, "South", 2, 2)
    assert got[("Acme", "A-2")][2:] == (None, None, None, 0)  # none in stock


def test_unmatched_offers(spark, deliveries):
    got = _rows(offers.unmatched_offers(spark, deliveries))
    assert [tuple(c) for c in got[("Bolt", "007")][1]] == [("Bolt", "7")]
    assert got[("Dyno", "D-1")] == (1, [])
    assert ("Acme", "A-1") not in got


def test_delisted_offers(spark, deliveries):
    got = _rows(offers.delisted_offers(spark, deliveries))
    assert got == {("Core, Inc.", 'C-"1"'): ("North", 4.25, None, DAY1, DAY2)}


def test_monthly_prices(spark, deliveries):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in offers.monthly_offer_prices(spark, deliveries).collect()}
    assert got[("Acme", "A-1", "North", dt.date(2024, 2, 1))] == pytest.approx((19.99, 19.99, 19.99))
    assert ("Dyno", "D-1", "North", dt.date(2024, 2, 1)) not in got  # opened at the end


def test_categories(spark, deliveries):
    got = {r.category: (r.product_count, [tuple(s) for s in r.spellings])
           for r in offers.product_category_normalisation(spark, deliveries).collect()}
    assert got["tools"] == (5, [("Tools", 5)])
    assert got[None] == (1, [(None, 1)])


def test_views_of_history(spark, deliveries):
    now = {tuple(r)[:3]: r.price for r in prices.current_prices(spark, deliveries).collect()}
    before = {tuple(r)[:3]: r.price for r in prices.prices_as_of(spark, deliveries, str(DAY1 + dt.timedelta(hours=2))).collect()}
    key = ("Acme", "A-1", "North")
    assert (before[key], now[key]) == (19.99, 21.0)
    change = [r for r in prices.price_changes(spark, deliveries).collect() if tuple(r)[:3] == key]
    assert [(c.old_price, c.new_price, c.changed_at) for c in change] == [(19.99, 21.0, DAY2)]
    assert products.product_key_violations(spark, deliveries).isEmpty()
    flags = {r.title: r.is_latest for r in products.flag_latest_version(spark, deliveries).collect()
             if (r.feed_id, r.sku) == (1, "A-2")}
    assert flags == {"Saw v1": False, "Saw v2": True}
