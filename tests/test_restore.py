"""Rolling histories back, rebuilding them by source time, and reports on daily runs."""

import datetime as dt

from shelfline.jobs import HistoryLoader
from shelfline.operators.scd2 import PRICES
from shelfline.plans.prices import run_report
from shelfline.plans.products import history_by_source_time
from shelfline.tables import Workspace

from tests.test_commits import _audit, _day, _loads, _versions


def test_restored_history_is_the_one_that_later_loads_continue(spark, scratch_dir):
    loader = HistoryLoader(Workspace(spark, scratch_dir), PRICES, "stg_prices")
    rows, loads = _loads(spark, [(1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)])
    loader.replay(rows, loads)
    final = _versions(loader)
    loader.restore(_day(2))
    assert _versions(loader) == [(1.0, 1, False), (2.0, 2, True)]
    assert sorted(r.load_id for r in loader.loads().collect()) == [1, 2]
    assert loader.replay(rows, loads) is not None
    assert _versions(loader) == final
    assert loader.replay(rows, loads) is None
    assert [a[0] for a in _audit(loader)] == [1, 2, 3, 4]
    loader.restore(dt.datetime(2024, 2, 1))
    assert _versions(loader) == []


def test_history_by_source_time_ignores_order_and_repeats(spark):
    raw = spark.createDataFrame(
        [("Acme", "A", "x", "late", None, _day(3)), ("Acme", "A", None, "z", None, _day(1)),
         ("Acme", "A", "x", "a", None, _day(1)), ("Acme", "A", "x", "late", None, _day(3)),
         (None, "A", "x", "n", None, _day(2))],
        "manufacturer string, sku string, category string, title string, details string, updated_on timestamp_ntz")
    got = {(r.manufacturer, r.title, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current)
           for r in history_by_source_time(raw).collect()}
    assert got == {("Acme", "a", 1, 3, False), ("Acme", "late", 3, None, True), (None, "n", 2, None, True)}


def test_run_report_splits_a_day_at_its_failure(spark):
    # Day 1: loaded, without lines, failed, then two files not attempted.  Day 2: one loaded.
    files = spark.createDataFrame(
        [(5, dt.datetime(2024, 3, 1, 8), "SUCCESS", 7), (4, dt.datetime(2024, 3, 1, 9), None, None),
         (3, dt.datetime(2024, 3, 1, 10), "ERROR", 0), (2, dt.datetime(2024, 3, 1, 12), None, None),
         (9, dt.datetime(2024, 3, 1, 11), None, None), (1, _day(2), "SUCCESS", 2)],
        "price_file_id bigint, delivered_at timestamp_ntz, outcome string, records_processed bigint")
    rows = [tuple(r) for r in run_report(files).orderBy("run_date").collect()]
    assert rows == [(dt.date(2024, 3, 1), 5, 1, 1, "ERROR", 3, [9, 2], 7),
                    (dt.date(2024, 3, 2), 1, 1, 0, "SUCCESS", None, [], 2)]
