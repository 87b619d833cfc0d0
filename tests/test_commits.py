"""Histories survive runs that are cut off, lost audit writes and late loads."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.jobs import AUDIT_TABLE, HistoryLoader, LoadFailed
from shelfline.operators.scd2 import PRICES
from shelfline.tables import Workspace

ROWS = ("manufacturer string, sku string, price double, quantity bigint, distributor string, "
        "updated_on timestamp_ntz, load_ts timestamp_ntz, load_id bigint")
LOADS = "load_id bigint, load_ts timestamp_ntz, status string, reason string"


def _day(n):
    return dt.datetime(2024, 3, n)


def _loads(spark, prices, failed=()):
    """Made-up loads: (load_id, day, price of the one offer)."""
    rows = spark.createDataFrame(
        [("Acme", "A-1", p, 1, "North", _day(d), _day(d), i) for i, d, p in prices if i not in failed], ROWS)
    loads = spark.createDataFrame(
        [(i, _day(d), "failed" if i in failed else "loaded", "bad_price" if i in failed else None)
         for i, d, _ in prices], LOADS)
    return rows, loads


def _versions(loader):
    return sorted((r.price, r.valid_from.day, r.is_current) for r in loader.history().collect())


def _audit(loader):
    return [(r.audit_id, r.status, r.records_inserted, r.records_updated)
            for r in loader.audit().orderBy("audit_id").collect()]


def test_run_cut_off_before_its_commit_is_redone(spark, scratch_dir, monkeypatch):
    loader = HistoryLoader(Workspace(spark, scratch_dir), PRICES, "stg_prices")
    rows, loads = _loads(spark, [(1, 1, 1.0), (2, 2, 2.0)])
    loader.replay(rows, loads, max_loads=1)
    with monkeypatch.context() as patch:
        patch.setattr(HistoryLoader, "_commit", lambda *a: (_ for _ in ()).throw(OSError("cut off")))
        with pytest.raises(OSError):
            loader.replay(rows, loads)
    assert _versions(loader) == [(1.0, 1, True)]
    again = HistoryLoader(Workspace(spark, scratch_dir), PRICES, "stg_prices")
    assert again.replay(rows, loads) is not None
    assert again.replay(rows, loads) is None
    assert _versions(again) == [(1.0, 1, False), (2.0, 2, True)]
    assert _audit(again) == [(1, "SUCCESS", 1, 0), (2, "SUCCESS", 1, 1)]


def test_lost_audit_write_costs_no_history_and_is_made_up_for(spark, scratch_dir, monkeypatch):
    ws = Workspace(spark, scratch_dir)
    loader = HistoryLoader(ws, PRICES, "stg_prices")
    rows, loads = _loads(spark, [(1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)])
    append = Workspace.append
    with monkeypatch.context() as patch:
        patch.setattr(Workspace, "append", lambda self, name, df: append(self, name, df) if name != AUDIT_TABLE
                      else (_ for _ in ()).throw(OSError("no audit")))
        runs = 0
        while loader.replay(rows, loads, max_loads=1) is not None:
            runs += 1
        assert runs == 3 and loader.audit().isEmpty()
        loader.load(rows.where("load_id = 3").withColumn("price", F.lit(4.0)), _day(4), 4)
    assert _versions(loader) == [(1.0, 1, False), (2.0, 2, False), (3.0, 3, False), (4.0, 4, True)]
    loader.complete_audit()
    loader.complete_audit()
    assert [a[0] for a in _audit(loader)] == [1, 2, 3, 4]


def test_late_load_applies_once(spark, scratch_dir):
    loader = HistoryLoader(Workspace(spark, scratch_dir), PRICES, "stg_prices")
    loader.replay(*_loads(spark, [(1, 1, 1.0), (3, 3, 3.0)]))
    rows, loads = _loads(spark, [(1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)])
    loader.replay(rows, loads)
    assert loader.replay(rows, loads) is None
    assert sorted(r.load_id for r in loader.loads().collect()) == [1, 2, 3]
    assert len(_audit(loader)) == 3


def test_counts_of_loads_that_share_a_time_across_runs(spark, scratch_dir):
    loader = HistoryLoader(Workspace(spark, scratch_dir), PRICES, "stg_prices")
    rows, loads = _loads(spark, [(1, 1, 1.0), (2, 1, 2.0)])
    loader.replay(rows, loads, max_loads=1)
    loader.replay(rows, loads)
    assert _audit(loader) == [(1, "SUCCESS", 1, 0), (2, "SUCCESS", 1, 1)]


def test_a_day_stops_at_its_first_failing_file(spark, scratch_dir):
    loader = HistoryLoader(Workspace(spark, scratch_dir), PRICES, "stg_prices")
    rows, loads = _loads(spark, [(1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)], failed={2})
    with pytest.raises(LoadFailed, match="load 2 .*bad_price"):
        loader.run_until_failure(rows, loads)
    assert _versions(loader) == [(1.0, 1, True)]
    assert Counter(a[1] for a in _audit(loader)) == {"SUCCESS": 1, "ERROR": 1}


def test_strict_rule_keeps_large_quantities_exact(spark, scratch_dir):
    large = 2**53 + 1
    loader = HistoryLoader(Workspace(spark, scratch_dir), PRICES.with_rule("strict"), "stg_prices")
    rows, loads = _loads(spark, [(1, 1, 1.0), (2, 2, 1.0)])
    quantity = F.when(F.col("load_id") == 1, F.lit(large))
    loader.replay(rows.withColumn("quantity", quantity), loads)
    assert [r.quantity for r in loader.history().collect()] == [large]
