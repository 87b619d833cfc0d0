"""Loads that arrive out of order, fail in passing, or are read back one by one."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.jobs import HistoryLoader
from shelfline.operators.history_views import integrity_problems
from shelfline.operators.scd2 import PRICES, PRODUCTS
from shelfline.tables import Workspace
from tests.brute_force import apply_loads, rows_to_loads
from tests.test_commits import _audit, _day, _loads, _versions

LOADS = "load_id bigint, load_ts timestamp_ntz, status string, reason string"


def _made_up_loads(spark, seed, size):
    """Loads of a few products each, with repeats, unchanged rows, old source times and NULL keys."""
    draw = random.Random(seed)
    rows = [(draw.choice(["Acme", "Bolt", None]), draw.choice("AB"), "c", draw.choice("xyz"), None, _day(draw.randrange(1, 4)),
             _day(1 + load // 2), load) for load in range(size) for _ in range(draw.randrange(1, 5))]
    names = [*PRODUCTS.columns, "load_ts", "load_id"]
    types = "manufacturer string, sku string, category string, title string, details string, updated_on timestamp_ntz, " \
            "load_ts timestamp_ntz, load_id bigint"
    loads = [(load, _day(1 + load // 2), "loaded", None) for load in range(size)]
    return spark.createDataFrame(rows, types).select(*names), spark.createDataFrame(loads, LOADS)


def _rows(history):
    return Counter(tuple(r) for r in history.select(*PRODUCTS.history_columns).collect())


@pytest.mark.parametrize("rule", ["default", "ignore_stale"])
def test_any_order_of_arrival_gives_the_same_history(spark, scratch_dir, rule):
    spec, size = PRODUCTS.with_rule(rule), 8
    rows, loads = _made_up_loads(spark, 4, size)
    in_order = rows_to_loads(rows.collect(), spec.columns)

    def expected(last):
        done = [load for load in in_order if load[1] <= last]
        history, stats = apply_loads(done, spec.columns, spec.keys, spec.tracked, spec.version_col, rule)
        return Counter(tuple(r[c] for c in spec.history_columns) for r in history), stats

    loader = HistoryLoader(Workspace(spark, scratch_dir), spec, "stg_products")
    for arrived in ([2, 5], [7, 0, 3], [1, 4, 6]):
        loader.replay(rows, loads.where(F.col("load_id").isin(arrived)))
    assert _rows(loader.history()) == expected(size)[0]
    assert integrity_problems(loader.history(), spec).isEmpty()
    for last in (2, 5):
        assert _rows(loader.history_after(last)) == expected(last)[0]
    loader.fold()
    assert _rows(loader.history()) == expected(size)[0]
    # What the last arrivals did is counted as if nothing had been late.
    counts = {r.load_id: r.records_processed for r in loader.loads().collect()}
    assert counts == {load: stats["records_processed"] for load, stats in expected(size)[1].items()}


def test_a_small_load_writes_only_what_it_changes(spark, scratch_dir):
    loader = HistoryLoader(Workspace(spark, scratch_dir), PRICES, "stg_prices")
    offers = spark.range(500).select(
        F.lit("Acme").alias("manufacturer"), F.col("id").cast("string").alias("sku"), F.lit(1.0).alias("price"),
        F.lit(1).cast("long").alias("quantity"), F.lit("North").alias("distributor"), F.lit(_day(1)).cast("timestamp_ntz").alias("updated_on"))
    loader.load(offers, _day(1), 1)
    counts = loader.load(offers.where("sku < '2'").withColumn("price", F.when(F.col("sku") == "1", 2.0).otherwise(1.0)), _day(2), 2)
    assert (counts["records_inserted"], counts["records_updated"]) == (1, 1) and counts["records_processed"] > 100
    written = spark.read.parquet(loader.snapshots.version_path(loader.version()))
    assert written.count() == 2
    assert loader.history().count() == 501
    assert loader.staged(2).count() == loader.staged().count() == counts["records_processed"]


def test_a_load_that_failed_in_passing_is_redone(spark, scratch_dir, monkeypatch):
    loader = HistoryLoader(Workspace(spark, scratch_dir), PRICES, "stg_prices")
    rows, loads = _loads(spark, [(1, 1, 1.0), (2, 2, 2.0)])
    with monkeypatch.context() as patch:
        patch.setattr(HistoryLoader, "_merged", lambda *a: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            loader.load(rows.where("load_id = 1"), _day(1), 1)
        with pytest.raises(OSError):
            loader.replay(rows, loads)
    assert loader.history().isEmpty() and loader.loads().isEmpty()
    assert "disk full" in loader.audit().first().error_message
    loader.replay(rows, loads)
    assert _versions(loader) == [(1.0, 1, False), (2.0, 2, True)]
    assert _audit(loader) == [(1, "ERROR", 0, 0), (2, "ERROR", 0, 0), (3, "SUCCESS", 1, 0), (4, "SUCCESS", 1, 1)]


def test_days_end_at_their_first_failure_and_the_next_goes_on(spark, scratch_dir):
    loader = HistoryLoader(Workspace(spark, scratch_dir), PRICES, "stg_prices")
    hours = {1: (1, 8), 2: (1, 9), 3: (1, 10), 4: (2, 8), 5: (3, 8), 6: (3, 9)}
    times = {i: dt.datetime(2024, 3, day, hour) for i, (day, hour) in hours.items()}
    rows = spark.createDataFrame([("Acme", "A", float(i), 1, "North", t, t, i) for i, t in times.items() if i not in (2, 5)],
                                 _loads(spark, [(1, 1, 1.0)])[0].schema)
    loads = spark.createDataFrame([(i, t, *(("failed", "bad_price") if i in (2, 5) else ("loaded", None)))
                                   for i, t in times.items()], LOADS)
    errors = loader.run_daily(rows, loads)
    assert [error.load_id for error in errors] == [2, 5] and "bad_price" in str(errors[0])
    assert [(r.load_id, r.status) for r in loader.loads().orderBy("audit_id").collect()] == [
        (1, "SUCCESS"), (2, "ERROR"), (4, "SUCCESS"), (5, "ERROR")]
    assert _versions(loader) == [(1.0, 1, False), (4.0, 2, True)]


def test_failing_days_share_one_pass(spark, scratch_dir):
    loader = HistoryLoader(Workspace(spark, scratch_dir), PRICES, "stg_prices")
    rows, loads = _loads(spark, [(i, i, float(i)) for i in range(1, 7)], failed={1, 2, 4, 5})
    with pytest.raises(ExceptionGroup) as failed:
        loader.run_days(rows, loads)
    assert [error.load_id for error in failed.value.exceptions] == [1, 2, 4, 5]
    assert loader.commits.versions() == [1]
    assert _versions(loader) == [(3.0, 3, False), (6.0, 6, True)]
