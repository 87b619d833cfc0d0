"""Jobs that write tables: failed loads, audit rows, snapshots and restarts."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from shelfline.jobs import HistoryLoader, export_report
from shelfline.operators.scd2 import PRICES
from shelfline.plans.prices import daily_batches
from shelfline.tables import Workspace


def _counts(df):
    return Counter(tuple(r) for r in df.collect())


def test_single_loads_audit_and_failures(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir)
    loader = HistoryLoader(ws, PRICES, "stg_prices")
    # A made-up one-line price batch.
    batch = spark.createDataFrame(
        [("Acme", "A-1", 1.0, 5, "North", dt.datetime(2024, 2, 1))],
        "manufacturer string, sku string, price double, quantity bigint, distributor string, "
        "updated_on timestamp_ntz")
    c1 = loader.load(batch, dt.datetime(2024, 2, 1), 1)
    assert (c1["records_inserted"], c1["records_updated"]) == (1, 0)
    # A batch whose evaluation fails: ERROR audit row, previous snapshot kept, error raised.
    bad = batch.withColumn("price", F.raise_error(F.lit("corrupt price")).cast("double"))
    try:
        loader.load(bad, dt.datetime(2024, 2, 2), 2)
        raise AssertionError("expected failure")
    except Exception as exc:
        assert "corrupt price" in str(exc)
    assert loader.history().count() == 1
    changed = batch.withColumn("price", F.lit(2.0))
    c3 = loader.load(changed, dt.datetime(2024, 2, 3), 3)
    assert (c3["records_inserted"], c3["records_updated"]) == (1, 1)
    empty = loader.load(batch.limit(0), dt.datetime(2024, 2, 4), 4)
    assert empty["records_processed"] == 0
    audit = loader.audit().orderBy("audit_id").collect()
    assert [(a["audit_id"], a["status"], a["records_inserted"]) for a in audit] == [
        (1, "SUCCESS", 1), (2, "ERROR", 0), (3, "SUCCESS", 1)]
    assert all(a["start_time"] <= a["end_time"] for a in audit)
    assert loader.history().count() == 2
    assert loader.snapshots.versions() == [1, 3]


def test_a_run_stages_its_rows_without_a_shuffle(spark, scratch_dir, monkeypatch):
    loader = HistoryLoader(Workspace(spark, scratch_dir), PRICES, "stg_prices")
    # Made-up offers of three loads, the last of which failed.
    rows = spark.range(30).selectExpr(
        "'Acme' AS manufacturer", "string(id) AS sku", "double(id) AS price", "id AS quantity", "'North' AS distributor",
        "timestamp_ntz'2024-02-01' AS updated_on", "timestamp_ntz'2024-02-01' AS load_ts", "id % 3 AS load_id")
    loads = spark.range(3).selectExpr("id AS load_id", "timestamp_ntz'2024-02-01' AS load_ts",
                                      "if(id = 2, 'failed', 'loaded') AS status", "if(id = 2, 'bad_price', NULL) AS reason")
    plans, write = [], loader.staging.write

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args, **options)

    monkeypatch.setattr(loader.staging, "write", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables whose size looks large
    try:
        loader.replay(rows, loads)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 1 and "hashpartitioning" not in plans[0]
    assert loader.history().count() == 20


def test_daily_batches_leave_price_rows_in_place(spark):
    # Made-up offers of three files on two days.
    files = spark.range(3).selectExpr("id AS price_file_id", "'loaded' AS status",
                                      "timestampadd(HOUR, int(id) * 12, timestamp_ntz'2024-02-01 03:00:00') AS delivered_at")
    rows = files.crossJoin(spark.range(4).selectExpr("string(id) AS sku")).select(
        "sku", "delivered_at", F.col("delivered_at").alias("updated_on"), F.col("delivered_at").alias("load_ts"),
        F.col("price_file_id").alias("load_id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables whose size looks large
    try:
        tagged, _ = daily_batches(rows, files)
        plan = tagged._jdf.queryExecution().executedPlan().toString()
        found = Counter((r.load_ts, r.updated_on) for r in tagged.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    first, second = dt.datetime(2024, 2, 1, 15), dt.datetime(2024, 2, 2, 3)
    assert found == {(first, first): 8, (second, second): 4}
