"""The set-based replay against a load-by-load statement of the rules."""

from collections import Counter

import pytest
from shelfline.operators.scd2 import PRICES, replay
from tests.brute_force import apply_loads, rows_to_loads

HIST = ["valid_from", "valid_to", "is_current", "ingestion_timestamp"]


def _as_counter(rows, columns):
    return Counter(tuple(r[c] for c in columns) for r in rows)


def _check(spark, rows_df, spec, rule):
    spec = spec.with_rule(rule)
    rows = rows_df.select(*spec.columns, "load_ts", "load_id").collect()
    expected, stats = apply_loads(rows_to_loads(rows, spec.columns), spec.columns, spec.keys,
                                  spec.tracked, spec.version_col, rule)
    result = replay(rows_df, spec)
    got = result.history.collect()
    cols = spec.columns + HIST
    assert _as_counter(got, cols) == _as_counter(expected, cols)
    got_stats = {r["load_id"]: r.asDict() for r in result.load_stats.collect()}
    for load_id, s in stats.items():
        for k, v in s.items():
            assert got_stats[load_id][k] == v, (load_id, k)
    return result


@pytest.mark.parametrize("rule", ["default", "strict"])
def test_any_number_of_loads_takes_one_shuffle(spark, rule):
    rows = spark.range(8).selectExpr(
        "string(id % 2) manufacturer", "string(id % 3) sku", "double(id) price", "id quantity", "string(id % 5) distributor",
        "timestamp_ntz'2024-03-01' updated_on", "timestamp_ntz'2024-03-01' load_ts", "id load_id")
    plan = replay(rows, PRICES.with_rule(rule)).changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
