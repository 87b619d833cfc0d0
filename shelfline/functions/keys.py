"""Null-safe key comparisons: a NULL key part equals only NULL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL being equal only to NULL."""
    return ~a.eqNullSafe(b)


def matching(rows: DataFrame, wanted: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """Rows whose key occurs among ``wanted``, or with ``left_anti`` those whose key doesn't."""
    named = wanted.select(*[F.col(key).alias(f"_{key}") for key in keys]).distinct()
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return rows.join(named, reduce(Column.__and__, same), how)
