"""A profile of the attributes in the catalog's JSON details."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.plans.products import current_products


class _Number(str):
    """A JSON number as it is written; unlike a string, it prints without quotes."""

    __repr__ = str.__str__


def attributes_of(details: str | None) -> Iterator[tuple[str, str, float | None, int]]:
    """Attributes of one JSON object: name, value, the value as a number, and 1 for a name's first value.

    Objects are entered at any depth, arrays are whole values, and nulls are left out.
    ``details`` is canonical, so equal values have equal texts here.
    """
    found = json.loads(details, parse_int=_Number, parse_float=_Number) if details else None
    open_objects, seen = [("", found)] if isinstance(found, dict) else [], set()
    while open_objects:
        prefix, members = open_objects.pop()
        for key, value in members.items():
            if isinstance(value, dict):
                open_objects.append((f"{prefix}{key}.", value))
            elif value is not None:
                name = prefix + key
                yield name, repr(value), float(value) if isinstance(value, _Number) else None, int(name not in seen)
                seen.add(name)


_ATTRIBUTE = (T.StructType().add("attribute", T.StringType()).add("value", T.StringType())
              .add("number", T.DoubleType()).add("first", T.IntegerType()))


@F.pandas_udf(T.ArrayType(_ATTRIBUTE))
def _attributes(details: pd.Series) -> pd.Series:
    return details.map(lambda text: [dict(zip(_ATTRIBUTE.names, row)) for row in attributes_of(text)])


def attribute_profile(products: DataFrame) -> DataFrame:
    """Which attributes the products of each category carry, how often, and with what values."""
    totals = products.groupBy("category").agg(F.count("*").alias("total"))
    # Equal values meet first, so that a common attribute doesn't gather in one task.
    values = products.select("category", F.inline(_attributes("details"))).groupBy("category", "attribute", "value").agg(
        F.sum("first").alias("products"), F.min("number").alias("least"), F.max("number").alias("greatest"))
    found = values.groupBy("category", "attribute").agg(
        F.sum("products").alias("products"), F.count("*").alias("distinct_values"),
        F.min("least").alias("min_number"), F.max("greatest").alias("max_number"))
    return found.join(totals.withColumnRenamed("category", "_category"), F.col("category").eqNullSafe(F.col("_category"))).select(
        "category", "attribute", "products", (F.col("products") / F.col("total")).alias("coverage"),
        "distinct_values", "min_number", "max_number")


def product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the details of the current catalog by category and attribute."""
    return attribute_profile(current_products(spark, data_dir))
