"""Typed schemas of every table the loads read and write."""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT_KEYS = ["manufacturer", "sku"]
PRODUCT_TRACKED = ["category", "title", "details"]
PRICE_KEYS = ["manufacturer", "sku", "distributor"]
PRICE_TRACKED = ["price", "quantity"]

# JSON keys every product element must hold, in the order reports list them.
REQUIRED_PRODUCT_KEYS = ["Manufacturer", "SKU", "Category", "Title", "Details", "UpdatedOnUTC"]

RAW_PRODUCTS = T.StructType([
    T.StructField("manufacturer", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("updated_on", T.TimestampNTZType()),
])

RAW_PRICES = T.StructType([
    T.StructField("manufacturer", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("distributor", T.StringType()),
    T.StructField("updated_on", T.TimestampNTZType()),
])

_HISTORY_EXTRA = [
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("is_current", T.BooleanType()),
    T.StructField("ingestion_timestamp", T.TimestampNTZType()),
]

PRODUCT_HISTORY = T.StructType(RAW_PRODUCTS.fields + _HISTORY_EXTRA)
PRICE_HISTORY = T.StructType(RAW_PRICES.fields + _HISTORY_EXTRA)

STAGING_PRODUCTS = T.StructType(
    RAW_PRODUCTS.fields + [T.StructField("ingestion_timestamp", T.TimestampNTZType())])
STAGING_PRICES = T.StructType(
    RAW_PRICES.fields + [T.StructField("ingestion_timestamp", T.TimestampNTZType())])

AUDIT = T.StructType([
    T.StructField("audit_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("records_inserted", T.LongType()),
    T.StructField("records_updated", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

# What became of each delivered file of a batch job.
OUTCOMES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("distributor", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("error", T.StringType()),
])

REPORT = T.StructType([
    T.StructField("unique_product_records", T.LongType()),
    T.StructField("unique_manufacturers", T.LongType()),
    T.StructField("unique_categories", T.LongType()),
    T.StructField("unique_price_records", T.LongType()),
    T.StructField("unique_distributors", T.LongType()),
    T.StructField("product_records_per_category", T.ArrayType(T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("product_count", T.LongType())]))),
    T.StructField("price_records_per_distributor", T.ArrayType(T.StructType([
        T.StructField("distributor", T.StringType()),
        T.StructField("price_count", T.LongType())]))),
    T.StructField("product_records_per_manufacturer", T.ArrayType(T.StructType([
        T.StructField("manufacturer", T.StringType()),
        T.StructField("product_count", T.LongType())]))),
])

# Delivery metadata tables, as the loads receive them.
PRODUCT_FEEDS = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])
PRODUCT_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("record", T.StringType()),
])
PRICE_FILES = T.StructType([
    T.StructField("price_file_id", T.LongType()),
    T.StructField("distributor", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])
PRICE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("price_file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("quantity", T.StringType()),
])
