"""Continuous loads of arriving product feed and price files.

Files land in a folder; a file-source stream picks them up oldest first and
``foreachBatch`` runs the same batch logic as the one-off loads on each
micro-batch.  The stream's checkpoint records which files were processed,
and every micro-batch write is idempotent (raw rows go to a folder named by
the batch id, a history skips loads that it holds), so restarting the stream any
number of times neither repeats nor skips a file.

A file's delivery metadata (feed id or price file id, delivered_at, and for
prices the distributor) comes from a ``manifest`` DataFrame keyed by
``file_key``: the file's base name without extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.jobs import HistoryLoader
from shelfline.operators.scd2 import PRICES, PRODUCTS
from shelfline.schemas import RAW_PRICES, RAW_PRODUCTS
from shelfline.sources.price_files import (CSV_CELLS, split_header, file_status, price_batches)
from shelfline.sources.product_feeds import loadable_rows, parse_elements, split_feed_files
from shelfline.tables import Workspace

# A file is read however much older it is than the newest one.
MAX_FILE_AGE = "36500d"


def file_key() -> F.Column:
    """A file's base name without extension, the key into the manifest."""
    return F.regexp_extract(F.substring_index("file_path", "/", -1), r"^([^/]+?)(\.[^./]*)?$", 1)


def _feed_file_stream(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.format("text").option("wholetext", True)
            .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE).load(folder)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value")))


def _price_file_stream(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(CSV_CELLS)
            .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE)
            .csv(folder, header=False, multiLine=True, escape='"', quote='"')
            .select(F.col("_metadata.file_path").alias("file_path"), *CSV_CELLS.names))


def product_rows_of_batch(batch: DataFrame, manifest: DataFrame):
    """Rows and feed status of the feed files in one micro-batch."""
    elements = parse_elements(split_feed_files(batch), ["file_path", "position"]).withColumn("file_key", file_key())
    feeds = manifest.join(batch.select(file_key().alias("file_key")), "file_key", "left_semi")
    elements = elements.join(F.broadcast(manifest.select("file_key", "feed_id")), "file_key")
    rows, status = loadable_rows(feeds.select("feed_id", "file_name", "delivered_at"), elements)
    rows = rows.withColumns({"load_ts": F.col("delivered_at"), "load_id": F.col("feed_id")})
    loads = status.filter(F.col("status").isin("loaded", "failed")).select(
        F.col("feed_id").alias("load_id"), F.col("delivered_at").alias("load_ts"), "status", "reason")
    return rows, loads


def price_rows_of_batch(batch: DataFrame, manifest: DataFrame):
    """Rows and file status of the price files in one micro-batch."""
    raw = batch.select("file_path", F.monotonically_increasing_id().alias("_row"), *CSV_CELLS.names)
    headers, lines = split_header(raw)
    keyed = manifest.select("file_key", "price_file_id", "distributor", "file_name", "delivered_at")
    files = headers.withColumn("file_key", file_key()).join(keyed, "file_key")
    lines = lines.join(F.broadcast(files.select("file_path", "price_file_id")), "file_path").drop("file_path")
    files = files.select("price_file_id", "distributor", "file_name", "header", "delivered_at")
    rows, status = price_batches(files, lines)
    rows = rows.withColumns({"load_ts": F.col("delivered_at"), "load_id": F.col("price_file_id")})
    loads = status.filter(F.col("status").isin("loaded", "failed")).select(
        F.col("price_file_id").alias("load_id"), F.col("delivered_at").alias("load_ts"),
        "status", "reason")
    return rows, loads


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def stream_raw_products(spark: SparkSession, folder: str, manifest: DataFrame, ws: Workspace,
                        checkpoint: str, files_per_batch: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Append arriving feed files' complete records to ``ws``'s raw products table."""
    target = ws.path("products")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, _ = product_rows_of_batch(batch, manifest)
        rows.select(*RAW_PRODUCTS.names).write.mode("overwrite").parquet(
            f"{target}/batch={batch_id:012d}")

    return _start(_feed_file_stream(spark, folder, files_per_batch), handle, checkpoint,
                  available_now)


def stream_raw_prices(spark: SparkSession, folder: str, manifest: DataFrame, ws: Workspace,
                      checkpoint: str, files_per_batch: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Append arriving price files' typed lines to ``ws``'s raw prices table."""
    target = ws.path("prices")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, _ = price_rows_of_batch(batch, manifest)
        rows.select(*RAW_PRICES.names).write.mode("overwrite").parquet(
            f"{target}/batch={batch_id:012d}")

    return _start(_price_file_stream(spark, folder, files_per_batch), handle, checkpoint,
                  available_now)


def read_streamed(ws: Workspace, name: str, schema) -> DataFrame:
    """A raw table written by a stream (one folder per micro-batch)."""
    return ws.spark.read.parquet(ws.path(name)).select(*schema.names)


def stream_product_history(spark: SparkSession, folder: str, manifest: DataFrame, ws: Workspace,
                           checkpoint: str, files_per_batch: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Merge each arriving feed file into product history as one audited load."""
    loader = HistoryLoader(ws, PRODUCTS, "stg_products")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, loads = product_rows_of_batch(batch, manifest)
        loader.replay(rows, loads)

    return _start(_feed_file_stream(spark, folder, files_per_batch), handle, checkpoint,
                  available_now)


def stream_price_history(spark: SparkSession, folder: str, manifest: DataFrame, ws: Workspace,
                         checkpoint: str, files_per_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Merge each arriving price file into price history as one audited load."""
    loader = HistoryLoader(ws, PRICES, "stg_prices")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, loads = price_rows_of_batch(batch, manifest)
        loader.replay(rows, loads)

    return _start(_price_file_stream(spark, folder, files_per_batch), handle, checkpoint,
                  available_now)
