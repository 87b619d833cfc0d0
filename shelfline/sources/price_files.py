"""Distributor price lists: CSV files with a manufacturer,sku,price,quantity header.

Lines arrive either as delivery tables (``price_lines`` cells as text, plus
``price_files`` metadata) or as CSV files.  Each file is validated on its own
and either loads all of its lines or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.prices import (header_ok, key_text, price_ok, quantity_ok,
                                         typed_price, typed_quantity)
from shelfline.llm.staging import stage
from shelfline.schemas import RAW_PRICES

RAW_COLUMNS = [f.name for f in RAW_PRICES.fields]


def file_status(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify each price file as loaded, empty or failed.

    Returns price_file_id, distributor, file_name, delivered_at, status,
    reason (bad_header, bad_price, bad_quantity) and lines.
    """
    per_file = lines.groupBy("price_file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bool_or(~price_ok(F.col("price"))).alias("bad_price"),
        F.bool_or(~quantity_ok(F.col("quantity"))).alias("bad_quantity"),
    )
    j = files.join(per_file, "price_file_id", "left")
    n = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    bad_header = ~header_ok(F.col("header"))
    bad_price = F.coalesce(F.col("bad_price"), F.lit(False))
    bad_qty = F.coalesce(F.col("bad_quantity"), F.lit(False))
    reason = (F.when(bad_header, "bad_header").when(bad_price, "bad_price")
              .when(bad_qty, "bad_quantity"))
    status = F.when(reason.isNotNull(), "failed").when(n == 0, "empty").otherwise("loaded")
    return j.select("price_file_id", "distributor", "file_name", "delivered_at",
                    status.alias("status"), reason.alias("reason"), n.alias("lines"))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Type the cells of price lines (validity is judged per file elsewhere)."""
    return lines.select(
        "price_file_id", "line_no",
        key_text(F.col("manufacturer")).alias("manufacturer"),
        key_text(F.col("sku")).alias("sku"),
        typed_price(F.col("price")).alias("price"),
        typed_quantity(F.col("quantity")).alias("quantity"),
    )


def price_batches(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of every loadable price file, and the status of every file.

    ``rows``: price_file_id, delivered_at and the raw price columns, with
    distributor from the file and updated_on = delivered_at; one row per data
    line of a loaded file, repeats kept.
    """
    # Each file's status (one short row) is read by several steps: check the lines once.
    status = file_status(files, lines).checkpoint()
    loaded = status.filter(F.col("status") == "loaded").select(
        "price_file_id", "distributor", "delivered_at")
    rows = (typed_lines(lines).join(F.broadcast(loaded), "price_file_id")
            .withColumn("updated_on", F.col("delivered_at"))
            .select("price_file_id", "delivered_at", *RAW_COLUMNS))
    return rows, status


def price_outcomes(status: DataFrame) -> DataFrame:
    """What became of each price file, as rows of OUTCOMES."""
    return status.select(
        F.lit("price").alias("kind"), F.col("price_file_id").alias("file_id"), "file_name", "distributor", "status",
        F.when(F.col("status") == "loaded", F.col("lines")).otherwise(0).cast("bigint").alias("rows_loaded"),
        F.col("reason").alias("error"))


# Spark keeps the text of a line in the last column if the line has another number of cells.
CSV_CELLS = T.StructType([T.StructField(n, T.StringType())
                          for n in ["manufacturer", "sku", "price", "quantity", "_corrupt_record"]])


def read_price_csv(spark: SparkSession, paths: list[str] | str) -> tuple[DataFrame, DataFrame]:
    """Read price CSV files into (headers, lines) delivery-table form.

    ``headers``: file_path, header (the first line's cells joined by commas).
    ``lines``: file_path, line_no, manufacturer, sku, price, quantity, cells as
    text after unquoting (doubled quotes are escapes).  Each file is read by
    one task (quoted cells may span lines), which keeps its row order, so
    the first row of a file is its header.  A file without any text has no rows.
    """
    raw = (spark.read.schema(CSV_CELLS)
           .csv(paths, header=False, multiLine=True, escape='"', quote='"',
                mode="PERMISSIVE")
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.monotonically_increasing_id().alias("_row"), *CSV_CELLS.names))
    return split_header(raw)


def split_header(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers and data lines of CSV rows (``file_path``, ``_row`` and the cells).

    A header with too few or too many cells is given as it stands in the file.  A data line
    with more than four cells gets its whole text as quantity, which fails the file.

    ``_row`` counts a file's rows without gaps.  The rows are written once, as read, so that
    every later step sees the same numbers; each file's first one then tells its header.
    """
    raw = stage(raw, "price-cells")
    first = raw.groupBy("file_path").agg(F.min("_row").alias("_first"))
    numbered = raw.join(F.broadcast(first), "file_path").withColumn("_n", F.col("_row") - F.col("_first") + 1)
    cells, line = CSV_CELLS.names[:-1], F.col("_corrupt_record")
    headers = numbered.filter(F.col("_n") == 1).select(
        "file_path", F.coalesce(line, F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in cells])).alias("header"))
    commas = F.length(F.regexp_replace(F.regexp_replace(line, '"[^"]*"', ""), "[^,]", ""))
    lines = numbered.filter(F.col("_n") > 1).select(
        "file_path", (F.col("_n") - 1).cast("int").alias("line_no"),
        F.coalesce(F.col("manufacturer"), F.lit("")).alias("manufacturer"),
        F.coalesce(F.col("sku"), F.lit("")).alias("sku"),
        F.col("price"), F.when(commas > 3, line).otherwise(F.col("quantity")).alias("quantity"))
    return headers, lines
