"""Product feeds: JSON arrays of product objects.

A feed arrives either as delivery tables (one row per array element, in
``product_records``, plus ``product_feeds`` metadata) or as JSON files.  Both
paths produce the same element columns, so validation and typing are shared.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.json_fields import as_canonical_json, as_text, field, parse_record, without_exponents
from shelfline.functions.timestamps import with_iso_utc
from shelfline.schemas import RAW_PRODUCTS, REQUIRED_PRODUCT_KEYS
from shelfline.sources.large_feeds import array_parts

RAW_COLUMNS = [f.name for f in RAW_PRODUCTS.fields]
# Feed files above this many bytes are split by many tasks.
LARGE_FILE = 256 << 20


def with_element_columns(df: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Replace a parsed element (VARIANT column ``doc_col``) by typed product
    columns and validation flags.

    ``complete``: all six keys present (an explicit null counts as present);
    ``missing``: the absent keys; ``ts_ok``: UpdatedOnUTC parsed.  The steps
    are separate projections so each field is extracted from the document
    once, however many columns use it.
    """
    doc = F.col(doc_col)
    keep = [c for c in df.columns if c != doc_col]
    fields = df.select(*keep, *[field(doc, k).alias(f"_f_{k}") for k in REQUIRED_PRODUCT_KEYS])
    flagged = F.array(*[F.when(F.col(f"_f_{k}").isNull(), F.lit(k)) for k in REQUIRED_PRODUCT_KEYS])
    typed = fields.select(
        *keep,
        F.filter(flagged, lambda k: k.isNotNull()).alias("missing"),
        as_text(F.col("_f_Manufacturer")).alias("manufacturer"),
        as_text(F.col("_f_SKU")).alias("sku"),
        as_text(F.col("_f_Category")).alias("category"),
        as_text(F.col("_f_Title")).alias("title"),
        as_canonical_json(F.col("_f_Details")).alias("details"),
        as_text(F.col("_f_UpdatedOnUTC")).alias("_ts_text"),
    )
    typed = typed.withColumn("complete", F.size("missing") == 0)
    typed = with_iso_utc(typed, "_ts_text", "updated_on").drop("_ts_text")
    return typed.select(*keep, "complete", "missing", *RAW_COLUMNS,
                        F.col("updated_on").isNotNull().alias("ts_ok"))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse delivery-table elements: one output row per ``product_records`` row.

    Adds ``json_ok`` (the element text is one valid JSON value) to the element
    columns.  A feed file is valid JSON exactly when all of its elements are,
    since the file is the elements joined by commas inside brackets.
    """
    return parse_elements(records, ["record_id", "feed_id", "position"])


def parse_elements(records: DataFrame, keep: list[str]) -> DataFrame:
    """Parse each ``record``; return the columns to keep, ``json_ok`` and the element columns."""
    plain = records.select(*keep, without_exponents(F.col("record")).alias("record"))
    parsed = plain.select(*keep, parse_record(F.col("record")).alias("doc"))
    return with_element_columns(parsed.withColumn("json_ok", F.col("doc").isNotNull()), "doc")


def feed_status(feeds: DataFrame, elements: DataFrame) -> DataFrame:
    """Classify each feed as loaded, empty or failed.

    ``elements`` is the output of :func:`parse_records` (or of the file reader).
    Returns feed_id, file_name, delivered_at, status, reason, elements,
    complete.  ``complete`` is NULL for a feed that is not valid JSON.
    """
    per_feed = elements.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("elements"),
        F.bool_or(~F.col("json_ok")).alias("bad_json"),
        F.count_if(F.col("complete")).alias("complete"),
        F.bool_or(F.col("complete") & ~F.col("ts_ok")).alias("bad_ts"),
    )
    joined = feeds.join(per_feed, "feed_id", "left")
    bad_json = F.coalesce(F.col("bad_json"), F.lit(False))
    bad_ts = F.coalesce(F.col("bad_ts"), F.lit(False))
    complete = F.coalesce(F.col("complete"), F.lit(0))
    status = (F.when(bad_json, "failed").when(bad_ts, "failed")
              .when(complete == 0, "empty").otherwise("loaded"))
    reason = F.when(bad_json, "invalid_json").when(bad_ts, "invalid_timestamp")
    return joined.select(
        "feed_id", "file_name", "delivered_at",
        status.alias("status"), reason.alias("reason"),
        F.coalesce(F.col("elements"), F.lit(0)).cast("bigint").alias("elements"),
        F.when(~bad_json, complete).cast("bigint").alias("complete"),
    )


def loadable_rows(feeds: DataFrame, elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of every loadable feed, and the status of every feed.

    Returns ``(rows, status)``.  ``rows`` holds feed_id, delivered_at and the
    raw product columns, one row per complete element of a loaded feed
    (repeats kept).  Failed feeds contribute nothing.
    """
    # Status and rows both need the parsed elements: parse once, keep the
    # result in the checkpoint folder, and read it twice.
    elements = elements.checkpoint()
    status = feed_status(feeds, elements).checkpoint()
    loaded = status.filter(F.col("status") == "loaded").select("feed_id", "delivered_at")
    rows = (elements.filter("complete")
            .join(F.broadcast(loaded), "feed_id")
            .select("feed_id", "delivered_at", *RAW_COLUMNS))
    return rows, status


def feed_batches(feeds: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`loadable_rows` of feeds whose elements are a table."""
    return loadable_rows(feeds, parse_records(records))


def feed_outcomes(status: DataFrame) -> DataFrame:
    """What became of each feed, as rows of OUTCOMES."""
    return status.select(
        F.lit("product").alias("kind"), F.col("feed_id").alias("file_id"), "file_name",
        F.lit(None).cast("string").alias("distributor"), "status",
        F.when(F.col("status") == "loaded", F.col("complete")).otherwise(0).cast("bigint").alias("rows_loaded"),
        F.col("reason").alias("error"))


def dropped_records(feeds: DataFrame, records: DataFrame) -> DataFrame:
    """Elements of valid-JSON feeds lacking a required key, with the keys missing."""
    # The elements are parsed once and kept in short form: a filter right on top of the parser
    # would parse each text again for every key.  One that isn't JSON lacks all keys.
    elements = parse_records(records).select("record_id", "feed_id", "position", "missing", "json_ok").checkpoint()
    lacking = elements.filter(F.size("missing") > 0)
    invalid = lacking.filter(~F.col("json_ok")).select("feed_id").distinct()
    return (lacking.join(feeds.select("feed_id"), "feed_id", "left_semi")
            .join(invalid, "feed_id", "left_anti")
            .select("record_id", "feed_id", "position", "missing"))


def array_elements(text: str) -> Iterator[str | None]:
    """The texts of a JSON array's elements, one after the other; None where it is malformed."""
    decoder, space = json.JSONDecoder(), re.compile(r"[ \t\r\n]*")
    at = space.match(text).end()
    if text[at:at + 1] != "[":
        yield None
        return
    at = space.match(text, at + 1).end()
    more = text[at:at + 1] != "]"
    while more:
        start = at
        try:
            _, at = decoder.raw_decode(text, start)
        except ValueError:
            yield None
            return
        yield text[start:at]
        at = space.match(text, at).end()
        more = text[at:at + 1] == ","
        if more:
            at = space.match(text, at + 1).end()
    if text[at:at + 1] != "]" or space.match(text, at + 1).end() < len(text):
        yield None


def split_feed_files(files: DataFrame) -> DataFrame:
    """Split whole files (``file_path``, ``value``) into ``position`` and ``record``.

    Elements leave the task in batches, so only a file's text is held at once.  A
    malformed file ends in a row with a NULL record.  An empty array gives no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, text in zip(batch.column("file_path"), batch.column("value")):
                elements = enumerate(array_elements(text.as_py() or ""))
                while part := list(itertools.islice(elements, 1000)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path.as_py()] * len(part)), pa.array([i for i, _ in part], pa.int32()),
                         pa.array([record for _, record in part], pa.string())], ["file_path", "position", "record"])

    return files.select("file_path", "value").mapInArrow(run, "file_path string, position int, record string")


def read_feed_files(spark: SparkSession, paths: list[str] | str, large: int = LARGE_FILE) -> DataFrame:
    """Read product feed files (each one JSON array) into element rows.

    Returns file_path, json_ok and the element columns; a file that is not valid JSON
    has a row with ``json_ok`` false.  Files above ``large`` bytes are split by many
    tasks, each other file by one.
    """
    size = F.col("_metadata.file_size")
    files = spark.read.text(paths, wholetext=True).where(size <= large).select(F.col("_metadata.file_path").alias("file_path"), "value")
    parts = array_parts(spark.read.text(paths, lineSep="}").where(size > large))
    return parse_elements(split_feed_files(files.unionByName(parts)), ["file_path"])
