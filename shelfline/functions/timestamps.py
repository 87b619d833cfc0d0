"""ISO 8601 date-time parsing into zone-less UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted shape: date, 'T' or space, time with optional seconds and
# fraction, then an optional zone: 'Z', or an offset +hh:mm, +hhmm or +hh.
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)"
    r"(Z|z|[+-]\d{2}(?::?[0-5]\d)?)?$"
)
# The same without separators: 20240301T100000.
BASIC_DATETIME = r"^(\d{4})(\d{2})(\d{2})([T ])(\d{2})(\d{2})(\d{2})(?=[.Zz+-]|$)"


def _separated(text: Column) -> Column:
    """Basic forms with the separators of the extended one."""
    return F.regexp_replace(text, BASIC_DATETIME, "$1-$2-$3$4$5:$6:$7")


def parse_iso_utc(text: Column) -> Column:
    """Parse ISO 8601 text to TIMESTAMP_NTZ holding the UTC wall-clock time.

    Offsets are applied (``02:00+02:00`` gives ``00:00``); text without a zone
    is read as UTC.  Anything that is not a valid date-time -- wrong shape,
    impossible date or time, NULL -- gives NULL, so callers can fail the
    load.  The result does not depend on the session time zone.
    """
    text = _separated(text)
    date_part = F.regexp_extract(text, ISO_DATETIME, 1)
    time_part = F.regexp_extract(text, ISO_DATETIME, 2)
    zone = F.regexp_extract(text, ISO_DATETIME, 3)
    local = F.concat_ws(" ", date_part, time_part).try_cast("timestamp_ntz")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(zone, 2, 2)
    minutes = F.regexp_extract(zone, r"^[+-]\d{2}:?(\d{2})$", 1)
    offset_minutes = F.when(
        zone.rlike(r"^[+-]"),
        sign * (hours.cast("int") * 60
                + F.when(minutes == "", F.lit(0)).otherwise(minutes.cast("int"))),
    ).otherwise(F.lit(0))
    valid_offset = F.abs(offset_minutes) < 24 * 60
    shifted = F.timestamp_add("MINUTE", -offset_minutes, local)
    return F.when(text.rlike(ISO_DATETIME) & valid_offset, shifted)


def with_iso_utc(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = :func:`parse_iso_utc` of ``text_col``, extracting each
    part of the text once (the column form repeats the extraction for every
    use of a part)."""
    text = F.col("_ts_full")
    staged = df.withColumn("_ts_full", _separated(F.col(text_col))).withColumns({
        "_ts_date": F.regexp_extract(text, ISO_DATETIME, 1),
        "_ts_time": F.regexp_extract(text, ISO_DATETIME, 2),
        "_ts_zone": F.regexp_extract(text, ISO_DATETIME, 3),
        "_ts_ok": text.rlike(ISO_DATETIME),
    })
    zone = F.col("_ts_zone")
    staged = staged.withColumns({
        "_ts_local": F.concat_ws(" ", "_ts_date", "_ts_time").try_cast("timestamp_ntz"),
        "_ts_offset": F.when(
            zone.rlike(r"^[+-]"),
            F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
            * (F.substring(zone, 2, 2).cast("int") * 60
               + F.coalesce(F.substring(zone, -2, 2).try_cast("int") * (F.length(zone) > 3).cast("int"),
                            F.lit(0)))).otherwise(F.lit(0)),
    })
    value = F.when(F.col("_ts_ok") & (F.abs(F.col("_ts_offset")) < 24 * 60),
                   F.timestamp_add("MINUTE", -F.col("_ts_offset"), F.col("_ts_local")))
    return staged.withColumn(out_col, value).drop(
        "_ts_full", "_ts_date", "_ts_time", "_ts_zone", "_ts_ok", "_ts_local", "_ts_offset")
