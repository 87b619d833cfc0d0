"""Typing the text cells of distributor price lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens for price and quantity cells (an empty or absent cell
# is missing too).
NA_TOKENS = ["NA", "N/A", "n/a", "#N/A", "NaN", "nan", "null", "NULL", "None", "<NA>"]

# A decimal number: optional sign, digits with an optional fraction.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# A number without fractional part: digits, optionally followed by '.0...'.
WHOLE_NUMBER = r"^[+-]?\d+(\.0*)?$"

# The header a price file must carry, compared in lower case.
PRICE_HEADER = "manufacturer,sku,price,quantity"


def is_missing(cell: Column) -> Column:
    """True for an absent or empty cell and for the missing-value tokens."""
    return cell.isNull() | (cell == "") | cell.isin(NA_TOKENS)


def price_ok(cell: Column) -> Column:
    return is_missing(cell) | cell.rlike(DECIMAL_NUMBER)


def quantity_ok(cell: Column) -> Column:
    return is_missing(cell) | (
        cell.rlike(WHOLE_NUMBER)
        & F.regexp_extract(cell, r"^([+-]?\d+)", 1).try_cast("bigint").isNotNull())


def typed_price(cell: Column) -> Column:
    """The price cell as DOUBLE; NULL for missing values."""
    return F.when(~is_missing(cell), cell.try_cast("double"))


def typed_quantity(cell: Column) -> Column:
    """The quantity cell as BIGINT (``5.0`` gives 5); NULL for missing values."""
    return F.when(~is_missing(cell),
                  F.regexp_extract(cell, r"^([+-]?\d+)", 1).try_cast("bigint"))


def key_text(cell: Column) -> Column:
    """A key cell as is, with the empty cell as NULL."""
    return F.when(cell != "", cell)


def header_ok(header: Column) -> Column:
    return F.lower(header) == PRICE_HEADER
