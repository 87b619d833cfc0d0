"""Turning parsed JSON (VARIANT) values into the text columns of the tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A digit followed by an exponent, anywhere in a text.
EXPONENT = r"[0-9][eE][-+]?[0-9]"
# Strings, numbers and what is between them; together they give the whole text.
TOKENS = r'(?s)"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+|.'
EXPONENT_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?[eE][-+]?[0-9]+$"


def _plain_number(number: Column) -> Column:
    """A number with an exponent in plain digits, where 38 of them can hold it exactly."""
    plain = []
    for scale in (0, 18, 37):
        exact = number.try_cast(f"decimal(38,{scale})")
        digits = F.regexp_replace(exact.cast("string"), r"\.0*$|(\.[0-9]*[1-9])0+$", "$1")
        plain.append(F.when(exact.cast("double") == number.try_cast("double"), digits))
    return F.coalesce(*plain, number)


def without_exponents(text: Column) -> Column:
    """JSON text with its numbers in plain digits at any depth: ``1e2`` becomes ``100``.

    Few texts have an exponent; the others pass as they are.
    """
    tokens = F.transform(F.regexp_extract_all(text, F.lit(TOKENS), F.lit(0)),
                         lambda token: F.when(token.rlike(EXPONENT_NUMBER), _plain_number(token)).otherwise(token))
    return F.when(text.rlike(EXPONENT), F.array_join(tokens, "")).otherwise(text)


def parse_record(text: Column) -> Column:
    """Parse one JSON text to VARIANT; malformed text gives SQL NULL.

    The parser stops at the end of the first value.  To notice text after it, the
    value is parsed inside an array that ends in the text's own hash.  A JSON
    ``null`` parses to a variant null, which is *not* SQL NULL, so a parse failure
    and a null document stay distinguishable.
    """
    mark = F.crc32(text.cast("binary"))
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(parsed, "$[1]", "bigint") == mark) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(parsed, "$[0]", "variant"))


def field(doc: Column, key: str) -> Column:
    """The value under ``key`` of a JSON object, as VARIANT.

    SQL NULL when the key is absent (or the document is not an object); an
    explicit JSON null is a non-NULL variant null, so key presence is simply
    ``field(doc, key).isNotNull()``.  Keys match with exact case.
    """
    return F.variant_get(doc, f"$.{key}", "variant")


def as_text(value: Column) -> Column:
    """A JSON value as text: strings as is, null as NULL, numbers in shortest
    decimal form (``7`` -> ``'7'``, ``1.0`` -> ``'1'``), booleans as
    ``'true'``/``'false'``, objects and arrays as compact JSON."""
    return F.variant_get(value, "$", "string")


def as_canonical_json(value: Column) -> Column:
    """A JSON value as compact canonical JSON text: object keys sorted,
    numbers in shortest form, non-ASCII text unescaped, null as ``'null'``.

    Canonical text makes re-ordered but equal objects compare equal.
    """
    return F.to_json(value)
