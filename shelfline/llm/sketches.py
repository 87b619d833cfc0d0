"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A fingerprint holds every five-word shingle's hash that falls below a fixed
fraction of the hash range.  Two fingerprints can therefore be compared, or
merged by union, whatever the documents' lengths; containment of a short document
in a very long one is estimated as well as likeness.  A document with up to
``WHOLE`` shingles keeps all of them, so that small documents compare exactly;
against a longer document only the common fraction counts.

The string is the divisor of the fraction (1 or 8), a colon, and the sorted
32-bit hashes in base64.  A null or blank text has no shingles.  Equal texts have
equal fingerprints.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.text_arrays import Words, chunks, distinct, shingles, text_column, words

SHINGLE_WORDS = 5
DIVISOR = 8
WHOLE = 256


def fingerprints_of(texts: pa.Array) -> list[str]:
    """The fingerprint of each text."""
    found = shingles(words(texts), SHINGLE_WORDS)
    sets = distinct(Words((found.hashes >> np.uint64(32)).astype(np.uint32), found.offsets))
    out = []
    for start, stop in zip(sets.offsets[:-1], sets.offsets[1:]):
        hashes, divisor = sets.hashes[start:stop], 1
        if len(hashes) > WHOLE:
            hashes, divisor = hashes[:np.searchsorted(hashes, (1 << 32) // DIVISOR)], DIVISOR
        out.append(f"{divisor}:{base64.b64encode(hashes.astype('<u4').tobytes()).decode()}")
    return out


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``columns`` maps each fingerprint's name to its text column.  Other columns stay.
    """
    kept = [f for f in rows.schema if f.name not in columns and f.name not in columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, next(iter(columns.values()))):
            prints = [pa.array(fingerprints_of(text_column(batch, text)), pa.string()) for text in columns.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *prints],
                                             [*(f.name for f in kept), *columns])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{name}` string" for name in columns]
    texts = [F.col(f"`{text}`").cast("string").alias(text) for text in dict.fromkeys(columns.values())]
    return rows.select(*[F.col(f"`{f.name}`") for f in kept], *texts).mapInArrow(run, ", ".join(fields))


def hashes_of(fingerprint: str) -> tuple[int, np.ndarray]:
    """A fingerprint's divisor and hashes."""
    divisor, _, data = fingerprint.partition(":")
    return int(divisor), np.frombuffer(base64.b64decode(data), "<u4")


def _compare(left: str | None, right: str | None) -> tuple[int, int, int]:
    """At the common fraction: shared hashes, and those of either side."""
    (d1, a), (d2, b) = hashes_of(left or "1:"), hashes_of(right or "1:")
    if d1 != d2:
        limit = (1 << 32) // max(d1, d2)
        a, b = a[:np.searchsorted(a, limit)], b[:np.searchsorted(b, limit)]
    return len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)


def _likeness(left: str | None, right: str | None) -> float:
    if left == right:
        return 1.0
    shared, a, b = _compare(left, right)
    return shared / (a + b - shared) if a + b else 0.0


def _containment(left: str | None, right: str | None) -> float:
    if left == right:
        return 1.0
    shared, a, _ = _compare(left, right)
    return shared / a if a else 0.0


def likeness(left: str, right: str) -> Column:
    """Estimated Jaccard similarity of two fingerprint columns' documents, from 0 to 1."""
    @F.pandas_udf("double")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_likeness(x, y) for x, y in zip(a, b)], dtype="float64")
    return run(left, right)


def containment(left: str, right: str) -> Column:
    """Estimated share of the left documents' shingles that the right ones hold."""
    @F.pandas_udf("double")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_containment(x, y) for x, y in zip(a, b)], dtype="float64")
    return run(left, right)
