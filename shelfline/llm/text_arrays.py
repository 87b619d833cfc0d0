"""Vectorised word and shingle hashing over Arrow string columns.

The functions work on whole Arrow batches with numpy: no Python loop over
words.  A word is a run of bytes outside ``[\\x20\\x09-\\x0D]`` after lower-casing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a batch: a hash for each, and where each document's words begin."""

    hashes: np.ndarray
    offsets: np.ndarray


def _power(kind: str, size: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[kind]) < size:
        steps = np.full(max(size, 1 << 19), _BASE if kind == "up" else _BASE_INVERSE)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A string column with nulls read as empty texts."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def chunks(batches: Iterator[pa.RecordBatch], text: str,
           max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about ``max_bytes`` of text; one row at least.

    After the last one, memory that the worker keeps for reuse goes back to the system.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text in them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def words(texts: pa.Array) -> Words:
    """Hash every word of every text."""
    raw, at = string_bytes(pc.utf8_lower(texts))
    if not len(raw):
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    blank = _SPACE[raw]
    after_blank = np.empty(len(raw), bool)
    after_blank[0] = True
    after_blank[1:] = blank[:-1]
    after_blank[at[:-1][at[:-1] < len(raw)]] = True
    starts = np.flatnonzero(after_blank & ~blank)
    offsets = np.searchsorted(starts, at)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), offsets)
    values = (raw.astype(np.uint64) + np.uint64(1)) * _power("up", len(raw))
    values[blank] = 0
    sums = np.add.reduceat(values, starts) * _power("down", len(raw))[starts]
    return Words(mix(sums), offsets)


def shingles(found: Words, size: int) -> Words:
    """Hash every run of ``size`` words; a shorter text has one shingle of all its words."""
    hashes, at = found
    total = len(hashes)
    if not total:
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    end = np.repeat(at[1:], np.diff(at))
    first = np.repeat(at[:-1], np.diff(at)) == np.arange(total)
    sums = hashes.copy()
    for step in range(1, size):
        inside = np.flatnonzero(end[:total - step] > np.arange(step, total)) if step < total else []
        factor = np.uint64((2 * step + 1) * int(_BASE) % (1 << 64))
        sums[inside] += hashes[np.asarray(inside, np.int64) + step] * factor
    whole = first | (np.arange(total) + size <= end)
    kept = np.flatnonzero(whole)
    return Words(mix(sums[kept]), np.searchsorted(kept, at))


def distinct(found: Words) -> Words:
    """Each document's distinct hashes in ascending order."""
    hashes, at = found
    parts = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return Words(np.concatenate([np.zeros(0, hashes.dtype), *parts]),
                 np.concatenate([[0], np.cumsum(sizes)]))


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each document from the flat array of its items."""
    width = values.dtype.itemsize
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1,
        [None, pa.py_buffer((offsets * width).astype(np.int32)),
         pa.py_buffer(np.ascontiguousarray(values))])
