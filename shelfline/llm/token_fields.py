"""Token counts of the parts of a document, from one encoding of the whole text.

Each document is encoded once.  The tokens' spans are joined to the sections'
spans, both in order.  A token that crosses a boundary counts wholly for one
section: by the rule ``largest`` for the one that holds most of its bytes, the
first of equals; by the rule ``start`` for the one in which it begins.  The counts
of a document's sections therefore add up to its tokens.

Sections end after each separator.  To count fields, join them with a separator
that they don't contain.  A null text counts as empty; an empty text is one empty
section.  Repeated rows give repeated results.  Other columns are not read.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.text_arrays import chunks, text_column

# How byte-level rank files split a text before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[tuple[int, str], tuple[tiktoken.Encoding, np.ndarray]] = {}


def _encoder(rank_file: bytes, pattern: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding, and the number of bytes of each token."""
    key = hash(rank_file), pattern
    if key not in _encoders:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        _encoders[key] = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), sizes
    return _encoders[key]


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """The number of tokens of each section, from where tokens and sections end."""
    begins = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, begins, side="right")
    counts = np.zeros(len(section_ends), np.int64)
    if rule == "start":
        np.add.at(counts, first, 1)
        return counts
    last = np.searchsorted(section_ends, token_ends - 1, side="right")
    inside = first == last
    counts += np.bincount(first[inside], minlength=len(counts))
    for a, b, low, high in zip(begins[~inside], token_ends[~inside], first[~inside], last[~inside]):
        edges = np.clip(np.concatenate([[a], section_ends[low:high + 1]]), a, b)
        counts[low + int(np.argmax(np.diff(edges)))] += 1
    return counts


def section_tokens(docs: DataFrame, rank_file: bytes, key: str = "doc_id", text: str = "text",
                   separator: str = "\n", rule: str = "largest", pattern: str = PATTERN) -> DataFrame:
    """A row for each section: its number, its character span, and the tokens counted for it."""
    if rule not in ("largest", "start") or len(separator.encode()) != 1:
        raise ValueError("the rule is 'largest' or 'start', the separator one ASCII character")
    mark = ord(separator)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoder(rank_file, pattern)
        for batch in chunks(batches, text, 1_000_000):
            rows, numbers, starts, ends, tokens = [], [], [], [], []
            for row, value in enumerate(text_column(batch, text).to_pylist()):
                raw = np.frombuffer(value.encode(), np.uint8)
                section_ends = np.flatnonzero(raw == mark) + 1
                if not len(section_ends) or section_ends[-1] < len(raw):
                    section_ends = np.append(section_ends, len(raw))
                ids = encoding.encode_to_numpy(value, disallowed_special=())
                counts = allocate(np.cumsum(sizes[ids]), section_ends, rule) if len(ids) else np.zeros(1, np.int64)
                characters = np.cumsum((raw & 0xC0) != 0x80)[section_ends - 1] if len(raw) else np.zeros(1, np.int64)
                rows.append(np.full(len(counts), row))
                numbers.append(np.arange(len(counts)))
                starts.append(np.append(0, characters[:-1]))
                ends.append(characters)
                tokens.append(counts)
            column = batch.column(key).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays(
                [column, *(pa.array(np.concatenate(x), pa.int64()) for x in (numbers, starts, ends, tokens))],
                [key, "section", "start_char", "end_char", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string").alias(text)).mapInArrow(
        run, f"`{key}` {kind}, section long, start_char long, end_char long, n_tokens long")
