"""Byte-level BPE encoding and decoding with recursive queries in each partition.

Spark partitions the documents.  In each task a text is split into pieces by
the byte-level pattern, and an embedded SQL engine encodes the distinct pieces:
a recursive query joins neighbouring tokens to the merge table and contracts
each piece's leftmost pair of lowest rank until no pair is left.  Decoding is an
ordered aggregation of the tokens' bytes.  Results equal those of the tiktoken
library for the same ranks.

A null text counts as empty and has no tokens.  Repeated rows are encoded as
often as they occur.  Other columns are not read.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.text_arrays import chunks, string_bytes, text_column

# Pieces above this many bytes are encoded from position rows, where a step
# contracts every occurrence of a pair at once; shorter ones as token lists.
LONG_PIECE = 64
# Pieces above this many bytes are encoded in overlapping blocks of BLOCK bytes.
BLOCKWISE = 2000
BLOCK = 128
# Steps of one recursive query; a piece that needs more starts another query,
# so that the engine never holds more than these steps' rows.
STEPS = 24
# New pieces that one query encodes; this bounds the engine's working memory.
PIECES_PER_QUERY = 10_000
# The piece codes a worker keeps between batches, emptied when full.
KEPT_PIECES = 200_000

_LETTER, _NUMBER, _BLANK = 1, 2, 3
# White space in Unicode's sense.
_BLANKS = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_SHORT_STEPS = f"""
WITH RECURSIVE step(piece, tokens, n) AS (
    SELECT piece, tokens, 0 FROM pending
    UNION ALL
    SELECT step.piece, tokens[:best % 4294967296 - 1] || [(best // 4294967296)::INT]
           || tokens[best % 4294967296 + 2:], n + 1
    FROM step JOIN (
        SELECT piece, min(rank * 4294967296 + place) AS best
        FROM (SELECT piece, unnest(tokens[:-2]) AS a, unnest(tokens[2:]) AS b,
                     unnest(range(1, len(tokens))) AS place FROM step)
        JOIN merges ON pair = a::BIGINT * 65536 + b
        GROUP BY piece) USING (piece)
    WHERE n < {STEPS})
SELECT piece, arg_max(tokens, n) AS tokens, max(n) = {STEPS} AS unfinished FROM step GROUP BY piece
"""

# A rank is "alone" when its token can form a pair of lower rank; then only its
# leftmost occurrence may be contracted before looking again.
_LONG_STEPS = f"""
WITH RECURSIVE step(piece, place, token, n) AS (
    SELECT piece, place, token, 0 FROM pending
    UNION ALL (
    WITH pairs AS (
        SELECT *, lead(token) OVER (PARTITION BY piece ORDER BY place) AS after FROM step WHERE n < {STEPS}),
    ranked AS (
        SELECT pairs.*, rank, alone, min(rank) OVER (PARTITION BY piece) AS lowest
        FROM pairs LEFT JOIN merges ON pair = token::BIGINT * 65536 + after),
    marked AS (
        SELECT *, coalesce(rank = lowest, false) AS best FROM ranked WHERE lowest IS NOT NULL),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY piece ORDER BY place)
                  - row_number() OVER (PARTITION BY piece, best ORDER BY place) AS run FROM marked),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY piece, best, run ORDER BY place) AS run_place,
               min(CASE WHEN best THEN place END) OVER (PARTITION BY piece) AS first_place FROM runs),
    chosen AS (
        SELECT *, best AND CASE WHEN alone THEN place = first_place ELSE run_place % 2 = 1 END AS hit FROM placed),
    joined AS (
        SELECT *, lag(hit, 1, false) OVER (PARTITION BY piece ORDER BY place) AS gone FROM chosen)
    SELECT piece, place, CASE WHEN hit THEN rank::INT ELSE token END, n + 1 FROM joined WHERE NOT gone))
SELECT piece, list(token ORDER BY place) AS tokens, any_value(last) = {STEPS} AS unfinished
FROM (SELECT *, max(n) OVER (PARTITION BY piece) AS last FROM step) WHERE n = last GROUP BY piece
"""

_DECODE = """
SELECT piece, array_to_string(list(hex ORDER BY place), '') AS hex
FROM tokens JOIN vocabulary USING (token) GROUP BY piece
"""


def read_ranks(path: str) -> bytes:
    """The content of a ``.tiktoken`` rank file, to hand to :func:`encode` and :func:`decode`."""
    with open(path, "rb") as file:
        return file.read()


def _positions(number: np.ndarray, lists: pa.Array | pa.ChunkedArray) -> pa.Table:
    """A row for each token of the numbered lists."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy().astype(np.int64)
    flat = pc.list_flatten(lists)
    return pa.table({"piece": np.repeat(number, sizes), "place": np.arange(len(flat)), "token": flat})


class Codec:
    """A worker's merge table, vocabulary and recently encoded pieces."""

    def __init__(self, rank_file: bytes) -> None:
        rows = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB", "temp_directory": ""})
        merges = [(ranks_a * 65536 + ranks_b, rank, ranks_a, ranks_b)
                  for token, rank in self.ranks.items() for cut in range(1, len(token))
                  if (ranks_a := self.ranks.get(token[:cut])) is not None
                  and (ranks_b := self.ranks.get(token[cut:])) is not None]
        pair, rank, left, right = np.array(merges, np.int64).reshape(-1, 4).T
        alone = np.zeros(max(self.ranks.values(), default=0) + 1, bool)
        for part in (left, right):
            alone[part[rank < part]] = True
        pairs = pa.table({"pair": pair, "rank": rank, "alone": alone[rank]})
        self.db.execute("CREATE TABLE merges AS SELECT * FROM pairs")
        names = pa.table({"token": pa.array(self.ranks.values(), pa.int32()),
                          "hex": [token.hex() for token in self.ranks]})
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM names")
        self.single = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.codes: dict[bytes, bytes] = {}
        self.sizes = np.zeros(len(alone), np.int64)
        for token, number in self.ranks.items():
            self.sizes[number] = len(token)
        self.classes = np.fromiter(
            (_LETTER if kind == "L" else _NUMBER if kind == "N" else 0
             for kind in (unicodedata.category(chr(i))[0] for i in range(0x110000))), np.uint8, 0x110000)
        self.classes[_BLANKS] = _BLANK

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts' pieces in order, and where each text's pieces begin."""
        raw, at = string_bytes(texts)
        points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        total = len(points)
        if not total:
            return pa.array([], pa.large_string()), np.zeros(len(at), np.int64)
        width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        place = np.concatenate([[0], np.cumsum(width)])
        begin = np.searchsorted(place, at)
        opens = np.zeros(total + 1, bool)
        opens[begin] = True
        kind = self.classes[points]
        change = opens[:total].copy()
        change[1:] |= kind[1:] != kind[:-1]
        runs = np.flatnonzero(change)
        after = np.append(runs[1:], total)
        blank = kind[runs] == _BLANK
        # The last blank before other text in the same document stands apart.
        inner = blank & ~opens[after]
        starts = change
        starts[after[inner] - 1] = True
        # A plain space joins what follows it.
        joined = after[inner][points[after[inner] - 1] == 0x20]
        starts[joined] = False
        # Contractions: an apostrophe that begins a piece, with s, t, re, ve, m, ll or d.
        marks = runs[(points[runs] == 0x27) & (after == runs + 1) & starts[runs]]
        marks = marks[~opens[marks + 1]]
        if len(marks):
            one = points[marks + 1]
            near = np.where(marks + 2 < total, marks + 2, marks)
            two = np.where(opens[marks + 2], 0, points[near]) if len(marks) else one
            pairs = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
            size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, np.where(pairs, 2, 0))
            marks, size = marks[size > 0], size[size > 0]
            starts[marks + 1] = False
            ends = marks + 1 + size
            starts[ends[ends < total]] = True
            # A space after the contraction still joins what follows it.
        firsts = np.flatnonzero(starts)
        offsets = np.append(place[firsts], place[-1])
        column = pa.Array.from_buffers(pa.large_string(), len(firsts),
                                       [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
        return column, np.searchsorted(firsts, begin)

    def _contract(self, query: str, names: list[bytes]) -> dict[bytes, bytes]:
        """Run recursive queries until each piece has its final tokens."""
        offsets = np.cumsum([0, *map(len, names)])
        lists = pa.LargeListArray.from_arrays(offsets, self.single[np.frombuffer(b"".join(names), np.uint8)])
        number = np.arange(len(names))
        pending = _positions(number, lists) if query is _LONG_STEPS else pa.table({"piece": number, "tokens": lists})
        codes = {}
        while pending.num_rows:
            found = self.db.sql(query).to_arrow_table().combine_chunks()
            done = found.filter(pc.invert(found["unfinished"])).combine_chunks()
            lists = done["tokens"].combine_chunks()
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64) * 4
            ids = pc.list_flatten(lists).to_numpy(zero_copy_only=False).tobytes()
            start = 0
            for name, end in zip(done["piece"].to_pylist(), ends.tolist()):
                codes[names[name]] = ids[start:end]
                start = end
            pending = found.filter(found["unfinished"]).select(["piece", "tokens"])
            if query is _LONG_STEPS:
                pending = _positions(pending["piece"].to_numpy(), pending["tokens"])
        return codes

    def _blockwise(self, piece: bytes) -> bytes:
        """Encode a very long piece from overlapping blocks.

        A row of tokens is a text's encoding exactly when every two neighbours are the
        encoding of their own bytes.  So two blocks join at any token that both have in the
        same place.  Blocks without such a token are encoded again as one.
        """
        half = BLOCK // 2
        spans = [(at, min(at + BLOCK, len(piece))) for at in range(0, len(piece) - half, half)]
        codes: dict[bytes, bytes] = {}
        while True:
            new = list({piece[start:end] for start, end in spans} - codes.keys())
            short = [block for block in new if len(block) <= BLOCK]
            for at in range(0, len(short), PIECES_PER_QUERY // 2):
                codes |= self._contract(_SHORT_STEPS, short[at:at + PIECES_PER_QUERY // 2])
            if len(short) < len(new):
                codes |= self._contract(_LONG_STEPS, [block for block in new if len(block) > BLOCK])
            merged, out, begin = spans[:1], [], 0
            ids, ends = self._placed(codes, piece, spans[0])
            for span in spans[1:]:
                next_ids, next_ends = self._placed(codes, piece, span)
                overlap = ends > span[0]
                starts = ends - self.sizes[ids]
                shared = set(zip(starts[overlap].tolist(), ends[overlap].tolist())) & set(
                    zip((next_ends - self.sizes[next_ids]).tolist(), next_ends.tolist()))
                if shared:
                    cut = min(shared)[1]
                    out.append(ids[(ends > begin) & (ends <= cut)])
                    begin = cut
                    merged.append(span)
                else:
                    merged[-1] = (merged[-1][0], span[1])
                ids, ends = next_ids, next_ends
            if len(merged) == len(spans):
                return np.concatenate([*out, ids[ends > begin]]).tobytes()
            spans = merged

    def _placed(self, codes: dict[bytes, bytes], piece: bytes, span: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """A block's tokens, and where each ends in the piece."""
        ids = np.frombuffer(codes[piece[span[0]:span[1]]], np.int32)
        return ids, span[0] + np.cumsum(self.sizes[ids])

    def learn(self, pieces: list[bytes]) -> None:
        """Encode pieces that are not among the kept ones."""
        self.codes.update((piece, self.ranks[piece].to_bytes(4, sys.byteorder)) for piece in pieces if piece in self.ranks)
        rest = [piece for piece in pieces if piece not in self.ranks]
        short = [piece for piece in rest if len(piece) <= LONG_PIECE]
        long = [piece for piece in rest if LONG_PIECE < len(piece) <= BLOCKWISE]
        self.codes |= self._contract(_SHORT_STEPS, short) if short else {}
        self.codes |= self._contract(_LONG_STEPS, long) if long else {}
        self.codes.update((piece, self._blockwise(piece)) for piece in rest if len(piece) > BLOCKWISE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text."""
        column, begin = self.pieces(texts)
        coded = column.cast(pa.large_binary()).dictionary_encode()
        names = coded.dictionary.to_pylist()
        if len(self.codes) > KEPT_PIECES:
            self.codes.clear()
        new = [name for name in names if name not in self.codes]
        for start in range(0, len(new), PIECES_PER_QUERY):
            self.learn(new[start:start + PIECES_PER_QUERY])
        lists = [self.codes[name] for name in names]
        offsets = np.cumsum([0, *map(len, lists)]) // 4
        ids = pa.LargeListArray.from_arrays(offsets, np.frombuffer(b"".join(lists), np.int32))
        counts = np.concatenate([[0], np.cumsum(np.diff(offsets)[coded.indices.to_numpy()])])
        return pa.LargeListArray.from_arrays(counts[begin], ids.take(coded.indices).flatten())

    def decode(self, ids: pa.Array) -> list[bytes]:
        """The bytes that each list of token ids stands for."""
        tokens = _positions(np.arange(len(ids)), ids)
        found = self.db.sql(_DECODE).to_arrow_table()
        texts = dict(zip(found["piece"].to_pylist(), found["hex"].to_pylist()))
        return [bytes.fromhex(texts.get(i, "")) for i in range(len(ids))]


_codecs: dict[int, Codec] = {}


def _codec(rank_file: bytes) -> Codec:
    key = hash(rank_file)
    if key not in _codecs:
        _codecs[key] = Codec(rank_file)
    return _codecs[key]


def encode(docs: DataFrame, rank_file: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``key`` and ``token_ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for batch in chunks(batches, text, 1_000_000):
            ids = codec.encode(text_column(batch, text)).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(key), ids], [key, "token_ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string").alias(text)).mapInArrow(
        run, f"`{key}` {kind}, token_ids array<int>")


def decode(encoded: DataFrame, rank_file: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False)
            group = np.cumsum(sizes) // 500_000
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(start, stop - start)
                decoded = pa.array(codec.decode(part.column(ids)), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded")
    return encoded.drop("decoded").mapInArrow(run, f"{fields}, decoded binary")
