"""Encoding, decoding and counting tokens, compared with the tiktoken library."""

import os
import random
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import byte_bpe, token_fields

RANKS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
CODEC = byte_bpe.Codec(RANKS)
EXPECTED, _ = token_fields._encoder(RANKS, token_fields.PATTERN)
# Made-up texts with contractions, odd blanks, long runs and several scripts.
ODD = ["", None, " ", "it's we're I'll 'tis 's 'r x'", "a" * 3000, "=" * 1001, " " * 500 + "x\n\n y", "ab" * 700,
       "naïve 漢字 🙂　\x1c\xa0é", "".join(random.Random(1).choices("abcdefghij", k=2000)), "1234 56.7\r\n\tz"]


def _ids(texts):
    return CODEC.encode(pa.array([t or "" for t in texts], pa.large_string())).to_pylist()


def test_odd_texts_encode_alike():
    assert _ids(ODD) == [EXPECTED.encode_ordinary(t or "") for t in ODD]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab rest'lvmd \n\t1é漢!=　"), max_size=40), max_size=20))
def test_any_text_encodes_alike(texts):
    assert _ids(texts) == [EXPECTED.encode_ordinary(t) for t in texts]


def test_very_long_pieces_encode_alike():
    draw = random.Random(2)
    letters = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=200_000))
    mixed = "".join(draw.choices("abcdefgh", k=5000)) + "a" * 5000 + "".join(draw.choices("漢字仮名交文", k=5000)) + "xyz" * 30
    texts = [letters, mixed, "=" * 20_001, " " * 9000 + "x"]
    start = time.monotonic()
    assert _ids(texts[:1]) == [EXPECTED.encode_ordinary(letters)]
    assert time.monotonic() - start < 10
    assert _ids(texts) == [EXPECTED.encode_ordinary(t) for t in texts]


def test_round_trip_of_a_table(documents):
    docs = documents(list(enumerate(ODD)) + [(1, "repeated"), (1, "repeated"), (None, "no key")])
    rows = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert sorted(bytes(r.decoded).decode() for r in rows) == sorted([t or "" for t in ODD] + ["repeated"] * 2 + ["no key"])
    assert byte_bpe.encode(docs.limit(0), RANKS).count() == 0


@pytest.mark.parametrize("rule", ["largest", "start"])
def test_sections_add_up(documents, rule):
    texts = [t for t in ODD if t] + ["a\n\n\nb\n", "one\ntwo three\n"]
    rows = token_fields.section_tokens(documents(list(enumerate(texts))), RANKS, rule=rule).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert sum(r.n_tokens for r in own) == len(EXPECTED.encode_ordinary(text))
        assert "".join(text[r.start_char:r.end_char] for r in own) == text


def test_boundary_tokens_go_to_the_section_with_most_of_them():
    import numpy as np
    ends, sections = np.array([3, 8, 10]), np.array([5, 10])
    assert token_fields.allocate(ends, sections, "largest").tolist() == [1, 2]
    assert token_fields.allocate(ends, sections, "start").tolist() == [2, 1]
