"""Importance resampling against a plain statement of its rules."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from shelfline.llm import resampling

# Made-up texts: null, empty, short and long ones, odd characters, repeats and words that span buckets.
TEXTS = [None, "", "...", "One", "one two", "ÉTÉ été naïve 42", "a\x00b\x7fc", "tail words\n", "\nhead words",
         "The quick brown fox jumps over the lazy dog and then it sleeps for 20 hours or more every single day"] * 3 + [
    " ".join(f"w{(i * j) % 97}" for j in range(20 + i)) for i in range(60)] + ["x" * 5000 + " y"]
TARGET = ["w1 w2 w3 w4", None, "the lazy dog", ""]


def _features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _expected(texts, target, percent):
    corpus = Counter(b for t in texts for b in _features(t)[1])
    wanted = Counter(b for t in target for b in _features(t)[1])
    rows = {}
    for i, text in enumerate(texts):
        n, found = _features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000)
                                                / ((corpus[b] + 1) * (wanted.total() + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        rows[i][4] = rank
    return {i: tuple(row) for i, row in rows.items()}


@pytest.mark.parametrize("part_bytes", [1, 7, 100, 1_000_000])
def test_ngrams_of_texts_read_in_parts(monkeypatch, part_bytes):
    monkeypatch.setattr(resampling, "PART_BYTES", part_bytes)
    found = Counter(pair for _, owner, buckets in resampling.ngrams([(t or "").encode() for t in TEXTS])
                    for pair in zip(owner.tolist(), buckets.tolist()))
    assert found == Counter((i, bucket) for i, text in enumerate(TEXTS) for bucket in _features(text)[1])


def test_weights_scores_and_ranks(spark, documents):
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    # A column that the operator itself names must not disturb it.
    docs = documents(list(enumerate(TEXTS))).selectExpr("*", "'mine' AS rank", "1 AS weight")
    rows = resampling.resampled(docs, target, percent=30).collect()
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r.rank) for r in rows} == _expected(TEXTS, TARGET, 30)
    assert len(rows) == len(TEXTS)


def test_empty_tables(spark, documents):
    docs, none = documents([(1, "a b c")]), documents([])
    assert resampling.resampled(none, docs).collect() == []
    assert [(r.doc_id, r.rank) for r in resampling.resampled(docs, none).collect()] == [(1, None)]
