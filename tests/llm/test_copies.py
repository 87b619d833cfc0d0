"""Exact and near copies, shared passages and fingerprints, against brute force."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from shelfline.llm import exact_dedup, jaccard_join, sketches
from shelfline.llm.staging import runs

WORDS = [f"w{i}" for i in range(3000)]


def _text(seed, size=200):
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def _edited(text, seed, edits):
    words, draw = text.split(), random.Random(seed)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def _rows():
    """Made-up documents: a large group of near copies, exact copies, odd rows and unrelated texts."""
    rows = [(i, _edited(_text(0), i, i % 5)) for i in range(60)]
    rows += [(100 + i, _text(100)) for i in range(30)] + [(200 + i, _text(200 + i)) for i in range(40)]
    return rows + [(300, ""), (301, None), (302, "one"), (303, "one"), (304, "two words"), (305, " \n ")]


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equal_brute_force(documents):
    rows = _rows()
    sets = {i: _shingles(t) for i, t in rows}
    near = {i: {j for j in sets if j != i and sets[i] and sets[j]
                and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    heads = {}
    for i in sorted(sets):
        if i not in heads:
            group = [i]
            for j in group:
                heads[j] = i
                group.extend(near[j] - heads.keys() - set(group))
    found = jaccard_join.similar_documents(documents(rows)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (heads[i], len(near[i])) for i in sets}
    kept = jaccard_join.without_similar(documents(rows)).select("doc_id").collect()
    assert {r.doc_id for r in kept} == set(heads.values())


def test_grouped_rows_give_memory_back(monkeypatch):
    released = []

    class Pool:
        def release_unused(self):
            released.append(True)

    batches = [pa.record_batch({"k": [1, 1, 2]}), pa.record_batch({"k": [2, 3]})]
    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    assert [group["k"].to_pylist() for group in runs(iter(batches), ["k"])] == [[1, 1], [2, 2], [3]]
    assert released == [True]


def test_similar_documents_of_nothing(documents):
    assert jaccard_join.similar_documents(documents([])).count() == 0


def test_exact_duplicates_with_colliding_digests(documents):
    rows = [(5, "a b"), (3, "a \t\n b"), (9, "a b "), (7, None), (8, ""), (None, "a b"), (11, "A b")]
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {i: (min(x for x in ids if x is not None), len(ids)) for ids in groups.values() for i in ids}
    for digest in (exact_dedup.sha256, lambda text: F.lit(b"same")):
        found = exact_dedup.duplicates(documents(rows), digest=digest).collect()
        assert {r.doc_id: (r.keep, r.group_size) for r in found} == expected
        assert {r.doc_id for r in found if r.kept} == {3, 7, 9, 11}
    assert exact_dedup.without_copies(documents(rows)).columns == documents(rows).columns


def test_repeated_rows_leave_one(documents):
    assert exact_dedup.without_copies(documents([(1, "x"), (1, "x"), (1, "y")])).count() == 2


def test_fingerprints():
    long = _text(5, 5000)
    half = " ".join(long.split()[:2500])
    one, two, same, other = sketches.fingerprints_of(pa.array([long, half, long, _text(6, 5000)], pa.large_string()))
    assert one == same and sketches._likeness(one, same) == 1
    assert abs(sketches._likeness(one, two) - 0.5) < 0.1
    assert sketches._containment(two, one) > 0.99
    assert sketches._likeness(one, other) == 0
    assert sketches.fingerprints_of(pa.array(["", " "], pa.large_string())) == ["1:", "1:"]
