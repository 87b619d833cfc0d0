"""Benchmark decontamination against a comparison of all windows."""

import random
import re

from shelfline.llm.decontamination import contamination


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item, passage in items:
        parts = _words(passage)
        size = min(10, len(parts))
        windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_hits_equal_those_of_all_windows(spark, documents):
    # Made-up texts over few words, so that runs, repeats and near misses are common.
    draw = random.Random(3)
    def text(n, kinds):
        return " ".join(draw.choice(["Um", "é", "x9", "so", "the", "b", "no", "It", "ok", "go"][:kinds]) for _ in range(n))
    items = [(i, text(draw.choice([12, 30, 60]), 10)) for i in range(12)] + [
        (20, "go go go go go go go go go go go go"), (21, "Um é so"), (22, "the"), (23, None), (24, "?!"), (3, "no no x9 b"),
        (None, "b b b b b"), (25, text(10, 10)), (25, text(9, 10))]
    texts = [None, "", "...", "the", "go " * 40, "Um, É so"]
    for _ in range(150):
        passage = draw.choice(items)[1] or ""
        cut = passage.split()[draw.randrange(4):draw.choice([9, 10, 11, 14, 40])]
        if cut and draw.random() < 0.3:
            cut[draw.randrange(len(cut))] = "other"
        texts.append("-".join([text(draw.randrange(12), 10), *cut, text(draw.randrange(30), 2)]).upper().replace("É", "é"))
    docs = documents(list(enumerate(texts)) + [(1, texts[40]), (40, texts[40]), (None, texts[41])]).selectExpr(
        "*", "1 AS item", "2 AS hash", "3 AS first")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in contamination(docs, bench).collect())
    assert rows == sorted((str(r.doc_id), *_expected(r.text, items)) for r in docs.collect())
    assert sum(r[2] for r in rows) > 500
    long_only = bench.where("item_id < 12 AND item_id <> 3")
    rows = sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in contamination(docs, long_only).collect())
    assert rows == sorted((str(r.doc_id), *_expected(r.text, [i for i in items[:12] if i[0] != 3])) for r in docs.collect())


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination(documents([(1, "A b")]), none).collect()] == [(1, 2, 0, [])]
    assert contamination(documents([]), none).collect() == []
