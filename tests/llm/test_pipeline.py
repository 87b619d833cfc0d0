"""The stages of the training corpus on small made-up tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfline.llm import exact_dedup, jaccard_join, language_id, mixing
from shelfline.llm.byte_bpe import encode
from shelfline.llm.queries import rank_file

WORDS = {"en": "the of and that with this from have", "de-AT": "der die und nicht sich auch eine wird"}


def _text(i, lang):
    words = WORDS[lang].split()
    return " ".join(words[(i * k + k // 3) % 8] + (f" w{i}x{k}" if k % 4 == 0 else "") for k in range(40))


@pytest.fixture()
def corpus(documents):
    """Twenty texts, three copies of one, a near copy of another, and texts without any language."""
    rows = [(i, _text(i, lang), lang, "ab"[i // 10]) for i, lang in enumerate(list(WORDS) * 10)]
    rows += [(30, rows[3][1], "de-AT", "b"), (31, rows[3][1].replace(" ", "  "), "de-AT", None), (31, rows[3][1], "de-AT", "a")]
    rows += [(40, rows[4][1] + " again", "en", "a"), (50, "12 34", "en", "a"), (51, None, None, None)]
    return documents(rows)


@pytest.mark.parametrize("stage", [language_id.in_known_languages, exact_dedup.without_copies, jaccard_join.without_similar, mixing.mixture])
def test_extra_columns_with_clashing_names_stay(corpus, stage):
    names = ["_place", "_copy", "_source", "_mix", "_key", "_hash", "_metadata", "class_id", "key", "size", "draw", "whole", "first"]
    wide = corpus.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    found = stage(wide)
    assert found.columns == wide.columns
    rows = found.collect()
    assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in stage(corpus).collect())
    assert stage(wide.limit(0)).count() == 0


def test_regions_are_no_languages_of_their_own(corpus):
    assert language_id.train(corpus).languages == ["de", "en"]


def test_pipeline_keeps_one_of_each_and_encodes_it(spark, corpus, scratch_dir):
    corpus.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    found = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert found and set(found) <= set(range(20))
    expected = {r.doc_id: r.token_ids for r in encode(corpus.where("doc_id < 20"), rank_file()).collect()}
    assert all(expected[i] == ids for i, ids in found.items())
