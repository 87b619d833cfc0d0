"""Language identification that fuses several kinds of evidence by Bayes' rule.

The text speaks through the likelihood of its byte trigrams.  To that come the
declared language of the markup and a prior for the host.  A host's prior is
smoothed by its domain's, that by its address suffix's, and that by the whole
corpus's; all come from grouped sums of the texts' own probabilities, without the
document in question.

A null in any evidence column leaves that evidence out.  A text without letters has
no text evidence: its language is null and it is not accepted.  Repeated rows are
judged alike.

Every label that occurs is a language; regions and scripts in it don't count.  One with few texts leans on the trigrams of
all.  Without any labelled text there is nothing to judge by: the declared language
stands, and all texts with letters are accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.staging import stage, unused
from shelfline.llm.text_arrays import chunks, string_bytes, text_column

FEATURES = 1 << 16
# Training reads about so many labelled texts of each language, chosen by hash.
SAMPLE_PER_LANGUAGE = 2000
# How often a declared language is right.
DECLARED_RIGHT = 0.9
# Neighbouring trigrams overlap, so their evidence counts for less.
TEXT_WEIGHT = 1 / 3
# Documents that the level above counts for in a host's or domain's prior.
SMOOTHING = 10.0
LEAST_CONFIDENCE = 0.5


def primary_tag(label: Column) -> Column:
    """The language of a label without script or region: ``en`` for ``en-US``.  Null where there is none."""
    tag = F.lower(F.trim(F.regexp_replace(label.cast("string"), r"(?s)[-_].*", "")))
    return F.when(tag != "", tag)


class Model(NamedTuple):
    """Languages, and the log-probability of each feature in each."""

    languages: list[str]
    weights: np.ndarray


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The feature of each trigram that holds a letter, and where each text's begin."""
    if not len(texts):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    blank = pa.scalar(" ", pa.large_string())
    raw, at = string_bytes(pc.binary_join_element_wise(blank, pc.utf8_lower(texts), blank, pa.scalar("", pa.large_string())))
    letter = (raw >= 0x80) | ((raw >= 0x61) & (raw <= 0x7A))
    wide = np.where(letter, raw, 0x20).astype(np.uint32)
    codes = (wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA77) ^ wide[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    kept = np.flatnonzero(letter[1:-1])
    return codes[kept].astype(np.int64), np.searchsorted(kept, at)


def train(docs: DataFrame, text: str = "text", label: str = "lang", sample: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Fit trigram probabilities on a bounded sample of labelled texts."""
    named = docs.select(primary_tag(F.col(label)).alias("label"), F.col(text).cast("string").alias("text")).where(
        "label IS NOT NULL AND text IS NOT NULL")
    sizes = stage(named.groupBy("label").count(), "labels")
    share = F.lit(float(sample)) / F.col("count")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = named.join(F.broadcast(sizes), "label").where(drawn < share).select("label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            codes, at = _features(text_column(batch, "text"))
            labels = batch.column("label").dictionary_encode()
            owner = np.repeat(labels.indices.to_numpy(), np.diff(at)).astype(np.int64)
            found, n = np.unique(owner * FEATURES + codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([labels.dictionary.take(pa.array(found // FEATURES)),
                                              pa.array(found % FEATURES), pa.array(n)], ["label", "feature", "n"])

    # At most FEATURES rows for each language come back.
    counts = chosen.mapInArrow(run, "label string, feature long, n long").groupBy("label", "feature").agg(
        F.sum("n").alias("n")).toArrow()
    languages = sorted(row.label for row in sizes.select("label").collect())
    table = np.zeros((FEATURES, max(1, len(languages))), np.float32)
    if languages:
        table[counts["feature"].to_numpy(), np.searchsorted(languages, counts["label"].to_pylist())] = counts["n"].to_numpy()
    return Model(languages, _smoothed(table))


def _smoothed(table: np.ndarray) -> np.ndarray:
    """Log-probabilities by Witten and Bell: the more of a language's trigrams are new, the more all texts' count."""
    every = table.sum(1, dtype=np.float64) + 0.5
    every = (every / every.sum()).astype(np.float32)
    new = np.maximum(1, np.count_nonzero(table, axis=0)).astype(np.float32)
    total = table.sum(0, dtype=np.float64).astype(np.float32) + new
    return np.log((table + every[:, None] * new) / total)


def _text_evidence(docs: DataFrame, model: Model, columns: list[str]) -> DataFrame:
    """Replace ``text`` by ``likelihood``: a log-likelihood for each language, or null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", 1_000_000):
            codes, at = _features(text_column(batch, "text"))
            filled = np.flatnonzero(np.diff(at))
            sums: list[np.ndarray | None] = [None] * batch.num_rows
            if len(filled):
                for i, row in zip(filled.tolist(), np.add.reduceat(model.weights[codes], at[:-1][filled], dtype=np.float64)):
                    sums[i] = (row - row.max()) * TEXT_WEIGHT
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sums, pa.list_(pa.float64()))],
                                             [*columns, "likelihood"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*columns, "text").mapInArrow(run, f"{fields}, likelihood array<double>")


def _normalised(logs: Column) -> Column:
    """Probabilities from logarithms."""
    shares = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(shares, lambda x: x / F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))


def host_priors(found: DataFrame, count: int) -> DataFrame:
    """Sums of text probabilities by host, with the smoothed prior of the host's domain."""
    def sums(column: str) -> Column:
        return F.array(*[F.sum(F.col(column)[i]) for i in range(count)])

    def smoothed(own: str, above: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
        return F.transform(F.arrays_zip(F.col(own).alias("own"), above.alias("above")),
                           lambda x: (x.own + SMOOTHING * x.above) / (total + SMOOTHING))

    hosts = stage(found.where("likelihood IS NOT NULL AND host IS NOT NULL").groupBy("host", "domain", "suffix").agg(
        sums("text_share").alias("host_sum")), "hosts")
    domains = stage(hosts.groupBy("domain", "suffix").agg(sums("host_sum").alias("domain_sum")), "domains")
    suffixes = domains.groupBy("suffix").agg(sums("domain_sum").alias("suffix_sum"))
    whole = suffixes.agg(sums("suffix_sum").alias("all_sum"))
    even = F.array(*[F.lit(1 / count)] * count)
    suffixes = suffixes.crossJoin(whole).withColumn("all_prior", smoothed("all_sum", even)).withColumn(
        "suffix_prior", smoothed("suffix_sum", F.col("all_prior")))
    domains = domains.alias("d").join(suffixes.alias("s"), F.col("d.suffix").eqNullSafe(F.col("s.suffix"))).select(
        "d.domain", "d.suffix", smoothed("domain_sum", F.col("suffix_prior")).alias("domain_prior"))
    return stage(hosts.alias("h").join(domains.alias("d"), F.col("h.domain").eqNullSafe(F.col("d.domain"))
                                       & F.col("h.suffix").eqNullSafe(F.col("d.suffix")))
                 .select("h.host", "host_sum", "domain_prior"), "priors")


def identify(docs: DataFrame, model: Model, keys: list[str]) -> DataFrame:
    """Judge every row of ``keys``, ``text``, ``declared``, ``host``, ``domain`` and ``suffix``.

    Returns the keys with ``language``, ``confidence``, ``text_language`` (from the
    text alone) and ``accepted``.
    """
    count = len(model.languages)
    if not count:
        letters = F.coalesce(F.col("text").rlike(r"[A-Za-z]|[^\x00-\x7F]"), F.lit(False))
        said = F.when(letters, primary_tag(F.col("declared")))
        return docs.select(*keys, said.alias("language"), F.when(said.isNull(), 0.0).otherwise(DECLARED_RIGHT).alias("confidence"),
                           F.lit(None).cast("string").alias("text_language"), letters.alias("accepted"))
    columns = [*keys, "declared", "host", "domain", "suffix"]
    found = stage(_text_evidence(docs, model, columns).withColumn("text_share", _normalised(F.col("likelihood"))), "evidence")
    priors = host_priors(found, count)
    names = F.array(*[F.lit(x) for x in model.languages])
    own = F.coalesce("text_share", F.array(*[F.lit(0.0)] * count))
    others = F.aggregate("host_sum", F.lit(0.0), lambda a, b: a + b) - F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
    prior = F.transform(F.arrays_zip(F.col("host_sum").alias("all"), own.alias("own"), F.col("domain_prior").alias("above")),
                        lambda x: F.log((F.greatest(x["all"] - x["own"], F.lit(0.0)) + SMOOTHING * x["above"])
                                        / (F.greatest(others, F.lit(0.0)) + SMOOTHING)))
    declared = primary_tag(F.col("declared"))
    known = F.coalesce(F.array_contains(names, declared), F.lit(False))
    said = F.transform(names, lambda x: F.when(~known, 0.0).when(x == declared, float(np.log(DECLARED_RIGHT))).otherwise(
        float(np.log((1 - DECLARED_RIGHT) / max(1, count - 1)))))
    even = F.array(*[F.lit(0.0)] * count)
    logs = F.transform(F.arrays_zip(F.col("likelihood").alias("text"), F.coalesce(prior, even).alias("prior"), said.alias("said")),
                       lambda x: x["text"] + x["prior"] + x["said"])
    fused = found.join(priors, "host", "left").select(*keys, "text_share", _normalised(logs).alias("share"))

    def best(shares: str) -> Column:
        return F.get(names, (F.array_position(shares, F.array_max(shares)) - 1).cast("int"))

    return fused.select(*keys, best("share").alias("language"), F.coalesce(F.array_max("share"), F.lit(0.0)).alias("confidence"),
                        best("text_share").alias("text_language"),
                        F.coalesce(F.array_max("share") >= LEAST_CONFIDENCE, F.lit(False)).alias("accepted"))


def document_evidence(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                      source: str = "source") -> DataFrame:
    """Documents as evidence: their label is the declared language, their source the host."""
    nothing = F.lit(None).cast("string")
    return docs.select(key, F.xxhash64(text).alias("text_hash"), F.col(text).cast("string").alias("text"),
                       F.col(label).cast("string").alias("declared"), F.col(source).cast("string").alias("host"),
                       F.col(source).cast("string").alias("domain"), nothing.alias("suffix"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages as evidence: visible text, markup language, host, domain and address suffix."""
    host = F.lower(F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1))
    visible = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", " "), r"(?s)<!--.*?-->|<[^>]*>", " ")
    return pages.select("page_id", visible.alias("text"),
                        F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1).alias("declared"),
                        host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
                        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"))


def in_known_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                       source: str = "source") -> DataFrame:
    """The documents whose language is accepted, with all their columns."""
    found = identify(document_evidence(docs, key, text, label, source), train(docs, text, label), [key, "text_hash"])
    rejected, digest = unused(docs, "_key"), unused(docs, "_hash")
    gone = stage(found.where("NOT accepted").select(F.col(key).alias(rejected), F.col("text_hash").alias(digest)).distinct(), "rejected")
    return docs.join(gone, F.col(key).eqNullSafe(F.col(rejected)) & (F.xxhash64(text) == F.col(digest)), "left_anti")
