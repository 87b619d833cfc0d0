"""Read-side views and law checks over a type-2 history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.keys import differs
from shelfline.operators.scd2 import HistorySpec

END_OF_TIME = "9999-12-31 23:59:59.999999"


def _ntz(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def current_rows(history: DataFrame, spec: HistorySpec, columns: list[str]) -> DataFrame:
    """The current version of every key (``is_current`` rows)."""
    return history.filter(F.col("is_current")).select(*columns)


def as_of(history: DataFrame, moment, columns: list[str]) -> DataFrame:
    """Versions in force at ``moment``: valid_from <= A < valid_to (open = forever).

    Intervals are half-open, so zero-length versions never match.  The filter
    is a plain predicate on the scan, so it reaches the Parquet reader.
    """
    a = _ntz(moment)
    live = (F.col("valid_from") <= a) & (F.col("valid_to").isNull() | (a < F.col("valid_to")))
    return history.filter(live).select(*columns)


def lasting(history: DataFrame) -> DataFrame:
    """Versions that lasted some time (zero-length versions removed)."""
    return history.filter(F.col("valid_to").isNull() | (F.col("valid_from") != F.col("valid_to")))


def version_changes(history: DataFrame, spec: HistorySpec, compare: list[str],
                    carry: list[str]) -> DataFrame:
    """Pairs of consecutive versions: old O and new N with O.valid_to = N.valid_from.

    An equi-join on the key and the boundary time, so even a key with very
    many versions spreads over many tasks.  Returns the key, ``changed_at``,
    ``<c>_changed`` for each column in ``compare`` and ``old_<c>``/``new_<c>``
    for each column in ``carry``.
    """
    versions = lasting(history)
    old = versions.filter(F.col("valid_to").isNotNull()).select(
        *[F.col(k).alias(f"o_{k}") for k in spec.keys],
        F.col("valid_to").alias("o_to"),
        *[F.col(c).alias(f"o_{c}") for c in sorted(set(compare + carry))])
    new = versions.select(
        *spec.keys, "valid_from",
        *[F.col(c).alias(f"n_{c}") for c in sorted(set(compare + carry))])
    cond = reduce(lambda a, b: a & b,
                  [new[k].eqNullSafe(old[f"o_{k}"]) for k in spec.keys]
                  + [new["valid_from"] == old["o_to"]])
    joined = new.join(old, cond)
    out = [*[F.col(k) for k in spec.keys], F.col("valid_from").alias("changed_at")]
    out += [differs(F.col(f"o_{c}"), F.col(f"n_{c}")).alias(f"{c}_changed") for c in compare]
    for c in carry:
        out += [F.col(f"o_{c}").alias(f"old_{c}"), F.col(f"n_{c}").alias(f"new_{c}")]
    return joined.select(*out)


def key_violations(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """(key, valid_from) pairs held by two or more lasting versions."""
    return (lasting(history).groupBy(*spec.keys, "valid_from")
            .agg(F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") > 1))


def integrity_problems(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Every key breaking a law of type-2 history, one row per (key, problem).

    Problems: current_count (not exactly one current row), flag (is_current
    disagrees with valid_to IS NULL), order (valid_to before valid_from),
    overlap (two lasting or open versions share a moment) and gap (a lasting
    version starts after its predecessor ended).  One shuffle by key: the
    window and the aggregate share its partitioning.
    """
    keys = spec.keys
    h = history.repartition(*keys)
    lasting = F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
    end = F.coalesce(F.col("valid_to"), _ntz(END_OF_TIME))
    order = [F.col("valid_from").asc_nulls_first(), end.asc()]
    w = (Window.partitionBy(*keys, F.col("_lasting")).orderBy(*order))
    prev = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (h.withColumn("_lasting", lasting)
               .withColumn("_end", end)
               .withColumn("_overlap", F.col("_lasting")
                           & (F.max("_end").over(prev) > F.col("valid_from")))
               .withColumn("_gap", F.col("_lasting")
                           & (F.lag("valid_to").over(w) < F.col("valid_from"))))
    per_key = flagged.groupBy(*keys).agg(
        (F.count_if(F.col("is_current")) != 1).alias("current_count"),
        F.bool_or(differs(F.col("is_current"), F.col("valid_to").isNull())).alias("flag"),
        F.bool_or(F.coalesce(F.col("valid_to") < F.col("valid_from"), F.lit(False))).alias("order"),
        F.bool_or(F.coalesce(F.col("_overlap"), F.lit(False))).alias("overlap"),
        F.bool_or(F.coalesce(F.col("_gap"), F.lit(False))).alias("gap"),
    )
    problems = F.filter(
        F.array(*[F.when(F.col(p), F.lit(p)) for p in
                  ["current_count", "flag", "order", "overlap", "gap"]]),
        lambda p: p.isNotNull())
    return per_key.select(*keys, F.explode(problems).alias("problem"))


def rolled_back(history: DataFrame, moment, load_id: int | None = None) -> DataFrame:
    """The history as the loads up to a moment left it.

    Versions of later loads are gone, and those that later loads closed are open again.
    Where several loads share the moment, ``load_id`` names the last one to keep; the
    history then needs the columns ``opened_by`` and ``closed_by``.
    """
    def done(time: str, load: str) -> F.Column:
        if load_id is None:
            return F.col(time) <= _ntz(moment)
        return (F.col(time) < _ntz(moment)) | ((F.col(time) == _ntz(moment)) & (F.col(load) <= load_id))

    closed = done("valid_to", "closed_by")
    valid_to = F.when(closed, F.col("valid_to"))
    columns = {"valid_to": valid_to, "is_current": valid_to.isNull()}
    if "closed_by" in history.columns:
        columns["closed_by"] = F.when(closed, F.col("closed_by"))
    return history.where(done("valid_from", "opened_by")).withColumns(columns)
