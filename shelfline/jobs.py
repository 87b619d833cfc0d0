"""Jobs that write tables: raw appends, history loads with audit, report export.

The jobs take DataFrames of feed rows (see ``shelfline.sources``) and a
:class:`~shelfline.tables.Workspace`; all row work is Spark's.
"""

from __future__ import annotations

import datetime as dt
import logging
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.keys import matching
from shelfline.operators.audit import audit_rows, load_counts, utc_now
from shelfline.operators.history_views import rolled_back
from shelfline.operators.report import summary_report
from shelfline.operators.scd2 import HistorySpec, empty_history, replay
from shelfline.operators.sequence import dense_index
from shelfline.schemas import AUDIT, OUTCOMES, RAW_PRICES, RAW_PRODUCTS, REPORT
from shelfline.sources.price_files import price_batches, price_outcomes, read_price_csv
from shelfline.sources.product_feeds import feed_outcomes, loadable_rows, parse_elements, read_feed_files
from shelfline.tables import SnapshotTable, Workspace

log = logging.getLogger(__name__)

AUDIT_TABLE = "etl_audit_log"
OUTCOMES_TABLE = "load_outcomes"
COUNTS = ["records_processed", "records_inserted", "records_updated"]
# Runs after which a history is written as a whole again.
RUNS_TO_FOLD = 50
# What a run commits: audit rows with the ids and times of their loads.
COMMIT = T.StructType([*AUDIT.fields, T.StructField("load_id", T.LongType()),
                       T.StructField("load_ts", T.TimestampNTZType())])


class BatchLoader:
    """Append loads into the raw tables and the summary report over them.

    Deliveries come as rows, or as files that are listed with their paths.  What became
    of each file goes to the outcomes table; a failing one doesn't stop the others.
    """

    def __init__(self, ws: Workspace, products: str = "products", prices: str = "prices"):
        self.ws = ws
        self.products = products
        self.prices = prices
        ws.ensure(products, RAW_PRODUCTS)
        ws.ensure(prices, RAW_PRICES)
        ws.ensure(OUTCOMES_TABLE, OUTCOMES)

    def append_products(self, rows: DataFrame) -> None:
        """Append product rows (repeats kept); an empty batch writes nothing."""
        self.ws.append(self.products, rows.select(*RAW_PRODUCTS.names))

    def append_prices(self, rows: DataFrame) -> None:
        self.ws.append(self.prices, rows.select(*RAW_PRICES.names))

    def load_product_files(self, files: DataFrame) -> None:
        """Append the feed files listed in ``files``: feed_id, file_name, delivered_at and path."""
        paths, spark = _paths(files), self.ws.spark
        elements = _listed_in(files, read_feed_files(spark, paths), "feed_id")
        # Spark's readers skip files without any bytes, which aren't valid JSON.
        filled = spark.read.format("binaryFile").load(paths).select(F.col("_metadata.file_path").alias("file_path"))
        bare = files.join(_listed_in(files, filled, "feed_id"), "feed_id", "left_anti").select(
            "feed_id", F.lit(None).cast("string").alias("record"))
        rows, status = loadable_rows(files, elements.unionByName(parse_elements(bare, ["feed_id"])))
        self.append_products(rows)
        self.record(feed_outcomes(status))

    def load_price_files(self, files: DataFrame) -> None:
        """Append the CSV files listed in ``files``: price_file_id, distributor, file_name, delivered_at and path."""
        headers, lines = read_price_csv(self.ws.spark, _paths(files))
        headers = _listed_in(files, headers.withColumn("read_from", F.col("file_path")), "price_file_id")
        lines = lines.join(F.broadcast(headers.select(F.col("read_from").alias("file_path"), "price_file_id")), "file_path")
        files = files.join(headers.select("price_file_id", "header"), "price_file_id", "left").fillna("", "header")  # no header without any text
        rows, status = price_batches(files, lines.drop("file_path"))
        self.append_prices(rows)
        self.record(price_outcomes(status))

    def record(self, outcomes: DataFrame) -> None:
        """Keep what became of each file."""
        self.ws.append(OUTCOMES_TABLE, outcomes.select(*OUTCOMES.names))

    def outcomes(self) -> DataFrame:
        return self.ws.read(OUTCOMES_TABLE, OUTCOMES)

    def raw_products(self) -> DataFrame:
        return self.ws.read(self.products, RAW_PRODUCTS)

    def raw_prices(self) -> DataFrame:
        return self.ws.read(self.prices, RAW_PRICES)

    def report(self) -> DataFrame:
        return summary_report(self.raw_products(), self.raw_prices())

    def export_report(self, folder: str) -> DataFrame:
        """Write the report as one JSON document, replacing an earlier export."""
        export_report(self.report(), folder)
        return self.ws.spark.read.schema(REPORT).json(folder)


def _paths(files: DataFrame) -> list[str]:
    """The paths to read: one short text for each file, as Spark's readers take them."""
    return [row.path for row in files.select("path").distinct().collect()]


def _listed_in(files: DataFrame, rows: DataFrame, file_id: str) -> DataFrame:
    """Rows read from files, with the id of their file instead of its path."""
    def place(path: str) -> F.Column:
        return F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")

    read = F.url_decode(F.regexp_replace("file_path", r"\+", "%2B"))
    return rows.withColumn("_place", read).withColumn("_place", place("_place")).join(
        F.broadcast(files.select(place("path").alias("_place"), file_id)), "_place").drop("_place", "file_path")


def export_report(report: DataFrame, folder: str) -> None:
    """One JSON document in ``folder``; NULL group values are written as null."""
    (report.coalesce(1).write.mode("overwrite")
     .option("ignoreNullFields", "false").json(folder))


class LoadFailed(RuntimeError):
    """A load could not be applied; earlier loads stay in the history."""

    def __init__(self, table_name: str, load_id: int, load_ts: dt.datetime, reason: str | None):
        super().__init__(f"load {load_id} into {table_name} failed: {reason}")
        self.load_id, self.load_ts = load_id, load_ts


class HistoryLoader:
    """Type-2 history of one entity with staging and audit tables.

    ``load`` merges one batch as one audited load; ``replay`` applies all loads of
    an ordered sequence that the history doesn't hold yet, with the same result.

    A run stages its batches, then writes the versions that its loads opened or closed,
    and then its commit: the loads it applied, with their audit rows.  What a run wrote
    counts only with its commit, and no version number is used twice.  A run that is cut
    off before the commit is redone; one cut off after it is complete, and the next run
    adds the audit rows it owes.

    Nothing written is ever rewritten.  The history is read from the runs' changes: of a
    key's current rows the one of the latest run counts.  After ``RUNS_TO_FOLD`` runs the
    history is written as a whole once, so that reading doesn't slow down.

    A load may arrive after later ones.  Its keys are then replayed from all staged batches
    in order of load time, and the new versions take the place of those keys' old ones.
    """

    def __init__(self, ws: Workspace, spec: HistorySpec, staging_name: str):
        self.ws = ws
        self.spec = spec
        self.staging = ws.snapshots(staging_name)
        self.snapshots = ws.snapshots(spec.table_name)
        self.wholes = ws.snapshots(f"{spec.table_name}_whole")
        self.commits = ws.snapshots(f"{spec.table_name}_loads")
        self.undone = ws.snapshots(f"{spec.table_name}_undone")
        self.history_schema = empty_history(ws.spark, spec).schema
        ws.ensure(AUDIT_TABLE, AUDIT)

    def version(self) -> int | None:
        """The newest version with a commit."""
        written = {*self.snapshots.versions(), *self.wholes.versions()}
        return max((v for v in self.commits.versions() if v in written), default=None)

    def history(self) -> DataFrame:
        """The history that all loads applied so far have left."""
        return self._records().select(*self.history_schema.names)

    def versions(self) -> DataFrame:
        """The history with the loads that opened and closed each version (``opened_by``, ``closed_by``)."""
        return self._records().select(*self.history_schema.names, "opened_by", "closed_by")

    def history_after(self, load_id: int) -> DataFrame:
        """The history that a load left: its own work and that of all loads before it in time."""
        load = self.loads().where(F.col("load_id") == load_id).first()
        if load is None:
            raise ValueError(f"the history of {self.spec.table_name} doesn't hold load {load_id}")
        return rolled_back(self._records(), load.load_ts, load_id).select(*self.history_schema.names)

    def staged(self, load_id: int | None = None) -> DataFrame:
        """The batches of the last run that had any, or one load's batch of it."""
        rows = self.staging.read(_staging_schema(self.spec))
        return rows if load_id is None else rows.where(F.col("load_id") == load_id)

    def audit(self) -> DataFrame:
        return self.ws.read(AUDIT_TABLE, AUDIT)

    def loads(self) -> DataFrame:
        """The loads that the history holds: their ids with their audit rows."""
        committed = set(self.commits.versions())
        undone = self._listed(self.undone, [v for v in self.undone.versions() if v in committed])
        held = self._all_loads().where("load_id IS NOT NULL")
        return held.join(undone.select("audit_id"), "audit_id", "left_anti").select(*COMMIT.names)

    def _all_loads(self) -> DataFrame:
        """Every load ever applied or tried, those undone since included."""
        return self._listed(self.commits, self.commits.versions())

    def _listed(self, table: SnapshotTable, versions: list[int]) -> DataFrame:
        return table.read_all(COMMIT, versions).drop("v")

    def last_audit_id(self) -> int:
        return int(self._all_loads().agg(F.max("audit_id")).first()[0] or 0)

    def load(self, batch: DataFrame, load_ts, load_id: int) -> dict:
        """Merge one batch (entity columns) at load time ``load_ts``.

        Returns the audit counts.  An empty batch is skipped: no staging
        write, no history write, no audit row.  On failure an ERROR audit row is
        written and the error re-raised; the history stays as it was.
        """
        rows = batch.select(*self.spec.columns).withColumns({
            "load_ts": F.lit(load_ts).cast("timestamp_ntz"), "load_id": F.lit(load_id).cast("bigint")})
        with self._audited_errors():
            if rows.isEmpty():
                log.warning("empty batch for %s; nothing loaded", self.spec.table_name)
                return dict.fromkeys(COUNTS, 0)
            version = self._apply(rows, self._one_load("loaded", None, load_id, load_ts), utc_now())
        return self.commits.read(COMMIT, version).select(*COUNTS).first().asDict()

    def replay(self, rows: DataFrame, loads: DataFrame, max_loads: int | None = None) -> int | None:
        """Apply the loads that the history doesn't hold yet, in one pass.

        ``rows``: entity columns plus load_ts and load_id, rows of loaded
        loads only.  ``loads``: one row per audited load -- load_id, load_ts,
        status ('loaded' or 'failed') and reason.  Loads are told apart by
        load_id and apply in (load_ts, load_id) order, at most ``max_loads`` of
        them.  The history is the same in whatever order they arrive.  Audit ids go on
        from the last one.  Returns the new version, or None if nothing was left.

        A load whose status is 'failed' is audited and done with.  Any other error is
        audited and raised, and the loads of the run are left for the next one.
        """
        start = utc_now()
        self.complete_audit()
        with self._audited_errors():
            left = loads.join(self.loads().select("load_id"), "load_id", "left_anti")
            todo = dense_index(left, ["load_ts", "load_id"], "audit_id")
            if max_loads is not None:
                todo = todo.filter(F.col("audit_id") <= max_loads)
            todo = todo.withColumn("audit_id", F.col("audit_id") + self.last_audit_id()).checkpoint()
            if todo.isEmpty():
                return None
            return self._apply(rows, todo, start)

    def run_until_failure(self, rows: DataFrame, loads: DataFrame) -> None:
        """Apply loads in order up to the first failing one; then raise :class:`LoadFailed`.

        The loads before it stay in the history, it is audited, later ones are left out.
        """
        place = F.struct("load_ts", "load_id")
        stop = loads.where("status = 'failed'").orderBy("load_ts", "load_id").first()
        kept = loads if stop is None else loads.where(
            place <= F.struct(F.lit(stop.load_ts).cast("timestamp_ntz").alias("load_ts"), F.lit(stop.load_id).alias("load_id")))
        self.replay(rows, kept)
        if stop is not None:
            raise LoadFailed(self.spec.table_name, stop.load_id, stop.load_ts, stop.reason)

    def run_days(self, rows: DataFrame, loads: DataFrame) -> None:
        """Apply each day's loads up to its first failing one; then raise the failures as a group.

        A failure leaves out the rest of its own day only, so all days share one pass,
        however many of them fail.  The group holds one :class:`LoadFailed` for each such day.
        """
        loads = loads.withColumn("_day", F.to_date("load_ts")).checkpoint()
        stops = loads.where("status = 'failed'").groupBy("_day").agg(
            F.min(F.struct("load_ts", "load_id", "reason")).alias("_stop"))
        attempted = F.col("_stop").isNull() | (
            F.struct("load_ts", "load_id") <= F.struct("_stop.load_ts", "_stop.load_id"))
        self.replay(rows, loads.join(stops, "_day", "left").where(attempted).drop("_day", "_stop"))
        errors = [LoadFailed(self.spec.table_name, stop.load_id, stop.load_ts, stop.reason)
                  for stop in stops.select("_stop.*").orderBy("load_ts").collect()]
        if errors:
            raise ExceptionGroup(f"{len(errors)} days of {self.spec.table_name} ended at a failing load", errors)

    def run_daily(self, rows: DataFrame, loads: DataFrame) -> list[LoadFailed]:
        """As :meth:`run_days`, for callers that go on after failures: returns the errors that ended days."""
        errors = []
        try:
            self.run_days(rows, loads)
        except* LoadFailed as failed:
            errors.extend(failed.exceptions)
            for error in errors:
                log.warning("%s; the rest of its day is left out", error)
        return errors

    def restore(self, moment: str | dt.datetime) -> int:
        """Roll the history back to what the loads up to ``moment`` left; return the new version.

        Later loads count as not applied, so :meth:`replay` can take them up again;
        their audit rows stay.
        """
        version = self._next_version()
        self.wholes.write(rolled_back(self._records(), moment), version)
        later = self.loads().where(F.col("load_ts") > F.lit(moment).cast("timestamp_ntz"))
        self.undone.write(later, version, partition=None)
        self.commits.write(self.ws.spark.createDataFrame([], COMMIT), version, partition=None)
        return version

    def fold(self) -> None:
        """Write the history as a whole, so that reading it needs no earlier changes."""
        version = self.version()
        if version is not None and self.wholes.highest() < version:
            self.wholes.write(self._records(), version)

    def complete_audit(self) -> None:
        """Add the audit rows that committed loads lack."""
        known = self.audit().where(F.col("table_name") == self.spec.table_name).select("audit_id")
        owed = self._all_loads().join(known, "audit_id", "left_anti").select(*AUDIT.names)
        try:
            if not owed.isEmpty():
                self.ws.append(AUDIT_TABLE, owed)
        except Exception:  # a failed audit write must not change the loads' outcome
            log.exception("could not write audit rows for %s", self.spec.table_name)

    @contextmanager
    def _audited_errors(self):
        """Audit an error that ends a run, without marking any load as applied."""
        start = utc_now()
        try:
            yield
        except Exception as error:
            try:
                self._commit(self._next_version(), self._one_load("failed", str(error) or type(error).__name__), None, start)
            except Exception:  # the first error is the one to report
                log.exception("could not audit an error in %s", self.spec.table_name)
            raise

    def _one_load(self, status: str, reason: str | None, load_id: int | None = None, load_ts=None) -> DataFrame:
        return self.ws.spark.range(1).select(
            F.lit(load_id).cast("bigint").alias("load_id"), F.lit(load_ts).cast("timestamp_ntz").alias("load_ts"),
            F.lit(status).alias("status"), F.lit(reason).cast("string").alias("reason"),
            F.lit(self.last_audit_id() + 1).cast("bigint").alias("audit_id"))

    def _next_version(self) -> int:
        return max(t.highest() for t in (self.snapshots, self.wholes, self.commits, self.undone)) + 1

    def _changed_since_whole(self) -> tuple[int | None, list[int]]:
        """The last version written as a whole, and the runs that changed the history since."""
        now, committed = self.version() or 0, set(self.commits.versions())
        whole = max((v for v in self.wholes.versions() if v <= now and v in committed), default=None)
        return whole, [v for v in self.snapshots.versions() if (whole or 0) < v <= now and v in committed]

    def _records(self, only_current: bool = False) -> DataFrame:
        """The versions of the history, with the loads that opened and closed them."""
        whole, runs = self._changed_since_whole()
        schema = T.StructType([*self.history_schema.fields, *_MARKS])
        rows = self.snapshots.read_all(schema, runs)
        if whole is not None:
            rows = rows.unionByName(self.wholes.read_all(schema, [whole]))
        if only_current:
            rows = rows.where("is_current")
        if len(runs) + (whole is not None) > 1:
            of_key = Window.partitionBy(*self.spec.keys)
            rows = rows.withColumns({"_newest": F.max(F.when(F.col("is_current"), F.col("v"))).over(of_key),
                                     "_rebuilt": F.max(F.when(F.col("rebuilt"), F.col("v"))).over(of_key)})
            rows = rows.where("v >= coalesce(_rebuilt, 0) AND (NOT is_current OR v = _newest)")
        return rows.select(*schema.names)

    def _staged_before(self) -> DataFrame:
        """The batches of all loads that the history holds, as last staged."""
        rows = self.staging.read_all(_staging_schema(self.spec), self.staging.versions())
        latest = rows.groupBy("load_id").agg(F.max("v").alias("v")).join(self.loads().select("load_id"), "load_id", "left_semi")
        return rows.join(latest, ["load_id", "v"], "left_semi").drop("v")

    def _merged(self, batch: DataFrame) -> DataFrame:
        """The versions that the loads in ``batch`` open or close."""
        keys, place = self.spec.keys, F.struct("load_ts", "load_id")
        last = self.loads().where("status = 'SUCCESS'").agg(F.max(place).alias("last")).first().last
        if last is None:
            return replay(batch, self.spec).changes.withColumn("rebuilt", F.lit(False))
        current = matching(self._records(only_current=True), batch, keys)
        late = batch.where(place <= F.struct(F.lit(last.load_ts).cast("timestamp_ntz").alias("load_ts"),
                                             F.lit(last.load_id).alias("load_id")))
        if late.isEmpty():
            return replay(batch, self.spec, current).changes.withColumn("rebuilt", F.lit(False))
        known = matching(self._staged_before(), late, keys).unionByName(matching(batch, late, keys))
        others = replay(matching(batch, late, keys, "left_anti"), self.spec, matching(current, late, keys, "left_anti"))
        return replay(known, self.spec).changes.withColumn("rebuilt", F.lit(True)).unionByName(
            others.changes.withColumn("rebuilt", F.lit(False)))

    def _apply(self, rows: DataFrame, todo: DataFrame, start: dt.datetime) -> int:
        version, stats = self._next_version(), None
        loaded = todo.where("status = 'loaded'").select("load_id")
        if not loaded.isEmpty():
            # The typed rows are written once; the merge and the counts read them from there.
            staged = self.staging.highest() + 1
            # One id for each load is sent to the rows, so the rows stay where they are until the merge.
            batch = rows.join(F.broadcast(loaded), "load_id", "left_semi").select(*_staging_schema(self.spec).names)
            self.staging.write(batch, staged, partition=None)
            batch = self.staging.read(_staging_schema(self.spec), staged)
            self.snapshots.write(self._merged(batch), version)
            stats = load_counts(batch, self.snapshots.read(T.StructType([*self.history_schema.fields, *_MARKS]), version))
        self._commit(version, todo, stats, start)
        if len(self._changed_since_whole()[1]) >= RUNS_TO_FOLD:
            self.fold()
        return version

    def _commit(self, version: int, todo: DataFrame, stats: DataFrame | None, start: dt.datetime) -> None:
        if stats is None:
            stats = todo.select("load_id", *[F.lit(0).cast("bigint").alias(c) for c in COUNTS])
        self.commits.write(audit_rows(todo, stats, self.spec.table_name, start, utc_now()), version, partition=None)
        self.complete_audit()


# The loads that opened and closed a version, and whether its key was replayed from its batches.
_MARKS = [T.StructField("opened_by", T.LongType()), T.StructField("closed_by", T.LongType()),
          T.StructField("rebuilt", T.BooleanType())]


def _staging_schema(spec: HistorySpec) -> T.StructType:
    return T.StructType([*spec.schema.fields, T.StructField("load_ts", T.TimestampNTZType()),
                         T.StructField("load_id", T.LongType())])
