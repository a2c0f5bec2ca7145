"""The absence report kept up night by night, each day's arrivals correcting earlier reports.

A ledger is a folder that lasts from run to run.  Every run adds one partition,
named after its date, to four tables:

* ``arrivals``: the frames that first arrived on that date, with the authors they name,
* ``sighted``: the names that these authors count as, by window,
* ``active``: who they show to be active in which window, if that was not known yet,
* ``changes``: absences that this adds to the reports or withdraws from them.

A run reads the frames received on its date and the partitions of earlier runs,
and writes its own partitions anew.  Then the reports that changed are written as text.  So repeating the latest run, also after it
broke off half-way, ends in the same state.  Commits only ever add activity, hence
an absence withdrawn once never comes back.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.time import utc_date, window_start
from rollcall.operators.extract import attachment_author_entries, decoded_rows
from rollcall.operators.frames import earliest_arrival, not_stored
from rollcall.operators.identity import resolve
from rollcall.sinks import report as report_sink
from rollcall.sinks import roster as roster_sink
from rollcall.sources.tables import read_if_present

SCHEMAS = {
    "arrivals": "msg_id BIGINT, ts TIMESTAMP, authors ARRAY<STRING>, run DATE",
    "sighted": "window_start TIMESTAMP, name STRING, run DATE",
    "active": "window_start TIMESTAMP, name STRING, run DATE",
    "changes": "window_start TIMESTAMP, name STRING, listed BOOLEAN, run DATE",
    "published": "id BIGINT, run DATE",
}


@dataclass
class Ledger:
    """The folder that a nightly report lives in."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def read(self, name: str) -> DataFrame:
        """One of the ledger's tables with the date of the run that wrote each row as ``run``."""
        stored = read_if_present(self.spark, self.path(name), SCHEMAS[name])
        return self.spark.createDataFrame([], SCHEMAS[name]) if stored is None else stored

    def write(self, name: str, rows: DataFrame, run: dt.date) -> None:
        """Write, or write again, what one run adds to a table."""
        rows.write.mode("overwrite").parquet(os.path.join(self.path(name), f"run={run}"))

    def write_runs(self, name: str, rows: DataFrame) -> None:
        """Write, or write again, what several runs add to a table; ``run`` tells them apart."""
        (rows.hint("rebalance", "run").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(self.path(name)))


def first_arrivals(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``msg_id, ts, authors, run`` of the frames in ``rows`` whose id is not among ``known``.

    ``authors`` holds each author once, a null for an attachment that names nobody,
    and is null for frames that are no commit notifications.  ``run`` is the date of arrival.
    """
    decoded = decoded_rows(rows)
    authors = F.array_distinct(F.transform(attachment_author_entries(F.col("texts")), lambda s: s["author"]))
    keyed = decoded.select("msg_id", "received_at", "ts", F.col("raw").isNull().alias("raw_null"),
                           F.when(F.col("gated"), authors).alias("authors"))
    return earliest_arrival(not_stored(keyed, known), [F.col("raw_null")]).select(
        "msg_id", "ts", "authors", utc_date("received_at").alias("run"))


def _since(start: Column, *conditions: Column) -> Column:
    """Sorted array of the windows from ``start`` on for which all conditions hold."""
    wanted = F.col("window_start") >= start
    for condition in conditions:
        wanted = wanted & condition
    return F.array_sort(F.collect_set(F.when(wanted, F.col("window_start"))))


def absence_changes(active: DataFrame, seed: DataFrame, last: dt.date | None, run: dt.date) -> DataFrame:
    """``window_start, name, listed``: absences that ``run`` adds (true) or withdraws (false).

    ``active`` holds the ledger's activity up to and with this run, ``last`` is the
    date of the run before.  Per person the
    absences before and after it are compared as arrays of windows.  Nothing
    changes before the first window that the run adds activity to, so only later
    windows are compared.
    """
    earlier = F.col("run") < F.lit(run)
    seen = active.where("window_start is not null")
    first_new = seen.where(~earlier).agg(F.min("window_start")).first()[0]
    began_by = lambda day: F.col("window_start") < F.lit(day + dt.timedelta(days=1)).cast("timestamp")
    # Windows that began after the last run have not been reported, whenever their commits arrived.
    before = earlier & began_by(last) if last else F.lit(False)
    start = F.lit((last or run) + dt.timedelta(days=1 if last else 0)).cast("timestamp")
    start = start if first_new is None else F.least(start, F.lit(first_new))

    windows = seen.agg(F.struct(_since(start, before).alias("before"), _since(start, began_by(run)).alias("after"))).scalar()
    people = seen.where("name is not null").groupBy("name").agg(
        F.min(F.when(earlier, F.col("window_start"))).alias("first_before"), F.min("window_start").alias("first_after"),
        _since(start, earlier).alias("active_before"), _since(start).alias("active_after"))
    people = people.join(seed.select("name", F.lit(True).alias("seeded")), "name", "full_outer").withColumn("windows", windows)
    seeded = F.coalesce("seeded", F.lit(False))
    none = F.array().cast("array<timestamp>")

    def absent(when: str) -> Column:
        first = F.col(f"first_{when}")
        on_roster = F.filter(f"windows.{when}", lambda w: seeded | (w > first))
        return F.array_except(on_roster, F.coalesce(f"active_{when}", none))

    absences = people.select("name", absent("before").alias("before"), absent("after").alias("after"))
    changes = lambda a, b, listed: absences.select(F.explode(F.array_except(a, b)).alias("window_start"), "name", F.lit(listed).alias("listed"))
    return changes("after", "before", True).unionAll(changes("before", "after", False))


def standing(changes: DataFrame) -> DataFrame:
    """One row per absence ever listed: ``window_start, name, listed_on, withdrawn_on`` (null: it stands)."""
    on = lambda listed: F.min(F.when(F.col("listed") == listed, F.col("run")))
    return changes.groupBy("window_start", "name").agg(on(True).alias("listed_on"), on(False).alias("withdrawn_on"))


def land(ledger: Ledger, frames: DataFrame, aliases: DataFrame, first: dt.date, last: dt.date) -> None:
    """Add the frames received on the UTC dates from ``first`` to ``last`` to the ledger.

    One pass over these frames serves all runs of the span: each frame goes to the
    run of the date on which it first arrived.  Their authors are looked up in the
    alias file once for all runs, too.
    """
    start, end = (F.lit(day).cast("timestamp") for day in (first, last + dt.timedelta(days=1)))
    received = frames.where((F.col("received_at") >= start) & (F.col("received_at") < end))
    known = ledger.read("arrivals").where(F.col("run") < F.lit(first))
    ledger.write_runs("arrivals", first_arrivals(received, known))
    landed = ledger.read("arrivals").where(F.col("run").between(F.lit(first), F.lit(last)) & F.col("ts").isNotNull())
    authors = landed.select("run", window_start("ts").alias("window_start"), F.explode("authors").alias("author")).distinct()
    ledger.write_runs("sighted", resolve(authors, aliases).select("window_start", "name", "run").distinct())


def new_activity(sighted: DataFrame, known: DataFrame, run: dt.date) -> DataFrame:
    """``window_start, name`` of those in ``sighted``, the rows of ``run``, that are not in ``known``, from earlier runs.

    Both are grouped together, so neither is gathered in one place however many
    people there are.  Windows before the first one sighted cannot matter.
    """
    near = known.where(F.col("window_start") >= sighted.agg(F.min("window_start")).scalar())
    first = sighted.unionByName(near).groupBy("window_start", "name").agg(F.min("run").alias("run"))
    return first.where(F.col("run") == F.lit(run)).drop("run")


def take_in(ledger: Ledger, seed: DataFrame, last: dt.date | None, run: dt.date) -> None:
    """The run of one date: what its arrivals change, given the runs up to ``last``, the one before.

    Only the latest run may be repeated: later ones build on it.
    """
    today = ledger.read("sighted").where(F.col("run") == F.lit(run))
    new = new_activity(today, ledger.read("active").where(F.col("run") < F.lit(run)), run)
    # A row without a window shows that the run took place, whatever arrived.
    happened = ledger.spark.range(1, numPartitions=1).select(F.lit(None).cast("timestamp"), F.lit(None).cast("string"))
    ledger.write("active", new.unionAll(happened), run)
    ledger.write("changes", absence_changes(ledger.read("active"), seed, last, run), run)


def publish(ledger: Ledger, seed: DataFrame) -> None:
    """Write the texts of the reports that changed since the last time, and the names new to the roster."""
    last = ledger.read("published").agg(F.max("run")).first()[0]
    # The run published last may have been repeated since.
    recent = F.col("run") >= F.lit(last) if last else F.lit(True)
    active, changes = ledger.read("active"), ledger.read("changes")
    run = active.agg(F.max("run")).first()[0]
    if run is None:
        return
    added = active.where(recent & F.col("window_start").isNotNull())
    # A report on which nobody is absent gets its text, too.
    touched = (changes.where(recent).select("window_start")
               .unionAll(added.where(F.col("window_start") <= F.lit(run).cast("timestamp")).select("window_start")).distinct())
    absent = standing(changes.join(touched, "window_start", "left_semi")).where("withdrawn_on is null")
    report_sink.write_reports(report_sink.report_lines(absent.select("window_start", "name"), touched), ledger.path("reports"))
    roster_sink.ensure_roster(ledger.spark, seed, ledger.path("roster"))
    new = added.where("name is not null").select("name", F.col("window_start").alias("first_window"))
    roster_sink.append_roster(ledger.spark, new, ledger.path("roster"))
    ledger.write("published", ledger.spark.range(1, numPartitions=1), run)
