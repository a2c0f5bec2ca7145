"""The daily absence report and its variants.

``build_activity`` runs the shared front of every report once: extraction,
alias resolution and the per-person activity table.  The report, its
silent-day and weekly variants, the arrival-time version and the version
with the alias file as of each day are all different parameters of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.time import DAY, report_label, utc_instant, window_range, window_start
from rollcall.operators import activity as act
from rollcall.operators.extract import attachment_authors
from rollcall.operators.identity import alias_intervals, current_aliases, resolve_as_of, seed_names
from rollcall.sources.tables import Inputs


@dataclass
class Activity:
    """Everything a report needs, as lazily evaluated DataFrames."""

    names: DataFrame      # (window_start, name), null name = author-less sighting
    seed: DataFrame       # (name)
    folks: DataFrame      # one row per roster name, see activity.people
    windows: Column       # sorted array of report windows
    duration: int
    offset: int


def names_as_of(authors: DataFrame, alias_lines: DataFrame, duration: int = DAY) -> DataFrame:
    """Resolve window authors with the aliases in force when their window closes.

    That is the copy of the alias file with the greatest ``taken_at`` not later
    than the window's end.
    """
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(duration * 1_000_000))
    return (resolve_as_of(authors.withColumn("_end", end), alias_intervals(alias_lines), "_end")
            .select("window_start", "name").distinct())


def build_activity(inputs: Inputs, duration: int = DAY, offset: int = 0,
                   time_col: str = "ts", alias_history: bool = False,
                   materialize: bool = True) -> Activity:
    """Extraction, resolution and per-person activity for one window layout.

    ``time_col`` picks the event time (``ts``) or the arrival time
    (``received_at``; then every landed row counts on its own day).
    ``alias_history`` resolves each window with the alias copy then in force
    instead of the current file.

    With ``materialize`` the compact ``(window_start, name)`` table is
    checkpointed (to ``spark.checkpoint.dir``) as soon as it is built: the
    report windows, the per-person table and every output read it, so the
    feed is scanned and decoded once however many outputs follow.
    """
    frames = inputs.frames
    if time_col == "ts":
        sightings = attachment_authors(frames)
        authors = act.window_authors(sightings, duration, offset)
    else:
        authors = _arrival_authors(frames, duration, offset)
    if alias_history:
        names = names_as_of(authors, inputs.alias_lines, duration)
    else:
        names = act.window_names(authors, current_aliases(inputs.alias_lines))
    if materialize:
        names = names.checkpoint(eager=True)
    seed = seed_names(inputs.roster_lines)
    folks = act.people(names, seed)
    return Activity(names, seed, folks, act.report_windows(names), duration, offset)


def _arrival_authors(frames: DataFrame, duration: int, offset: int) -> DataFrame:
    """Window authors with every landed row placed on the day of its arrival."""
    from rollcall.operators.extract import attachment_author_entries, decoded_rows
    d = decoded_rows(frames).where("gated")
    rows = d.select(window_start("received_at", duration, offset).alias("window_start"),
                    F.explode(attachment_author_entries(F.col("texts"))).alias("s"))
    return rows.select("window_start", F.col("s.author").alias("author")).distinct()


def absences(a: Activity, listed: bool = False) -> DataFrame:
    return act.absences(a.folks, a.windows, listed)


def render(a: Activity, absent: DataFrame | None = None,
           windows: DataFrame | None = None) -> DataFrame:
    """One report row per window: ``window_start, label, body``.

    ``body`` holds the window's absent names sorted by code point and joined
    with LF; it is empty when nobody is absent.
    """
    absent = absences(a) if absent is None else absent
    windows = act.window_rows(a.names, a.windows) if windows is None else windows
    bodies = absent.groupBy("window_start").agg(
        F.array_join(F.array_sort(F.collect_list("name")), "\n").alias("body"))
    return (windows.join(bodies, "window_start", "left")
            .select("window_start", report_label("window_start", a.duration).alias("label"),
                    F.coalesce(F.col("body"), F.lit("")).alias("body")))


def daily_report(a: Activity) -> DataFrame:
    return render(a)


def numbered_lines(a: Activity) -> DataFrame:
    """The report as lines: ``window_start, label, line_no, name``, names in order.

    Absences are sorted into pieces by ranges of window and name; a line's number
    is its place in its piece plus the lines of the window in earlier pieces.  So
    a window of any length is spread over many tasks.
    """
    pieces = (absences(a).repartitionByRange("window_start", "name")
              .select("window_start", "name", F.spark_partition_id().alias("piece")).checkpoint(eager=True))
    earlier = Window.partitionBy("window_start").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("window_start", "piece").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("window_start", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("window_start", "piece").orderBy("name"))
    return (pieces.withColumn("place", place).join(before, ["window_start", "piece"])
            .select("window_start", report_label("window_start", a.duration).alias("label"),
                    (F.col("before") + F.col("place")).alias("line_no"), "name"))


def silent_windows(a: Activity) -> DataFrame:
    """Windows strictly between the first and last report window that are silent."""
    one = a.names.sparkSession.range(1).select(a.windows.alias("_w"))
    w = F.col("_w")
    span = window_range(F.try_element_at(w, F.lit(1)), F.try_element_at(w, F.lit(-1)),
                        a.duration)
    all_days = one.select("_w", F.explode(F.when(F.size(w) > 0, span)).alias("window_start"))
    return (all_days.where(~F.array_contains(w, F.col("window_start")))
            .select("window_start"))


def report_with_silent(a: Activity) -> DataFrame:
    """The report plus silent windows, where everyone on the roster is listed."""
    silent = silent_windows(a)
    silent_arr = silent.agg(F.array_sort(F.collect_list("window_start"))).scalar()
    silent_absent = a.folks.withColumn("_silent", silent_arr).select(
        F.explode(F.filter("_silent", lambda x: act.on_roster(x, F.col("first_window"))))
        .alias("window_start"), "name")
    absent = absences(a).unionByName(silent_absent)
    windows = act.window_rows(a.names, a.windows).unionByName(silent)
    return render(a, absent, windows)


def backfill_range(a: Activity, start: str, end: str) -> DataFrame:
    """Report rows for windows in ``[start, end)``, computed from full history."""
    lo, hi = utc_instant(start), utc_instant(end)
    return render(a).where((F.col("window_start") >= lo) & (F.col("window_start") < hi))


def reconciliation(event: DataFrame, arrival: DataFrame) -> DataFrame:
    """Absences present in exactly one of two tables of listed absences.

    People are matched, not absences: most absences are in both tables, and only
    the others become rows.
    """
    both = (event.withColumnRenamed("absent", "_event")
            .join(arrival.withColumnRenamed("absent", "_arrival"), "name", "full_outer"))
    none = F.array().cast("array<timestamp>")
    both = both.select("name", F.coalesce("_event", none).alias("_event"), F.coalesce("_arrival", none).alias("_arrival"))

    def only(these: str, those: str, in_event_time: bool) -> Column:
        return F.transform(F.array_except(these, those),
                           lambda w: F.struct(w.alias("window_start"), F.lit(in_event_time).alias("in_event_time")))

    differences = F.concat(only("_event", "_arrival", True), only("_arrival", "_event", False))
    return both.select("name", F.explode(differences).alias("_d")).select(
        "_d.window_start", "name", "_d.in_event_time", (~F.col("_d.in_event_time")).alias("in_arrival_time"))
