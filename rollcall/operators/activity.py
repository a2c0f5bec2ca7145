"""Who was active, who is on the roster and who was absent, per window.

``window_names`` is the compact heart of every report: the distinct
``(window_start, name)`` pairs of resolved authors, where a null name marks
a window that held attachments but no author.  It is small (windows times
people), so everything after it is cheap.

Per person, the set of active windows is bounded by the number of windows
in the history (a calendar span, not a data volume), so it is kept as a
sorted array; the report windows are one sorted array computed by a scalar
subquery.  Absences are then a per-person array difference: no join of the
roster with the windows and no roster-sized shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.time import DAY, window_start
from rollcall.operators.identity import resolve


def window_authors(sightings: DataFrame, duration: int = DAY, offset: int = 0,
                   ts: str = "ts") -> DataFrame:
    """Distinct ``(window_start, author)`` of sightings with a timestamp."""
    return (sightings.where(F.col(ts).isNotNull())
            .select(window_start(ts, duration, offset).alias("window_start"), "author")
            .distinct())


def window_names(authors: DataFrame, aliases: DataFrame, on=()) -> DataFrame:
    """Resolve window authors to names: distinct ``(window_start, name)``, null kept."""
    return resolve(authors, aliases, on=on).select("window_start", "name").distinct()


def report_windows(names: DataFrame) -> Column:
    """Sorted array of the report windows (windows holding any sighting).

    A scalar subquery: one small value computed once per query.
    """
    return names.agg(F.array_sort(F.collect_set("window_start"))).scalar()


def daily_committers(names: DataFrame) -> DataFrame:
    return names.where(F.col("name").isNotNull()).select("window_start", "name")


def people(names: DataFrame, seed: DataFrame) -> DataFrame:
    """One row per roster name with its activity.

    Columns: ``name, seeded, first_window`` (null for seed names),
    ``first_active, last_active, active`` (sorted array of active windows).
    """
    per = (names.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.min("window_start").alias("first_active"),
        F.max("window_start").alias("last_active"),
        F.array_sort(F.collect_set("window_start")).alias("active")))
    s = seed.select("name", F.lit(True).alias("_seed"))
    joined = per.join(s, "name", "full_outer")
    seeded = F.coalesce(F.col("_seed"), F.lit(False))
    return joined.select(
        "name", seeded.alias("seeded"),
        F.when(~seeded, F.col("first_active")).alias("first_window"),
        "first_active", "last_active",
        F.coalesce(F.col("active"), F.array().cast("array<timestamp>")).alias("active"))


def cumulative_roster(folks: DataFrame) -> DataFrame:
    return folks.select("name", "first_window")


def newcomers(folks: DataFrame) -> DataFrame:
    return folks.where(~F.col("seeded")).select("name", "first_window")


def on_roster(w: Column, first_window: Column) -> Column:
    """True when a name with ``first_window`` can be absent in window ``w``."""
    return first_window.isNull() | (w > first_window)


WINDOWS = "_windows"


def with_windows(df: DataFrame, windows: Column) -> DataFrame:
    """Attach the report-window array as column ``_windows``.

    Higher-order functions cannot hold a subquery themselves, so the array is
    projected first and the lambdas read the column.
    """
    return df.withColumn(WINDOWS, windows)


def absent_windows(windows: Column | None = None) -> Column:
    """Per person: the report windows in which they are on the roster and inactive."""
    windows = F.col(WINDOWS) if windows is None else windows
    eligible = F.filter(windows, lambda w: on_roster(w, F.col("first_window")))
    return F.array_except(eligible, F.col("active"))


def absences(folks: DataFrame, windows: Column, listed: bool = False) -> DataFrame:
    """``(window_start, name)`` for every absence.

    With ``listed``, ``(name, absent)``: one row per person with the array of their
    absences, for steps that compare people and need no row per absence.
    """
    people_windows = with_windows(folks, windows)
    if listed:
        return people_windows.select("name", absent_windows().alias("absent"))
    return people_windows.select(F.explode(absent_windows()).alias("window_start"), "name")


def team_absences(names: DataFrame) -> DataFrame:
    """``(team, window_start, name)``: who was active in a team's earlier windows but not in this one.

    ``names`` holds the distinct ``(team, window_start, name)`` of each team's own
    notifications; a null name marks a window that named nobody.  Windows and
    people of one team never count for another.
    """
    windows = names.groupBy("team").agg(F.array_sort(F.collect_set("window_start")).alias(WINDOWS))
    per = (names.where(F.col("name").isNotNull()).groupBy("team", "name").agg(
        F.min("window_start").alias("first_window"), F.collect_set("window_start").alias("active")))
    return per.join(windows, "team").select(
        "team", F.explode(absent_windows()).alias("window_start"), "name")


def window_rows(spark_df: DataFrame, windows: Column) -> DataFrame:
    """One row per report window, from the scalar array of windows."""
    return spark_df.sparkSession.range(1).select(F.explode(windows).alias("window_start"))


def activity_counts(names: DataFrame, folks: DataFrame, seed: DataFrame,
                    windows: Column) -> DataFrame:
    """Per report window: ``n_active, n_new, n_roster, n_absent``.

    ``n_absent`` follows from ``n_roster - (n_active - n_new)``: every active
    name is either new in that window or already on the roster.
    """
    from pyspark.sql import Window

    active = daily_committers(names).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_active"))
    new = (newcomers(folks).groupBy(F.col("first_window").alias("window_start"))
           .agg(F.count(F.lit(1)).alias("n_new")))
    n_seed = seed.agg(F.count(F.lit(1))).scalar()
    rows = window_rows(names, windows).join(active, "window_start", "left") \
        .join(new, "window_start", "left").na.fill(0, ["n_active", "n_new"])
    # One row per report window: the running sum runs over a calendar-sized table.
    before = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    n_roster = n_seed + F.coalesce(F.sum("n_new").over(before), F.lit(0))
    return rows.select("window_start", F.col("n_active").cast("bigint").alias("n_active"),
                       F.col("n_new").cast("bigint").alias("n_new"),
                       n_roster.cast("bigint").alias("n_roster")) \
        .withColumn("n_absent", F.col("n_roster") - (F.col("n_active") - F.col("n_new")))
