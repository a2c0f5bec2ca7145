"""How likely each known committer is to commit on a day, judged by the days before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.activity import WINDOWS, on_roster, with_windows

#: Days after which a day counts half as much.
HALF_LIFE = 20
#: What a person is thought to have done before anything is known: days with commits, and days.
ACTIVE_BEFORE, DAYS_BEFORE = 0.2, 1.5


def attendance_forecast(folks: DataFrame, windows, history: int = 14) -> DataFrame:
    """``window_start, name, p_commit, committed`` from the report day after the first ``history`` on.

    A person's own rate, in which recent days count more, is adjusted by how busy
    earlier days of the same weekday were for everybody.  Only days before a
    prediction enter it.  ``folks`` is one row per person with their active days;
    a person is predicted from the day after their first.  Weights double with
    every half-life, which a double can hold for some 55 years of days.
    """
    known = with_windows(folks, windows)
    days = F.filter(WINDOWS, lambda w: F.col("first_window").isNull() | (w >= F.col("first_window")))
    # Set operations on sorted days take linear time, a search for each day would not.
    marked = lambda found, committed: F.transform(found, lambda w: F.struct(w.alias("window_start"), F.lit(committed).alias("committed")))
    rows = known.select("name", "first_window", F.get(WINDOWS, F.lit(0)).alias("origin"), F.get(WINDOWS, F.lit(history)).alias("start"),
                        F.inline(F.concat(marked(F.array_except(days, "active"), False), marked(F.array_intersect(days, "active"), True))))
    before = Window.partitionBy("name").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0.0))
    age = F.datediff("window_start", "origin") / F.lit(HALF_LIFE)
    done = F.col("committed").cast("double")
    rated = (rows.withColumn("weight", F.pow(F.lit(2.0), age))
             .withColumns({"active_days": so_far(done), "days": so_far(F.lit(1.0)),
                           "recent_active": so_far(done * F.col("weight")), "recent": so_far(F.col("weight"))})
             .where(on_roster(F.col("window_start"), F.col("first_window"))))
    habit = F.when(F.col("days") > 0, F.col("active_days") / F.col("days")).otherwise(0.0)
    # One row per day: the running sums run over a calendar-sized table.
    same_weekday = Window.partitionBy(F.weekday("window_start")).orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda column: F.coalesce(F.sum(column).over(same_weekday), F.lit(0.0)) + 1
    busy = (rated.groupBy("window_start").agg(F.sum(done).alias("seen"), F.sum(habit).alias("usual"))
            .select("window_start", (earlier("seen") / earlier("usual")).alias("busy")))
    own = (F.col("recent_active") / F.col("weight") + ACTIVE_BEFORE) / (F.col("recent") / F.col("weight") + DAYS_BEFORE)
    odds = F.col("own") * F.col("busy")
    return (rated.where(F.col("window_start") >= F.col("start")).withColumn("own", own).join(busy, "window_start")
            .select("window_start", "name", (odds / (1 - F.col("own") + odds)).alias("p_commit"), "committed"))
