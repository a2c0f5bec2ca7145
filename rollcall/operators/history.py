"""Per-person histories over the sequence of report windows.

Report windows W1 < ... < Wk form one sorted array (a scalar subquery), and
a second scalar array maps every slot of the window grid to the window's
position in W, so finding where a window sits is a constant-time lookup.
Each person's active windows become sorted positions; absence runs are the
gaps between consecutive positions (or between the person's first window and
the end).  Streaks, returns and last-seen dates are then array arithmetic in
time linear in the person's active windows plus the rows emitted; nothing
shuffles and no per-window scan over the whole history is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.time import DAY
from rollcall.operators.activity import WINDOWS, absent_windows, with_windows

POSITIONS = "_positions"


def _slot(ts: Column, first: Column, duration: int) -> Column:
    """0-based slot of window start ``ts`` on the grid that starts at ``first``."""
    return ((F.unix_micros(ts) - F.unix_micros(first)) / F.lit(duration * 1_000_000)).cast("int")


def window_positions(windows: Column, spark_df: DataFrame, duration: int = DAY) -> Column:
    """Scalar array: for every grid slot from W1 to Wk, the 1-based position in W (0 if silent)."""
    w = F.col("w")
    first = F.try_element_at(w, F.lit(1))
    n = _slot(F.try_element_at(w, F.lit(-1)), first, duration) + 1
    at = lambda k: F.timestamp_micros(F.unix_micros(first) + k * F.lit(duration * 1_000_000))
    positions = F.transform(F.sequence(F.lit(0), n - 1),
                            lambda k: F.array_position(w, at(k)).cast("int"))
    one = spark_df.sparkSession.range(1).select(windows.alias("w"))
    return one.select(F.when(F.size(w) > 0, positions)
                      .otherwise(F.array().cast("array<int>"))).scalar()


def _with_positions(folks: DataFrame, windows: Column, duration: int) -> DataFrame:
    return with_windows(folks, windows).withColumn(
        POSITIONS, window_positions(windows, folks, duration))


def _layout(duration: int) -> dict[str, Column]:
    """Per-person columns over ``_windows`` and ``_positions``."""
    w, pos = F.col(WINDOWS), F.col(POSITIONS)
    first = F.try_element_at(w, F.lit(1))

    def index(ts: Column) -> Column:
        return F.try_element_at(pos, _slot(ts, first, duration) + 1)

    active = F.transform(F.col("active"), index)
    base = F.when(F.col("first_window").isNull(), F.lit(0)).otherwise(index(F.col("first_window")))
    n_windows = F.size(w)
    return {"idx": active, "base": base, "k": n_windows}


def _per_active(idx: Column, base: Column) -> Column:
    """For every active position: the previous blocking position and the gap before it."""
    return F.transform(idx, lambda x, i: F.struct(
        x.alias("at"),
        F.when(i == 0, base).otherwise(F.try_element_at(idx, i)).alias("prev"),
        F.greatest(x - F.when(i == 0, base).otherwise(F.try_element_at(idx, i)) - 1, F.lit(0))
        .alias("gap")))


def _laid_out(folks: DataFrame, windows: Column, duration: int) -> DataFrame:
    lay = _layout(duration)
    df = _with_positions(folks, windows, duration).select(
        "*", lay["idx"].alias("_idx"), lay["base"].alias("_base"), lay["k"].alias("_k"))
    last = F.when(F.size("_idx") > 0, F.greatest(F.try_element_at("_idx", F.lit(-1)), F.col("_base"))) \
        .otherwise(F.col("_base"))
    return df.select("*", _per_active(F.col("_idx"), F.col("_base")).alias("_runs"),
                     last.alias("_last"))


def absence_streaks(folks: DataFrame, windows: Column, duration: int = DAY) -> DataFrame:
    """Current and longest absence run per roster name, with last active window."""
    df = _laid_out(folks, windows, duration)
    current = (F.col("_k") - F.col("_last")).cast("bigint")
    gaps = F.transform("_runs", lambda r: r["gap"])
    longest = F.greatest(F.coalesce(F.array_max(gaps), F.lit(0)).cast("bigint"), current)
    return df.select("name", current.alias("current_streak"), longest.alias("longest_streak"),
                     F.col("last_active").alias("last_active_window"))


def gone_quiet(folks: DataFrame, windows: Column, n: int = 7, duration: int = DAY) -> DataFrame:
    """Names that were active once and are now absent for ``n`` windows or more."""
    streaks = absence_streaks(folks.where(F.size("active") > 0), windows, duration)
    return (streaks.where(F.col("current_streak") >= n)
            .select("name", "current_streak", "last_active_window"))


def returning(folks: DataFrame, windows: Column, n: int = 5, duration: int = DAY) -> DataFrame:
    """Active windows that end an absence run of at least ``n`` windows."""
    df = _laid_out(folks.where(F.size("active") > 0), windows, duration)
    back = F.filter("_runs", lambda r: r["gap"] >= n)
    return (df.select("name", F.col(WINDOWS).alias("_w"), F.explode(back).alias("r"))
            .select(F.try_element_at("_w", F.col("r.at")).alias("window_start"), "name",
                    F.col("r.gap").cast("bigint").alias("gap_windows")))


def last_seen(folks: DataFrame, windows: Column, duration: int = DAY) -> DataFrame:
    """Every absence with the last earlier active window and the days since."""
    df = _laid_out(folks, windows, duration)
    w = F.col(WINDOWS)
    none = F.lit(None).cast("timestamp")

    def span(lo: Column, hi: Column, last: Column) -> Column:
        rows = F.transform(F.sequence(lo, hi), lambda j: F.struct(
            F.try_element_at(w, j).alias("window_start"), last.alias("last_active")))
        return F.when(lo <= hi, rows).otherwise(
            F.array().cast("array<struct<window_start: timestamp, last_active: timestamp>>"))

    before = F.transform("_runs", lambda r: span(
        r["prev"] + 1, r["at"] - 1,
        F.when(r["prev"] > 0, F.try_element_at(w, r["prev"])).otherwise(none)))
    last_at = F.when(F.size("_idx") > 0, F.try_element_at(w, F.try_element_at("_idx", F.lit(-1))))
    tail = span(F.col("_last") + 1, F.col("_k"), F.coalesce(last_at, none))
    rows = F.concat(F.flatten(before), tail)
    out = df.select("name", F.explode(rows).alias("s"))
    days = (F.unix_seconds("s.window_start") - F.unix_seconds("s.last_active")) / F.lit(DAY)
    return out.select(F.col("s.window_start").alias("window_start"), "name",
                      F.col("s.last_active").alias("last_active_window"),
                      F.floor(days).cast("int").alias("days_since"))


def activity_summary(folks: DataFrame, windows: Column) -> DataFrame:
    """One line per roster name: seeded, first/last active, active and absent counts."""
    return with_windows(folks, windows).select(
        "name", "seeded", F.col("first_active").alias("first_active_window"),
        F.col("last_active").alias("last_active_window"),
        F.size("active").cast("bigint").alias("active_windows"),
        F.size(absent_windows()).cast("bigint").alias("absent_windows"))
