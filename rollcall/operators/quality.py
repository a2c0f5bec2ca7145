"""Health of the landed feed: volumes, nulls, copies and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.time import DAY, utc_date, window_start
from rollcall.operators.extract import decoded_rows
from rollcall.operators.frames import first_arrivals_per_day


def _row_flags(rows: DataFrame) -> DataFrame:
    d = decoded_rows(rows)
    return d.select("msg_id", "received_at", utc_date("received_at").alias("day"),
                    F.col("raw").isNull().alias("null_raw"), F.col("ts").isNull().alias("null_ts"),
                    F.col("gated"), F.coalesce(F.col("malformed"), F.lit(False)).alias("malformed"))


def _count_if(c) -> F.Column:
    return F.count(F.when(c, F.lit(1))).cast("bigint")


def daily_counts(rows: DataFrame) -> DataFrame:
    """Per UTC date of arrival: rows, null texts, null timestamps, gated and malformed rows."""
    f = _row_flags(rows)
    return f.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), _count_if(F.col("null_raw")).alias("n_null_raw"),
        _count_if(F.col("null_ts")).alias("n_null_ts"), _count_if(F.col("gated")).alias("n_gated"),
        _count_if(F.col("gated") & F.col("malformed")).alias("n_malformed"))


def frame_quality_daily(rows: DataFrame) -> DataFrame:
    """``daily_counts`` plus ``n_repeat``: rows that are not their frame's first arrival."""
    counts = daily_counts(rows)
    firsts = first_arrivals_per_day(rows, utc_date("received_at"))
    return (counts.join(firsts, "day", "left")
            .withColumn("n_repeat", F.col("n_rows") - F.coalesce(F.col("n_first"), F.lit(0)))
            .drop("n_first"))


def duplicate_deliveries(rows: DataFrame) -> DataFrame:
    """Frames landed more than once, with arrival span and content agreement.

    Content agreement compares fingerprints of ``(ts, channel, raw)`` (two
    independent hashes, lengths and null flags) instead of shuffling every
    raw text; see the notes on exactness in the README.
    """
    cols = [F.col("ts"), F.col("channel"), F.col("raw")]
    flags = [c.isNull() for c in cols]
    fingerprint = [F.xxhash64(*cols, *flags), F.hash(*cols, *flags),
                   F.coalesce(F.length("raw"), F.lit(-1))]
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("received_at").alias("n_arrivals"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at")]
    same = F.lit(True)
    for i, fp in enumerate(fingerprint):
        aggs += [F.min(fp).alias(f"_lo{i}"), F.max(fp).alias(f"_hi{i}")]
        same = same & (F.col(f"_lo{i}") == F.col(f"_hi{i}"))
    agg = rows.groupBy("msg_id").agg(*aggs).where(F.col("n_rows") >= 2)
    return agg.select("msg_id", F.col("n_rows").cast("bigint"), F.col("n_arrivals").cast("bigint"),
                      "first_received_at", "last_received_at", same.alias("same_content"))


def late_frames(commit_frames: DataFrame, delay_seconds: int = 3600,
                duration: int = DAY) -> DataFrame:
    """Commit frames that arrived after their window closed plus ``delay_seconds``.

    ``commit_frames`` holds ``msg_id, ts, received_at`` of each frame's
    earliest arrival.
    """
    f = commit_frames.where(F.col("ts").isNotNull()).withColumn(
        "window_start", window_start("ts", duration))
    end_us = F.unix_micros("window_start") + F.lit(duration * 1_000_000)
    late_us = F.unix_micros("received_at") - end_us
    return (f.where(late_us > F.lit(delay_seconds * 1_000_000))
            .select("msg_id", "ts", "received_at", "window_start",
                    (late_us / F.lit(3600 * 1_000_000)).cast("double").alias("hours_late")))


def longest_gaps(arrivals: DataFrame) -> DataFrame:
    """Per UTC day, the longest gap between arrivals that touches it: ``day, gap_start, gap_end``.

    ``arrivals`` has ``received_at``.  Gaps are found within each hour, and
    between one hour's last arrival and the next one's first, so that only a row
    per hour is ordered as a whole.  Of equally long gaps the earliest counts.
    """
    hour = F.floor(F.unix_micros("received_at") / F.lit(3_600_000_000))
    times = arrivals.where("received_at is not null").distinct().withColumn("hour", hour)
    within = Window.partitionBy("hour").orderBy("received_at")
    ends = times.groupBy("hour").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    gaps = times.select(F.lag("received_at").over(within).alias("gap_start"), F.col("received_at").alias("gap_end")).unionAll(
        ends.select(F.lag("last").over(Window.orderBy("hour")), "first")).where("gap_start is not null")
    start, end = F.unix_micros("gap_start"), F.unix_micros("gap_end")
    day_of = lambda micros: F.floor(micros / F.lit(86_400_000_000)).cast("int")
    touched = gaps.withColumn("_day", F.explode(F.sequence(day_of(start), day_of(end - 1))))
    best = F.max_by(F.struct("gap_start", "gap_end"), F.struct(end - start, -start))
    return touched.groupBy("_day").agg(best.alias("gap")).select(
        F.date_from_unix_date("_day").alias("day"), "gap.gap_start", "gap.gap_end")
