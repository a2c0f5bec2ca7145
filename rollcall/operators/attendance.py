"""Attendance as bitmaps: numbered names, and one bit per name for each day.

A bitmap covers a group of names, so a day is a few bitmaps and never a row per
name.  How many people were active in any span of days is the number of bits
left after combining its days' bitmaps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.activity import WINDOWS, with_windows

#: Names are numbered within so many groups at once.
NUMBER_GROUPS = 1024
BITMAP_BYTES = 4096


def numbered(folks: DataFrame) -> DataFrame:
    """Add ``bitmap`` and ``bit``, the place of each name's bit."""
    group = F.pmod(F.xxhash64("name"), F.lit(NUMBER_GROUPS))
    rank = F.row_number().over(Window.partitionBy("_group").orderBy("name"))
    number = (rank - 1) * NUMBER_GROUPS + F.col("_group") + 1
    return folks.withColumn("_group", group).withColumn("_number", number).select(
        *folks.columns, F.bitmap_bucket_number("_number").alias("bitmap"), F.bitmap_bit_position("_number").alias("bit"))


def daily_bitmaps(folks: DataFrame) -> DataFrame:
    """``bitmap, kind, window_start, bits``: who was ``active`` in a window, and who ``joined`` the roster in it.

    Seed names joined in no window: theirs is null.
    """
    people = numbered(folks)
    active = people.select("bitmap", F.lit("active").alias("kind"), F.explode("active").alias("window_start"), "bit")
    joined = people.select("bitmap", F.lit("joined").alias("kind"), F.col("first_window").alias("window_start"), "bit")
    return (active.unionAll(joined).groupBy("bitmap", "kind", "window_start")
            .agg(F.bitmap_construct_agg("bit").alias("bits")))


def _count_spans(days: list[int]):
    """A function that counts one group of names for all spans of ``days`` (microseconds, ascending)."""
    place = {day: i for i, day in enumerate(days)}

    def count(group: pd.DataFrame) -> pd.DataFrame:
        active, joined = np.zeros((2, len(days) + 1, BITMAP_BYTES), np.uint8)
        for kind, day, bits in zip(group["kind"], group["day"], group["bits"]):
            # Row 0 is for those who were there before the first day.
            at = 0 if pd.isna(day) else place[int(day)] + 1
            (active if kind == "active" else joined)[at] |= np.frombuffer(bits, np.uint8)
        known = np.bitwise_or.accumulate(joined, axis=0).view(np.uint64)
        active = active.view(np.uint64)
        out = []
        for i in range(len(days)):
            came = np.bitwise_or.accumulate(active[i + 1:], axis=0)
            out.append(pd.DataFrame({"first_day": days[i], "last_day": days[i:], "n_known": int(np.bitwise_count(known[i]).sum()),
                                     "n_absent": np.bitwise_count(known[i] & ~came).sum(axis=1).astype(np.int64)}))
        return pd.concat(out)
    return count


def absences_by_span(folks: DataFrame, windows: Column) -> DataFrame:
    """``first_day, last_day, n_known, n_absent`` for every span of report windows.

    ``n_known`` counts the names on the roster before the span, ``n_absent`` those of
    them that were active in none of its windows.  Each task combines the bitmaps of
    one group of names, whose size depends on the number of days alone.
    """
    spark = folks.sparkSession
    days = with_windows(spark.range(1), windows).select(F.transform(WINDOWS, F.unix_micros)).first()[0]
    spans = "first_day long, last_day long, n_known long, n_absent long"
    if not days:
        return spark.createDataFrame([], "first_day timestamp, last_day timestamp, n_known long, n_absent long")
    # An empty bitmap gives every span a row, also when nobody is known.
    nobody = spark.range(1).select(F.lit(1).cast("long"), F.lit("joined"), F.lit(None).cast("timestamp"), F.lit(bytes(BITMAP_BYTES)))
    counted = (daily_bitmaps(folks).unionAll(nobody).select("bitmap", "kind", F.unix_micros("window_start").alias("day"), "bits")
               .groupBy("bitmap").applyInPandas(_count_spans(days), spans))
    return counted.groupBy(*[F.timestamp_micros(c).alias(c) for c in ("first_day", "last_day")]).agg(
        F.sum("n_known").alias("n_known"), F.sum("n_absent").alias("n_absent"))
