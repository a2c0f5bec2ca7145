"""Frames: one row per ``msg_id``, taken from its earliest arrival.

The feed lands some frames more than once.  A frame is identified by its
``msg_id`` and described by its earliest ``received_at`` row; rows equal in
``msg_id`` and ``received_at`` are exact copies.  Every operator that needs
frame contents works out what it needs from each row first (narrow, next to
the scan) and only then picks the earliest arrival per ``msg_id``, so the
shuffle carries the extracted values rather than whole raw texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import keyword_gate


def earliest_arrival(rows: DataFrame, tie_breaks=(), extra_aggs=None,
                     payload=None) -> DataFrame:
    """Keep one row per ``msg_id``: the one with the smallest ``received_at``.

    ``tie_breaks`` are extra ordering columns for rows that arrived at the
    same instant.  Such rows are copies, so the choice never changes a value;
    the tie breaks only make it deterministic.  ``extra_aggs`` maps output
    names to further aggregates over all rows of the ``msg_id`` (for example
    a copy count).  ``payload`` names the columns taken from the earliest
    row (default: all but ``msg_id``).

    Written as an aggregation (``min_by``) rather than a window, so each
    partition first reduces its own copies of a ``msg_id`` to one row before
    the shuffle: a frame delivered millions of times costs one row per map
    task, not one hot partition.
    """
    extra_aggs = extra_aggs or {}
    others = list(payload) if payload is not None else [c for c in rows.columns if c != "msg_id"]
    order = F.struct(F.col("received_at").alias("_at"),
                     *[t.alias(f"_t{i}") for i, t in enumerate(tie_breaks)])
    best = F.min_by(F.struct(*others), order).alias("_best")
    aggs = [best] + [c.alias(n) for n, c in extra_aggs.items()]
    return (rows.groupBy("msg_id").agg(*aggs)
            .select("msg_id", *[F.col(f"_best.{c}").alias(c) for c in others], *extra_aggs))


def not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows whose ``msg_id`` is not in ``stored``.

    Ids grow with time, so new rows span a short range of them.  The range is
    looked up first and only stored rows within it are read: Parquet files and
    row groups of other ranges are skipped by their statistics.
    """
    low, high = rows.agg(F.min("msg_id"), F.max("msg_id")).first()
    return rows.join(ids_between(stored, low, high), "msg_id", "left_anti")


def ids_between(stored: DataFrame, low: int | None, high: int | None) -> DataFrame:
    """The stored ``msg_id`` from ``low`` to ``high``; none when there is no range."""
    return stored.where(F.col("msg_id").between(F.lit(low).cast("bigint"), F.lit(high).cast("bigint"))).select("msg_id")


def landed_frames(rows: DataFrame) -> DataFrame:
    """One row per frame with its copy count.

    ``ts``, ``channel`` and ``raw`` come from the earliest arrival (ties:
    smaller raw first, null raw last); ``n_copies`` counts every row of the
    ``msg_id``.
    """
    cols = rows.select("msg_id", "ts", "received_at", "channel", "raw")
    first = earliest_arrival(cols, [F.col("raw").isNull(), F.col("raw")],
                             {"n_copies": F.count(F.lit(1))})
    return first.select("msg_id", "ts", "received_at", "channel", "raw", "n_copies")


def commit_messages(rows: DataFrame) -> DataFrame:
    """Frames whose earliest arrival passes the keyword gate: ``msg_id, ts, raw``.

    Only gated rows carry their text into the shuffle; other rows travel as
    bare keys, which is all that is needed to know that an earlier,
    non-commit arrival decides the frame.
    """
    gated = keyword_gate("raw")
    keyed = rows.select("msg_id", "received_at", "ts", gated.alias("gated"),
                        F.when(gated, F.col("raw")).alias("raw"),
                        F.col("raw").isNull().alias("raw_null"))
    first = earliest_arrival(keyed, [F.col("raw_null"), F.col("raw")])
    return first.where("gated").select("msg_id", "ts", "raw")


def first_arrivals_per_day(rows: DataFrame, day_col) -> DataFrame:
    """Number of frames whose earliest arrival falls on each ``day``."""
    firsts = rows.groupBy("msg_id").agg(F.min("received_at").alias("received_at"))
    return firsts.groupBy(day_col.alias("day")).agg(F.count(F.lit(1)).alias("n_first"))
