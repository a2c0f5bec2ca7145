"""The landed frame table and the quarantine table.

The frame table holds one row per ``msg_id`` (its earliest arrival) and is
partitioned by the UTC day of ``ts``; frames without ``ts`` go to the null
partition.  Re-running on the same input, or on the input plus new rows,
merges by ``msg_id`` instead of adding duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.time import utc_date
from rollcall.operators.frames import earliest_arrival
from rollcall.sources.tables import read_if_present

FRAME_TABLE_SCHEMA = ("msg_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, channel STRING, "
                      "raw STRING, n_copies BIGINT, day DATE")


def read_frame_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored frames, or None before the first write."""
    table = read_if_present(spark, path, FRAME_TABLE_SCHEMA)
    return None if table is None else table.where("msg_id is not null")


def merge_frames(spark: SparkSession, frames: DataFrame, path: str, only_new: bool = False) -> None:
    """Upsert landed frames (see :func:`rollcall.operators.frames.landed_frames`).

    Per ``msg_id`` the earliest arrival wins.  By default a run sees all rows
    seen before and perhaps more, and ``n_copies`` keeps the larger of the
    stored and the new count.  With ``only_new`` a run sees rows never seen
    before, and the counts are added; such a run must not be repeated.

    Only the affected day partitions are read and rewritten: the days of the
    new frames plus the days where their ``msg_id``s are stored now (found
    from the ``msg_id`` and ``day`` columns alone, never from whole rows).
    The merged rows are checkpointed first so that the write does not read
    the files it replaces; dynamic partition overwrite leaves every other day
    untouched.
    """
    incoming = frames.withColumn("day", utc_date("ts"))
    stored = read_frame_table(spark, path)
    if stored is None:
        merged = incoming
    else:
        ids = incoming.select("msg_id").distinct()
        moved_days = stored.select("msg_id", "day").join(ids, "msg_id", "left_semi").select("day")
        days = incoming.select("day").unionByName(moved_days).distinct()
        old = stored.join(days, stored["day"].eqNullSafe(days["day"]), "left_semi")
        both = old.unionByName(incoming).select("msg_id", "ts", "received_at", "channel",
                                                "raw", "n_copies", "day")
        merged = earliest_arrival(both, [F.col("raw").isNull(), F.col("raw")],
                                  {"n_copies": F.sum("n_copies") if only_new else F.max("n_copies")},
                                  payload=["ts", "received_at", "channel", "raw", "day"])
        merged = merged.checkpoint(eager=True)
        # Overwriting replaces only days that get rows.  A day whose last frame
        # moved away gets one row without msg_id, which readers skip.
        left = days.join(merged, days["day"].eqNullSafe(merged["day"]), "left_anti")
        merged = merged.unionByName(left, allowMissingColumns=True)
    # Rebalance on the day: few, evenly sized files per day partition.
    (merged.select("msg_id", "ts", "received_at", "channel", "raw", "n_copies", "day")
     .hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
