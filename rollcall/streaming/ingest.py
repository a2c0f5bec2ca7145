"""Streaming landing of the chat feed, and running feed-health counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.time import utc_date
from rollcall.operators.frames import earliest_arrival, not_stored
from rollcall.operators.quality import daily_counts
from rollcall.sinks.frames import read_frame_table

LANDED_SCHEMA = ("msg_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, channel STRING, "
                 "raw STRING, day DATE")
HEALTH_SCHEMA = ("day DATE, n_rows BIGINT, n_null_raw BIGINT, n_null_ts BIGINT, "
                 "n_gated BIGINT, n_malformed BIGINT")


def land_batch(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Append the frames of one micro-batch whose ``msg_id`` is not landed yet.

    Within the batch the earliest arrival of a ``msg_id`` wins; against the
    table, the row already landed wins.  Replaying a batch appends nothing.  Of
    the table only files whose ids come near the batch's are read.
    """
    cols = batch.select("msg_id", "ts", "received_at", "channel", "raw")
    first = earliest_arrival(cols, [F.col("raw").isNull(), F.col("raw")])
    landed = read_frame_table(spark, path)
    if landed is not None:
        first = not_stored(first, landed)
    (first.withColumn("day", utc_date("ts")).hint("rebalance", "day").write.mode("append")
     .partitionBy("day").parquet(path))


def start_ingest(spark: SparkSession, frames: DataFrame, path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Land a stream of frames into the frame table at ``path``."""
    return (frames.writeStream.foreachBatch(lambda df, _: land_batch(spark, df, path))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def start_health(spark: SparkSession, frames: DataFrame, path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep per-day feed counts current in a table at ``path``.

    The aggregation runs in update mode; each micro-batch rewrites the days
    it changed (dynamic partition overwrite), so the table always holds the
    latest count per day and a replay rewrites the same values.
    """
    counts = daily_counts(frames)

    def write(df: DataFrame, _: int) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(path))

    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_health(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HEALTH_SCHEMA).parquet(path)
