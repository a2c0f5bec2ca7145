"""The chat feed as a stream."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.time import DAY
from rollcall.operators.extract import attachment_author_entries, decoded_rows
from rollcall.sources.tables import CHAT_FRAMES_SCHEMA

#: Lateness allowance of the monitor: longer than any delay seen in the feed.
DEFAULT_DELAY = "4 days"

PARTITIONS = "spark.sql.shuffle.partitions"
#: State stores of a query on a small cluster; a larger one gets a store for every core.
STATE_STORES = 16


def small_parts(spark: SparkSession) -> int:
    """In how many partitions to keep what a micro-batch touches: one for every core, at least ``STATE_STORES``."""
    return min(int(spark.conf.get(PARTITIONS)), max(STATE_STORES, spark.sparkContext.defaultParallelism))


@contextmanager
def few_state_stores(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in no more stores than the cluster can use at once.

    Every micro-batch commits every store, also those without a change, and a day's
    distinct authors are few.  A query that resumes keeps the number it began with.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(small_parts(spark)))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The source watches directories or glob patterns; a single landed file is
    turned into a pattern that matches exactly that file.
    """
    if re.search(r"[*?\[{]", path) or not path.rstrip("/").endswith(".parquet"):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{name[:-1]}[{name[-1]}]"


def read_frame_stream(spark: SparkSession, path: str,
                      files_per_trigger: int | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Landed frames as a stream, with the fixed schema, oldest files first.

    ``partitions`` spreads every micro-batch round-robin before decoding;
    useful when a micro-batch is a single unsplittable file.  By default
    the source's own splits are kept.
    """
    reader = spark.readStream.schema(CHAT_FRAMES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    frames = reader.parquet(stream_path(path))
    if partitions:
        frames = frames.repartition(partitions)
    return frames


def stream_sightings(frames: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Per delivered frame, its sightings ``msg_id, ts, att_pos, author``; watermarked on ``ts``.

    Only sightings carry the watermark, so the event-time clock is the newest
    sighting, as in the batch report.  The attachment entries are exploded in
    the projection that computes them (exploding a separately aliased array
    makes Spark evaluate the array expression again).  Every delivery counts:
    an identical redelivery adds nothing to a window's set of authors.
    """
    d = decoded_rows(frames).where(F.col("gated") & F.col("ts").isNotNull())
    rows = d.select("msg_id", "ts", F.explode(attachment_author_entries(F.col("texts"))).alias("x"))
    return (rows.select("msg_id", "ts", F.col("x.att_pos").alias("att_pos"),
                        F.col("x.author").alias("author"))
            .withWatermark("ts", delay))


def windowed_authors(sightings: DataFrame, duration: int = DAY, offset: int = 0) -> DataFrame:
    """Distinct authors per tumbling window, emitted once when the window closes.

    Use with output mode ``append``: the watermark decides when a window is
    complete.  Null authors are kept, they mark author-less windows.
    """
    w = F.window("ts", f"{duration} seconds", startTime=f"{offset} seconds")
    return sightings.groupBy(w.alias("window"), "author").agg(F.count(F.lit(1)).alias("n"))
