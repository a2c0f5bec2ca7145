"""The roster kept in the state of a stream.

Two stateful operators follow each other: the first closes day windows, the
second remembers every name and lets it pass once, with the earliest window in
which it was active.  No micro-batch looks names up in a stored roster.  The file
sink records which files belong to which micro-batch, so a restart or a repeated
micro-batch adds no name twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from rollcall.operators.identity import resolve
from rollcall.sinks.roster import ROSTER_SCHEMA
from rollcall.sources.tables import read_if_present
from rollcall.streaming.source import DEFAULT_DELAY, stream_sightings, windowed_authors

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FirstWindow(StatefulProcessor):
    """Passes each name once, with its earliest closed window.

    Windows close in order, so the first micro-batch that holds a name also holds
    its earliest window.
    """

    def init(self, handle) -> None:
        self.known = handle.getValueState("known", "known boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if not self.known.exists():
            self.known.update((True,))
            yield Row(name=key[0], first_window=min(row.window_start for row in rows))

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.known.update((True,))

    def close(self) -> None:
        pass


def new_names(frames: DataFrame, aliases: DataFrame, seed: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """A stream of ``name, first_window`` for everyone active in a closed window and not in ``seed``.

    The seed names are put into the state when the stream first starts.
    """
    closed = windowed_authors(stream_sightings(frames, delay)).select(F.col("window.start").alias("window_start"), "author")
    names = resolve(closed, aliases).where("name is not null").select("name", "window_start")
    return names.groupBy("name").transformWithState(
        FirstWindow(), ROSTER_SCHEMA, "Append", "None", initialState=seed.select("name").groupBy("name"))


def start_roster(spark: SparkSession, frames: DataFrame, aliases: DataFrame, seed: DataFrame, root: str,
                 delay: str = DEFAULT_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Keep the names that join the roster at ``root`` current; start again with the same folder to resume."""
    writer = (new_names(frames, aliases, seed, delay).writeStream.outputMode("append").format("parquet")
              .option("path", os.path.join(root, "joined")).option("checkpointLocation", os.path.join(root, "checkpoint"))
              .trigger(**(trigger or {"availableNow": True})))
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS_DB)  # the only store that such processors can use
    try:
        return writer.start()
    finally:
        spark.conf.set(PROVIDER, before)


def read_roster(spark: SparkSession, seed: DataFrame, root: str) -> DataFrame:
    """``name, first_window`` of the seed names (null) and everyone who joined since."""
    joined = read_if_present(spark, os.path.join(root, "joined"), ROSTER_SCHEMA)
    known = seed.select("name", F.lit(None).cast("timestamp").alias("first_window"))
    return known if joined is None else known.unionAll(joined)
