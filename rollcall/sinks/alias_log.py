"""The stored history of the alias file: one partition of changes per copy."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.identity import alias_file_changes, intervals_of
from rollcall.sources.tables import read_if_present

SCHEMA = "alias STRING, canonical STRING, gone BOOLEAN, valid_from TIMESTAMP, copy BIGINT"


@dataclass
class AliasLog:
    """Changes of the alias file at ``path``; ``copy`` is the time of their copy in microseconds."""

    spark: SparkSession
    path: str

    def _read(self) -> DataFrame:
        stored = read_if_present(self.spark, self.path, SCHEMA)
        return self.spark.createDataFrame([], SCHEMA) if stored is None else stored

    def changes(self) -> DataFrame:
        """``alias, canonical, gone, valid_from`` of every change."""
        return self._read().where("valid_from is not null").drop("copy")

    def missing(self, alias_lines: DataFrame) -> list[int]:
        """Times of the copies in ``alias_lines`` taken after the latest one in the log, in order."""
        latest = F.coalesce(self._read().agg(F.max("copy")).scalar(), F.lit(-(1 << 63)))
        times = alias_lines.select(F.unix_micros("taken_at").alias("copy")).distinct()
        return [r.copy for r in times.where(F.col("copy") > latest).orderBy("copy").collect()]

    def take_in(self, alias_lines: DataFrame, copy: int) -> None:
        """Compare the copy taken at ``copy`` with the log and add what it changes.

        Writing a copy again replaces its partition.  A row without a time shows
        that the copy was taken in, even if it changed nothing.
        """
        lines = alias_lines.where(F.col("taken_at") == F.timestamp_micros(F.lit(copy)))
        known = self._read().where((F.col("copy") < copy) & F.col("valid_from").isNotNull())
        seen = self.spark.range(1, numPartitions=1).select(F.lit(""), F.lit(None), F.lit(False), F.lit(None).cast("timestamp"))
        (alias_file_changes(lines, intervals_of(known)).unionAll(seen)
         .write.mode("overwrite").parquet(os.path.join(self.path, f"copy={copy}")))
