"""Readers for the alias and roster text files.

People edit these files on all kinds of machines, so a line ends at LF, CR LF or
a lone CR, and at nothing else.  Files are read in splits like any other text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.sources.tables import ROSTER_LINES_SCHEMA


def read_alias_file(spark: SparkSession, path: str) -> DataFrame:
    """``(taken_at, line_no, line)`` for every line of the alias file(s) at ``path``.

    A missing path is an error.  ``taken_at`` is the file's modification time and
    ``line_no`` ascends in file order, with gaps, so the rows can be used wherever
    landed copies of the alias file can.
    """
    split = ["taken_at", "file_path", "start"]
    lines = spark.read.text(path).select(
        F.col("_metadata.file_modification_time").alias("taken_at"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    # A line takes a byte or more, so counting on from twice a split's start keeps the splits apart.
    within = F.row_number().over(Window.partitionBy(*split).orderBy("at"))
    return lines.select("taken_at", (2 * F.col("start") + within).alias("line_no"), "line")


def read_roster_file(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """``line`` for every line of the roster text file(s) at ``path``; none when nothing is there.

    Give ``line_end="\\n"`` to read back a roster that was written as text by
    :func:`rollcall.sinks.roster.write_roster_text`: a name in it may hold a CR.
    """
    reader = spark.read.option("lineSep", line_end) if line_end else spark.read
    try:
        return reader.text(path).withColumnRenamed("value", "line")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ROSTER_LINES_SCHEMA)
