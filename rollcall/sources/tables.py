"""Fixed-schema readers for the landed Parquet tables.

Schemas are declared, never inferred: a scan reads only the columns a plan
uses, and a drifting file fails loudly instead of changing types.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: One row per frame as landed from the chat socket, in arrival order.
CHAT_FRAMES_SCHEMA = ("msg_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, "
                      "channel STRING, raw STRING")
#: Copies of the alias file; ``line_no`` ascending is file order.
ALIAS_LINES_SCHEMA = "taken_at TIMESTAMP, line_no BIGINT, line STRING"
#: The initial roster file, one row per line.
ROSTER_LINES_SCHEMA = "line STRING"
#: Which team owns which repository; a null team is none.
REPO_TEAMS_SCHEMA = "repo STRING, team STRING"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet.

    Any other failure is raised: a table that cannot be read is not an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_chat_frames(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CHAT_FRAMES_SCHEMA).parquet(table_path(root, "chat_frames"))


def read_alias_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ALIAS_LINES_SCHEMA).parquet(table_path(root, "alias_lines"))


def read_roster_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ROSTER_LINES_SCHEMA).parquet(table_path(root, "roster_lines"))


def read_repo_teams(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REPO_TEAMS_SCHEMA).parquet(table_path(root, "repo_teams"))


@dataclass(frozen=True)
class Inputs:
    """The three inputs of the absence report."""

    frames: DataFrame
    alias_lines: DataFrame
    roster_lines: DataFrame


def read_inputs(spark: SparkSession, root: str) -> Inputs:
    return Inputs(read_chat_frames(spark, root), read_alias_lines(spark, root),
                  read_roster_lines(spark, root))
