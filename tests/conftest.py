"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import json
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from rollcall.session import build_session
from rollcall.sources.tables import (
    ALIAS_LINES_SCHEMA, CHAT_FRAMES_SCHEMA, ROSTER_LINES_SCHEMA,
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "rollcall-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the odd copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def notification(*texts, username: str = "github") -> str:
    """A push notification frame holding the given attachment texts."""
    return json.dumps({"username": username, "text": "1 new commit",
                       "attachments": [{"text": t} for t in texts]})


def write_tables(spark, root: str, frames, alias_lines=(), roster_lines=()) -> str:
    """Write the three landed tables under ``root`` and return it."""
    spark.createDataFrame(list(frames), CHAT_FRAMES_SCHEMA) \
        .write.mode("overwrite").parquet(os.path.join(root, "chat_frames.parquet"))
    spark.createDataFrame(list(alias_lines), ALIAS_LINES_SCHEMA) \
        .write.mode("overwrite").parquet(os.path.join(root, "alias_lines.parquet"))
    spark.createDataFrame([(x,) for x in roster_lines], ROSTER_LINES_SCHEMA) \
        .write.mode("overwrite").parquet(os.path.join(root, "roster_lines.parquet"))
    return root
