"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every rollcall job assumes.  UTC makes day windows and labels
#: independent of the machine; AQE lets Spark re-plan joins and coalesce
#: partitions from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A payload may repeat a key; the last one counts, as in most JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "rollcall",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a SparkSession with rollcall's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, reports or stream checkpoints put
    them below this folder, which must be visible to every executor.  The
    setting is read from the session.  Only a local session without one gets
    a fresh local folder; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "the whole cluster before running jobs that write output")
        # A local session runs on one machine: a fresh local folder is shared by all.
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below :func:`shared_dir`."""
    return os.path.join(shared_dir(spark), "rollcall", f"{job}-{uuid.uuid4().hex}")


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC and a shared folder.

    Window starts are UTC instants; with the session zone at UTC they also
    read and print as UTC wall times.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    shared_dir(spark)
