"""The decorator every job carries."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import prepare


def job(fn):
    """Mark ``fn(spark, root, ...)`` as a job: prepare the session, then run it."""
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        prepare(spark)
        return fn(spark, root, *args, **kwargs)
    return run
