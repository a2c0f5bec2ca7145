"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import run_dir

#: Rows of a few numbers that every executor may hold at once; some 100 MB.
BROADCAST_ROWS = 3_000_000


def staged(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps read the written rows instead of computing them again, also
    after an executor is lost.
    """
    path = run_dir(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside_texts(ids: DataFrame) -> DataFrame:
    """``ids``, a written table of a few numbers a row, ready to be joined with whole texts.

    Up to ``BROADCAST_ROWS`` rows go to the texts, which then stay where they
    are read.  Of a longer table Spark moves both sides to their common key.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
