"""The message source as the monitor sees it, and two generic scans over it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def message_scan(frames: DataFrame) -> DataFrame:
    """Every landed row with a text, copies included: ``msg_id, ts, raw``."""
    return frames.where(F.col("raw").isNotNull()).select("msg_id", "ts", "raw")


def filter_map(messages: DataFrame, handler: Callable[[Column], Column],
               value: str = "value") -> DataFrame:
    """Apply ``handler`` to ``raw``; keep the rows where it yields a value.

    The handler maps the ``raw`` column to a column expression, so it runs in
    the JVM like any other projection; returning null drops the row.
    """
    return (messages.select("msg_id", handler(F.col("raw")).alias(value))
            .where(F.col(value).isNotNull()))


def inferred_fields(messages: DataFrame) -> DataFrame:
    """The top-level fields of all JSON objects in ``messages.raw``, with inferred types.

    One row per field: its type, merged over all values, and the number of
    messages that hold it with a value other than null.  Field names are
    compared exactly.  Texts that are not JSON objects add nothing.
    """
    parsed = messages.select(F.try_parse_json("raw").alias("_message"))
    fields = parsed.lateralJoin(messages.sparkSession.tvf.variant_explode(F.col("_message").outer()))
    return (fields.where(F.col("key").isNotNull() & ~F.is_variant_null("value"))
            .groupBy(F.col("key").alias("field"))
            .agg(F.schema_of_variant_agg("value").alias("data_type"), F.count(F.lit(1)).alias("n_messages")))
