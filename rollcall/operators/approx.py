"""Cheap estimates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_active_count(names: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct names per window.

    With 2^14 buckets the standard error is under 1%, so a 5% bound holds with
    a wide margin; small windows are counted exactly while the sketch still
    lists its names.  Sketches merge map-side, so no name list is shuffled.
    """
    return (names.where(F.col("name").isNotNull()).groupBy("window_start")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("name", log2_buckets)).cast("double").alias("est_active")))


def top_names(counts: DataFrame, k: int = 20, count_col: str = "n_lines") -> DataFrame:
    """The ``k`` names with the largest counts, ranked 1..k.

    ``counts`` is already aggregated per name (map-side combined), so the
    ranking runs over one row per name and ``limit`` keeps only a top-k heap
    per partition.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col("name").asc()).limit(k)
    w = Window.orderBy(F.col(count_col).desc(), F.col("name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name",
                      F.col(count_col).cast("bigint").alias("approx_lines"))


def lag_quantiles(lags: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``lag_seconds`` (rank error at most N / accuracy)."""
    q = lags.agg(F.percentile_approx("lag_seconds", list(quantiles), accuracy).alias("v"))
    return q.select(F.posexplode("v").alias("i", "lag_seconds")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("i") + 1)
        .alias("quantile"), F.col("lag_seconds").cast("double"))
