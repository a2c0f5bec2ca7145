"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

import os

from rollcall.jobs import batch


def test_estimates_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    exact = {}
    for r in batch.daily_committers(spark, root).collect():
        exact[r.window_start] = exact.get(r.window_start, 0) + 1
    est = {r.window_start: r.est_active for r in batch.approx_daily_active_count(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[w] - exact[w]) <= 0.05 * exact[w] for w in exact)

    counts = {r.name: r.n_lines for r in batch.author_line_counts(spark, root).collect()}
    total = sum(counts.values())
    top = batch.approx_top_committers(spark, root, k=5).collect()
    assert [r.rank for r in top] == list(range(1, min(5, len(counts)) + 1))
    for r in top:
        assert abs(r.approx_lines - counts[r.name]) <= 0.001 * total
    kth = sorted(counts.values(), reverse=True)[min(5, len(counts)) - 1]
    must = {n for n, c in counts.items() if c > kth + 0.002 * total}
    assert must <= {r.name for r in top}


def test_lag_quantiles_rank_error(spark, data_dir):
    from pyspark.sql import functions as F
    root = os.path.join(data_dir, "sf0.001")
    frames = batch._commit_arrivals(spark, root).where(F.col("ts").isNotNull())
    lags = sorted((r.received_at - r.ts).total_seconds() for r in frames.collect())
    n = len(lags)
    for r in batch.approx_arrival_lag_quantiles(spark, root).collect():
        ranks = [i for i, v in enumerate(lags, 1) if abs(v - r.lag_seconds) < 1e-6]
        assert ranks and min(abs(k - r.quantile * n) for k in ranks) <= max(1.0, 0.001 * n) + 1
