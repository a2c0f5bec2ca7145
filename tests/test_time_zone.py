"""Results do not depend on the session time zone (DST changes included)."""

from __future__ import annotations

import os

import pytest

from rollcall.jobs import batch
from rollcall.jobs.duckdb_sql import ORACLES
from tests.compare import diff, duckdb_rows

JOBS = {
    "daily_report": batch.daily_report,
    "daily_report_with_silent": batch.daily_report_with_silent,
    "weekly_absence_report": batch.weekly_absence_report,
    "window_classification": batch.window_classification,
    "absentee_last_seen": batch.absentee_last_seen,
    "late_commit_frames": batch.late_commit_frames,
    "roster_as_of": batch.roster_as_of,
    "frame_quality_daily": batch.frame_quality_daily,
    "extraction_drop_counts": batch.extraction_drop_counts,
    "report_with_alias_history": batch.report_with_alias_history,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_in_another_zone(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = JOBS[name](spark, root)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    problem = diff([tuple(r) for r in df.collect()], duckdb_rows(ORACLES[name], root)[1])
    assert not problem, problem
