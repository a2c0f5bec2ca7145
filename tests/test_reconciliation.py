"""Absences on which the event-time and the arrival-time report disagree."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from rollcall.jobs.batch import report_reconciliation
from tests.conftest import notification, write_tables


def _at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def test_only_differences_become_rows(spark, scratch):
    """Made-up commits: Bob's of the 2nd arrives on the 3rd, Cid's has no timestamp."""
    frames = [
        (1, _at(1), _at(1), "c", notification("x: a - Ann\nx: b - Bob")),
        (2, _at(2), _at(2), "c", notification("x: a - Ann")),
        (3, _at(2), _at(3), "c", notification("x: a - Bob")),
        (3, _at(2), _at(3), "c", notification("x: a - Bob")),
        (4, _at(3), _at(3), "c", notification("x: a - Ann")),
        (5, None, _at(3), "c", notification("x: a - Cid")),
        (6, _at(4), _at(4), "c", notification("x: a - Bob", None)),
        (7, _at(4), _at(4), None, None),
    ]
    root = write_tables(spark, os.path.join(scratch, "tables"), frames, roster_lines=["Zed", "Zed", " "])
    found = report_reconciliation(spark, root)
    assert found.columns == ["window_start", "name", "in_event_time", "in_arrival_time"]
    rows = sorted((r.window_start.day, r.name, r.in_event_time, r.in_arrival_time) for r in found.collect())
    assert rows == [(2, "Bob", False, True), (3, "Bob", True, False), (4, "Cid", False, True)]


def test_people_are_matched_rather_than_absences(spark, scratch):
    """Absences are people times days; only those that differ may leave a person's row."""
    root = write_tables(spark, os.path.join(scratch, "tables"), [(1, _at(1), _at(1), "c", notification("x: a - Ann"))])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        report_reconciliation(spark, root).explain("simple")
    plan = out.getvalue()
    assert plan.count("Generate explode") == 1
    assert "hashpartitioning(window_start" not in plan
