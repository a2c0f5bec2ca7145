"""A small end-to-end history, worked out by hand, in batch and as a stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rollcall.jobs import batch
from tests.conftest import notification, write_tables

D = dt.datetime

# Made-up feed: seed roster Ann and Zed, alias bob -> Bo, UTC days.
FRAMES = [
    (1, D(2024, 1, 1, 9), D(2024, 1, 1, 9, 0, 1), "C1", notification("a1: fix - Ann\na2: docs - bob")),
    (2, D(2024, 1, 2, 0), D(2024, 1, 2, 0, 0, 1), "C1",
     notification("b1: add - Cy\nb2: Merge main - Ann")),
    # A copy of frame 2, delivered again later: it changes nothing.
    (2, D(2024, 1, 2, 0), D(2024, 1, 2, 1, 0, 0), "C1",
     notification("b1: add - Cy\nb2: Merge main - Ann")),
    (3, D(2024, 1, 4, 12), D(2024, 1, 4, 12, 0, 1), "C1", notification("c1: Merge main - Bo")),
    (4, D(2024, 1, 5, 23, 59, 59), D(2024, 1, 6, 0, 0, 1), "C1", notification("d1: fix - Bo")),
    (5, D(2024, 1, 3, 8), D(2024, 1, 3, 8, 0, 1), "C1", '{"text": "lunch?"}'),
    (6, None, D(2024, 1, 3, 9), None, None),
]
# A merge-only notification much later moves the stream's clock past day 5.
LATE_CLOCK = (7, D(2024, 1, 11, 12), D(2024, 1, 11, 12, 0, 1), "C1",
              notification("e1: Merge x - Bo"))
ALIASES = [(D(2023, 12, 31), 1, "bob -> Bo")]
SEED = ["Ann", "Zed", ""]

ABSENT = {
    D(2024, 1, 1): ["Zed"],
    D(2024, 1, 2): ["Ann", "Bo", "Zed"],
    D(2024, 1, 4): ["Ann", "Bo", "Cy", "Zed"],
    D(2024, 1, 5): ["Ann", "Cy", "Zed"],
}
ACTIVE = {D(2024, 1, 1): ["Ann", "Bo"], D(2024, 1, 2): ["Cy"], D(2024, 1, 5): ["Bo"]}


def label(day: dt.datetime) -> str:
    end_ms = int((day + dt.timedelta(days=1)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return f"Non-committers {day:%d-%m-%Y}-{end_ms}.info"


@pytest.fixture(scope="module")
def root(spark):
    import tempfile
    return write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), FRAMES, ALIASES, SEED)


def test_daily_committers(spark, root):
    got = sorted(map(tuple, batch.daily_committers(spark, root).collect()))
    assert got == sorted((d, n) for d, names in ACTIVE.items() for n in names)


def test_absentees(spark, root):
    got = sorted(map(tuple, batch.daily_non_committers(spark, root).collect()))
    assert got == sorted((d, n) for d, names in ABSENT.items() for n in names)


def test_roster_and_newcomers(spark, root):
    roster = dict(map(tuple, batch.cumulative_roster(spark, root).collect()))
    assert roster == {"Ann": None, "Zed": None, "Bo": D(2024, 1, 1), "Cy": D(2024, 1, 2)}
    new = dict(map(tuple, batch.new_committers(spark, root).collect()))
    assert new == {"Bo": D(2024, 1, 1), "Cy": D(2024, 1, 2)}


def test_daily_report(spark, root):
    got = sorted(map(tuple, batch.daily_report(spark, root).collect()))
    assert got == sorted((d, label(d), "\n".join(ABSENT[d])) for d in ABSENT)


def test_report_with_silent_days(spark, root):
    got = {r.window_start: r.body for r in batch.daily_report_with_silent(spark, root).collect()}
    assert got[D(2024, 1, 3)] == "Ann\nBo\nCy\nZed"
    assert len(got) == 5


def test_counts_law(spark, root):
    for r in batch.daily_activity_counts(spark, root).collect():
        assert r.n_absent == len(ABSENT[r.window_start])
        assert r.n_absent == r.n_roster - (r.n_active - r.n_new)
