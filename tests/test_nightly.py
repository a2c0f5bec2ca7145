"""The nightly report: late commits withdraw absences, and runs continue where the last one ended."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rollcall.jobs.batch import daily_non_committers
from rollcall.jobs.nightly import nightly_report
from rollcall.plans.nightly import SCHEMAS, new_activity
from tests.conftest import notification, write_tables

UTC = dt.timezone.utc
DAY = dt.timedelta(days=1)


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def frame(msg_id: int, sent: dt.datetime | None, received: dt.datetime, *texts: str):
    return (msg_id, sent, received, "c", notification(*texts) if texts else None)


#: Made-up history: Bo's commit of the 2nd arrives on the 4th, Cy's of the 1st on the 5th.
FRAMES = [
    frame(1, at(1), at(1), "a: x - ann"),
    frame(2, at(2), at(2), "a: x - ann"),
    frame(3, at(3), at(3), "a: Merge x - ann"),
    frame(4, at(2), at(4), "a: x - Bo"),
    frame(4, at(2), at(5), "a: x - Bo"),
    frame(5, at(4), at(4), "a: x - ann"),
    frame(6, at(1), at(6), "a: x - Cy"),
    frame(7, at(7, 0), at(6, 23), "a: x - Bo"),
    frame(8, None, at(7), "a: x - Nobody"),
    frame(9, at(7), at(7)),
    frame(9, at(7), at(7, 13), "a: x - Never"),
]
ALIASES = [(at(1), 1, "ann -> Ann")]
ROSTER = ["Ann", "Bo", "Zed", ""]


@pytest.fixture()
def landed(spark, scratch):
    def write(until: dt.datetime) -> str:
        root = os.path.join(scratch, f"until-{until:%d-%H}")
        return write_tables(spark, root, [f for f in FRAMES if f[2] <= until], ALIASES, ROSTER)
    return write


def rows(df) -> set[tuple]:
    return {tuple(v.day if isinstance(v, (dt.date, dt.datetime)) else v for v in r) for r in df.collect()}


def test_an_empty_feed_reports_nothing(spark, landed):
    assert nightly_report(spark, landed(at(1) - DAY)).collect() == []


def test_new_activity_is_found_without_gathering_what_is_known(spark, capsys):
    known = [(at(1, 0), "Ann", at(1).date()), (at(2, 0), None, at(2).date()), (None, None, at(2).date())]
    today = [(at(2, 0), None, at(3).date()), (at(2, 0), "Ann", at(3).date()), (at(1, 0), "Ann", at(3).date())]
    new = new_activity(spark.createDataFrame(today, SCHEMAS["sighted"]), spark.createDataFrame(known, SCHEMAS["active"]), at(3).date())
    assert rows(new) == {(2, "Ann")}
    new.explain()
    assert "Broadcast" not in capsys.readouterr().out
