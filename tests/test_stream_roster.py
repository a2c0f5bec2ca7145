"""The roster in stream state: restarts go on without repeating a name, and the monitor job resumes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Row
from rollcall.streaming.roster import FirstWindow
from tests.conftest import notification


def _frames(first: int, last: int):
    """Made-up commits: one person a day and Ann every day."""
    day = lambda n: dt.datetime(2024, 1, n, 12)
    return [(n, day(n), day(n), "c", notification(f"x: a - Ann\nx: b - dev {n % 5}")) for n in range(first, last + 1)]


class _Known:
    """The state of one name."""

    def __init__(self) -> None:
        self.value = None

    def exists(self) -> bool:
        return self.value is not None

    def update(self, value: tuple) -> None:
        self.value = value


def test_a_name_passes_once_with_its_earliest_window():
    """Windows that close together come in any order; names are handled as plain rows."""
    day = lambda n: dt.datetime(2024, 1, n)
    names = FirstWindow()
    names.known = _Known()
    windows = lambda *days: iter([Row(name="Ann", window_start=day(n)) for n in days])
    assert list(names.handleInputRows(("Ann",), windows(3, 2, 5), None)) == [Row(name="Ann", first_window=day(2))]
    assert list(names.handleInputRows(("Ann",), windows(6), None)) == []
