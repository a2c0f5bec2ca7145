"""The attendance forecast: its rows, its accuracy and that it never looks ahead."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rollcall.jobs import batch
from rollcall.operators.forecast import attendance_forecast
from rollcall.plans.report import build_activity
from rollcall.sources.tables import Inputs, read_inputs


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_forecast_beats_plain_habit(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    found = {(r.window_start, r.name): r for r in batch.attendance_forecast(spark, root).collect()}
    active = {(r.window_start, r.name) for r in batch.daily_committers(spark, root).collect()}
    windows = sorted(r.window_start for r in batch.daily_activity_counts(spark, root).collect())
    error = plain = 0.0
    expected = set()
    for r in batch.cumulative_roster(spark, root).collect():
        for at in range(14, len(windows)):
            if r.first_window is None or r.first_window < windows[at]:
                before = [(w, r.name) in active for w in windows[:at] if r.first_window is None or w >= r.first_window]
                key = windows[at], r.name
                expected.add(key)
                assert found[key].committed == (key in active) and 0 <= found[key].p_commit <= 1
                error += (found[key].p_commit - (key in active)) ** 2
                plain += (sum(before) / len(before) - (key in active)) ** 2
    assert found.keys() == expected and error < 0.93 * plain


def test_later_frames_change_nothing(spark, data_dir):
    inputs = read_inputs(spark, os.path.join(data_dir, "sf0.001"))
    cut = dt.datetime(2024, 4, 2)
    rows = []
    for frames in (inputs.frames, inputs.frames.where(F.col("ts") < F.lit(cut))):
        a = build_activity(Inputs(frames, inputs.alias_lines, inputs.roster_lines))
        found = attendance_forecast(a.folks, a.windows).where(F.col("window_start") < F.lit(cut))
        rows.append({(r.window_start, r.name): round(r.p_commit, 12) for r in found.collect()})
    assert rows[0] and rows[0] == rows[1]


def test_short_histories_give_no_rows(spark, data_dir):
    inputs = read_inputs(spark, os.path.join(data_dir, "sf0.001"))
    a = build_activity(Inputs(inputs.frames.where("ts < '2024-03-10'"), inputs.alias_lines, inputs.roster_lines))
    assert attendance_forecast(a.folks, a.windows).isEmpty()
