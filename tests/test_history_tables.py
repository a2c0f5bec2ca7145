"""Numbered report lines, spans of absence and the alias file's history, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from itertools import groupby

import pytest

from rollcall.jobs import batch
from rollcall.operators.frames import ids_between
from rollcall.operators.identity import alias_intervals
from rollcall.sources.tables import ALIAS_LINES_SCHEMA, read_alias_lines
from tests.conftest import notification, write_tables

D = dt.datetime
DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_lines_are_the_report_in_order(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    lines = sorted(tuple(r) for r in batch.report_lines(spark, root).collect())
    report = {(r.window_start, r.label): r.body for r in batch.daily_report(spark, root).collect() if r.body}
    bodies = {key: list(rows) for key, rows in groupby(lines, lambda r: r[:2])}
    assert {key: "\n".join(r[3] for r in rows) for key, rows in bodies.items()} == report
    assert all([r[2] for r in rows] == list(range(1, len(rows) + 1)) for rows in bodies.values())


@pytest.mark.parametrize("dataset", DATASETS)
def test_absence_by_range(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    roster = batch.cumulative_roster(spark, root).collect()
    active: dict = {}
    for r in batch.daily_committers(spark, root).collect():
        active.setdefault(r.window_start, set()).add(r.name)
    days = sorted(r.window_start for r in batch.daily_activity_counts(spark, root).collect())
    expected = []
    for i, first in enumerate(days):
        known = {r.name for r in roster if r.first_window is None or r.first_window < first}
        left = set(known)
        for last in days[i:]:
            left -= active.get(last, set())
            expected.append((first, last, len(known), len(left)))
    assert sorted(tuple(r) for r in batch.absence_by_range(spark, root).collect()) == expected


def test_spans_without_anybody_keep_their_rows(spark, scratch):
    merge = notification("x: Merge a - b")
    root = write_tables(spark, scratch, [(i, D(2024, 1, i), D(2024, 1, i), "c", merge) for i in (1, 2)])
    got = sorted((r.first_day.day, r.last_day.day, r.n_known, r.n_absent) for r in batch.absence_by_range(spark, root).collect())
    assert got == [(1, 1, 0, 0), (1, 2, 0, 0), (2, 2, 0, 0)]
    assert batch.absence_by_range(spark, write_tables(spark, scratch + "-none", [])).collect() == []


def _history(lines: list[tuple]) -> list[tuple]:
    """Intervals from every copy's own dictionary; lines hold (taken_at, line_no, alias, canonical)."""
    copies = sorted({t for t, *_ in lines})
    maps = [{a: c for t, _, a, c in sorted(lines, key=lambda x: x[:2]) if t == copy and a is not None} for copy in copies]
    found = []
    for alias in {a for m in maps for a in m}:
        for canonical, run in groupby(range(len(copies)), lambda i: maps[i].get(alias)):
            run = list(run)
            if canonical is not None:
                found.append((alias, canonical, copies[run[0]], copies[run[-1] + 1] if run[-1] + 1 < len(copies) else None))
    return sorted(found, key=str)


@pytest.mark.parametrize("dataset", [*DATASETS, "made up"])
def test_alias_history(spark, data_dir, scratch, dataset):
    root = os.path.join(data_dir, dataset)
    if dataset == "made up":
        copies = {1: ["a->x", "b->y", "->e", "c->"], 2: ["a->x", "b->z", "->e"], 3: ["b->y", "c-> "], 4: ["a->x", "b->y"], 5: ["#"], 6: ["a->x"]}
        root = write_tables(spark, scratch, [], [(D(2024, 1, day), i, line) for day, lines in copies.items() for i, line in enumerate(lines)])
    lines = read_alias_lines(spark, root)
    parsed = [(r.taken_at, r.line_no, r.alias, r.canonical) for r in batch.identity.alias_scan(lines).collect()]
    expected = _history(parsed)
    rows = lambda df: sorted((tuple(r) for r in df.select("alias", "canonical", "valid_from", "valid_to").collect()), key=str)
    assert rows(alias_intervals(lines)) == expected
    out = os.path.join(scratch, "log")
    assert rows(batch.alias_history(spark, root, out)) == expected
    assert rows(batch.alias_history(spark, root, out)) == expected


def test_stored_ids_are_read_by_range(spark, scratch):
    spark.range(1000).withColumnRenamed("id", "msg_id").write.parquet(scratch + "/ids")
    stored = ids_between(spark.read.parquet(scratch + "/ids"), 10, 20)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(msg_id,10)" in plan and "LessThanOrEqual(msg_id,20)" in plan
    assert stored.count() == 11 and ids_between(stored, None, None).count() == 0
