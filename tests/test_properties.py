"""Laws of the report, checked on generated histories."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollcall.jobs import batch
from tests.conftest import notification, write_tables

NAMES = ["Ann", "Bo", "Cy", "bob", "Dee", "Mary-Jo"]
BASE = dt.datetime(2024, 2, 1)

line = st.tuples(st.sampled_from(["fix", "Merge", "add"]), st.sampled_from(NAMES))
frame = st.tuples(st.integers(0, 6), st.lists(st.lists(line, max_size=3), max_size=2))


def _rows(frames, seed):
    rows = []
    for i, (day, attachments) in enumerate(frames):
        ts = BASE + dt.timedelta(days=day, hours=i % 24)
        texts = ["\n".join(f"c{j}: {verb} - {who}" for j, (verb, who) in enumerate(a))
                 for a in attachments]
        rows.append((i, ts, ts + dt.timedelta(seconds=1), "C1", notification(*texts)))
    rng = random.Random(seed)
    copies = [r for r in rows if rng.random() < 0.3]
    rows = rows + copies
    rng.shuffle(rows)
    return rows


def _run(spark, rows):
    # Made-up tables for the generated history.
    root = write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), rows,
                        [(BASE, 1, "bob -> Bo")], ["Ann", "Zed"])
    active = {tuple(r) for r in batch.daily_committers(spark, root).collect()}
    absent = {tuple(r) for r in batch.daily_non_committers(spark, root).collect()}
    roster = dict(map(tuple, batch.cumulative_roster(spark, root).collect()))
    counts = [tuple(r) for r in batch.daily_activity_counts(spark, root).collect()]
    return active, absent, roster, counts


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(frames=st.lists(frame, min_size=1, max_size=8), seed=st.integers(0, 100))
def test_report_laws(spark, frames, seed):
    rows = _rows(frames, seed)
    active, absent, roster, counts = _run(spark, rows)
    # Absent and active never overlap.
    assert not (active & absent)
    for w, name in absent:
        first = roster[name]
        assert first is None or first < w          # nobody absent in or before their first window
    # Each window: absent + (active - new) = roster known before the window.
    for w, n_active, n_new, n_roster, n_absent in counts:
        assert n_absent == n_roster - (n_active - n_new)
        assert n_absent == sum(1 for x in absent if x[0] == w)
    # Copies and order change nothing.
    again = _run(spark, list(reversed(rows)) + rows[:2])
    assert again[:3] == (active, absent, roster)
