"""Evidence for absences, against plain Python over the decoded frames."""

from __future__ import annotations

import datetime as dt
import json
import os
import unicodedata

import pytest

from rollcall.functions.text import COMMIT_KEYWORDS, WS
from rollcall.jobs import batch
from tests.conftest import write_tables

D = dt.datetime


def _authors(payload: dict, merges: bool) -> list[str]:
    """Authors of a payload's merge lines, or of all other lines."""
    texts = [a.get("text") if isinstance(a, dict) else None for a in payload.get("attachments") or []]
    lines = [line for t in texts if isinstance(t, str) for line in t.replace("\r\n", "\n").split("\n")]
    kept = [line for line in lines if "-" in line and ("Merge" in line or "merge" in line) == merges]
    return [a for a in (line.rpartition("-")[2].strip(WS) for line in kept) if a]


def _fold(name: str) -> str:
    return unicodedata.normalize("NFC", name.strip(WS)).lower()


def _expected(spark, root: str) -> list[tuple]:
    absent = [(r.window_start, r.name) for r in batch.daily_non_committers(spark, root).collect()]
    aliases = {r.alias: r.canonical for r in batch.alias_last_wins(spark, root).collect()}
    found: dict[tuple, int] = {}
    for r in batch.commit_messages(spark, root).collect():
        try:
            payload = json.loads(r.raw)
        except ValueError:
            continue
        if r.ts is None or not isinstance(payload, dict) or not isinstance(payload.get("attachments") or [], list):
            continue
        day = dt.datetime.combine(r.ts.date(), dt.time())
        inner = payload.get("message")
        inner = inner if isinstance(inner, dict) and isinstance(inner.get("attachments"), list) else {}
        for kind, authors in (("merge", _authors(payload, True)), ("edited", _authors(inner, False)), ("counted", _authors(payload, False))):
            for name in (aliases.get(a, a) for a in authors):
                found[day, kind, name] = min(r.msg_id, found.get((day, kind, name), r.msg_id))
    out: dict[tuple, int] = {}
    by_fold: dict[tuple, list] = {}
    for (day, kind, name), msg_id in found.items():
        if kind == "counted" and name:
            by_fold.setdefault((day, _fold(name)), []).append((name, msg_id))
    for day, name in absent:
        for kind in ("merge", "edited"):
            if (day, kind, name) in found:
                out[day, name, kind] = found[day, kind, name]
        others = [i for other, i in by_fold.get((day, _fold(name)), []) if other != name]
        if others:
            out[day, name, "spelling"] = min(others)
    return sorted((*key, i) for key, i in out.items())


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_evidence_equals_plain_python(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    expected = _expected(spark, root)
    assert {row[2] for row in expected} == {"merge", "edited", "spelling"}
    assert sorted(tuple(r) for r in batch.absence_evidence(spark, root).collect()) == expected


def test_each_kind_of_sign(spark, scratch):
    # Made-up notifications.
    note = lambda *texts, **more: json.dumps({"username": "github", "text": "1 new commit", "attachments": [{"text": t} for t in texts], **more})
    edit = json.dumps({"username": "github", "text": "new commit", "message": {"attachments": [{"text": "x: a - Bo\nx: merge - Cy"}]}})
    assert all(word in edit for word in COMMIT_KEYWORDS)
    frames = [(3, 1, note("x: Merge a - Ann\nx: b -  cé ")), (2, 1, note("x: Merge a - Ann")), (4, 1, edit), (1, 2, edit), (5, 1, note("x: Merge - "))]
    root = write_tables(spark, scratch, [(i, D(2024, 1, day), D(2024, 1, 9), "c", raw) for i, day, raw in frames],
                        roster_lines=["Ann", "Bo", "Cy", " CÉ"])
    got = sorted(tuple(r) for r in batch.absence_evidence(spark, root).collect())
    assert got == [(D(2024, 1, 1), " CÉ", "spelling", 3), (D(2024, 1, 1), "Ann", "merge", 2), (D(2024, 1, 1), "Bo", "edited", 4)]
