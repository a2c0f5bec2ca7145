"""Absences per person and repaired notifications, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from rollcall.functions.repair import complete_part, recovered_texts
from rollcall.functions.text import WS
from rollcall.jobs import batch
from rollcall.operators.persons import linked_groups
from tests.conftest import notification, write_tables

D = dt.datetime


def _expected_absences(spark, root: str) -> list[tuple]:
    sightings = batch.attachment_authors(spark, root).collect()
    aliases = [(r.alias.strip(WS), r.canonical.strip(WS)) for r in batch.alias_last_wins(spark, root).collect()]
    seed = [r.name.strip(WS) for r in batch.roster_scan(spark, root).collect()]
    frames = Counter(author for _, author in {(r.msg_id, r.author) for r in sightings if r.author})
    spellings = {*frames, *seed, *(s for pair in aliases for s in pair)} - {""}
    fold = lambda s: unicodedata.normalize("NFC", s).lower()
    leader = {fold(s): fold(s) for s in spellings}

    def find(key):
        while leader[key] != key:
            key = leader[key]
        return key
    for a, b in aliases:
        if a and b:
            leader[find(fold(a))] = find(fold(b))
    members = defaultdict(list)
    for s in spellings:
        members[find(fold(s))].append(s)
    day = lambda ts: dt.datetime.combine(ts.date(), dt.time())
    windows = sorted({day(r.ts) for r in sightings if r.ts})
    active = defaultdict(set)
    for r in sightings:
        if r.ts and r.author:
            active[find(fold(r.author))].add(day(r.ts))
    seeded = {find(fold(s)) for s in seed}
    return sorted((w, min(members[p], key=lambda s: (-frames[s], s))) for p in members for w in windows
                  if w not in active[p] and (p in seeded or any(a < w for a in active[p])))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_person_absences_equal_plain_python(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    expected = _expected_absences(spark, root)
    assert expected and sorted(tuple(r) for r in batch.person_absence_report(spark, root).collect()) == expected


def test_long_chains_and_cycles_are_one_group(spark):
    chain = [(f"k{i:02}", f"k{i + 1:02}") for i in range(40)]
    links = spark.createDataFrame([*chain[::-1], ("x", "y"), ("y", "x"), ("z", "z")], "a string, b string")
    assert {tuple(r) for r in linked_groups(links).collect()} == {
        *((f"k{i:02}", "k00") for i in range(41)), ("x", "x"), ("y", "x"), ("z", "z")}


def test_every_cut_of_a_notification_is_repaired():
    # A made-up notification; every beginning of it is read.
    whole = json.dumps({"id": -1.5e3, "ok": [True, None, False], "message": {"attachments": [{"text": "x - No\n"}]}, "a\\": "\\\" é😀",
                        "attachments": [{"text": "x: one - Ann\ny: two - Bo"}, {"n": 1, "text": "z: \\new - Cy\n"}, {"text": 7}]})
    texts = ["x: one - Ann\ny: two - Bo", "z: \\new - Cy\n"]
    for cut in range(1, len(whole)):
        part = whole[:cut]
        assert complete_part(part) is not None, part
        lines = [line for t in recovered_texts(part) for line in t.split("\n") if line]
        ends = {"x: one - Ann": 'Ann\\n', "y: two - Bo": 'Bo"', "z: \\new - Cy": 'Cy\\n'}
        assert lines == [line for t in texts for line in t.split("\n") if line and ends[line] in part], part
        assert recovered_texts("]" + part) == []


def test_misshapen_notifications(spark, scratch):
    # Made-up frames; all hold the words that mark a commit notification.
    note = lambda attachments: json.dumps({"username": "github", "text": "new commit", "attachments": attachments})
    raws = [f"[{note({'text': 'a - Ann'})}, 3, {notification('b - Bo', 'c - Bo')}", note({"text": "merge - Cy"}), note("d - Di"),
            note([{"text": "e - Eve"}]), note({"text": "f - Fay\r\ng - Gus"})[:-4], note([{"text": "h - Hal"}]) + "x", "[" * 5000 + note([])]
    root = write_tables(spark, scratch, [(i, None, D(2024, 1, 9), "c", raw) for i, raw in enumerate(raws) for _ in range(2)])
    assert sorted(tuple(r) for r in batch.frame_repair(spark, root).collect()) == [(0, None, "Ann"), (0, None, "Bo"), (4, None, "Fay")]
