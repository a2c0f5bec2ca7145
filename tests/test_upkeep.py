"""Jobs that look after the report: repositories per person, gaps in the feed, reports written again."""

from __future__ import annotations

import datetime as dt
import json
import os

from rollcall.jobs import batch
from tests.conftest import notification, write_tables

D = dt.datetime


def _push(text: str, author: str) -> str:
    """A made-up push notification with a headline."""
    return json.dumps({**json.loads(notification(f"x: fix - {author}")), "text": text})


def test_repositories_of_each_committer(spark, scratch):
    frames = [(1, D(2024, 1, 1), "[api:main] 1 new commit", "Ann"), (2, D(2024, 1, 3), "[api:dev] 1 new commit", "ann"),
              (3, None, "[web:main] 1 new commit", "Ann"), (4, D(2024, 1, 4), "[web] 1 new commit: x", "Ann"),
              (5, D(2024, 1, 5), "1 new commit", "Bo")]
    root = write_tables(spark, scratch, [(i, ts, D(2024, 1, 6), "C", _push(text, who)) for i, ts, text, who in frames],
                        [(D(2024, 1, 1), 1, "ann -> Ann")])
    got = sorted(tuple(r) for r in batch.committer_repo_spread(spark, root).collect())
    assert got == [("Ann", "api", D(2024, 1, 3)), ("Ann", "web", None)]


def test_each_team_reports_its_own_absentees(spark, scratch):
    frames = [(1, 1, "api", "Ann"), (2, 1, "web", "Bo"), (3, 2, "api", "bo"), (4, 3, "api", "Cy"), (5, 3, "web", ""),
              (6, 4, "API", "Cy"), (7, 4, "old", "Cy"), (7, 4, "old", "Cy")]
    root = write_tables(spark, scratch, [(i, D(2024, 1, day, 9), D(2024, 1, 6), "C", _push(f"[{repo}:main] 1 new commit", who))
                                         for i, day, repo, who in frames], [(D(2024, 1, 1), 1, "bo -> Bo")])
    teams = [("api", "core"), ("api", "core"), ("api", "all"), ("web", "all"), ("old", None), (None, "all")]
    spark.createDataFrame(teams, "repo string, team string").write.parquet(os.path.join(root, "repo_teams.parquet"))
    got = sorted(tuple(r) for r in batch.team_absence_report(spark, root).collect())
    day = lambda n: D(2024, 1, n)
    assert got == [("all", day(2), "Ann"), ("all", day(3), "Ann"), ("all", day(3), "Bo"),
                   ("core", day(2), "Ann"), ("core", day(3), "Ann"), ("core", day(3), "Bo")]


def test_unknown_spellings_are_matched_to_pushers(spark, scratch):
    frames = [("1 new commit by Ann", "ann.k"), ("1 new commit by ak ", "ann.k"), ("1 new commit by Bo", "ann.k"),
              ("2 new commits by Bo", "bo.b"), ("1 new commit by Al", "bo.b"), ("1 new commit by Bo", "Bo"),
              ("1 new commit", "cy"), ("1 new commit by  ", "cy"), ("1 new commit by Bo", "ak")]
    rows = [(i, None, D(2024, 1, 6), "C", _push(*frame)) for i, frame in enumerate(frames)]
    root = write_tables(spark, scratch, rows + rows[:3], [(D(2024, 1, 1), 1, "ak -> Ann")])
    got = sorted(tuple(r) for r in batch.alias_suggestions(spark, root).collect())
    assert got == [("ann.k", "Ann", 3, 2), ("bo.b", "Al", 2, 1)]


def test_longest_gap_of_each_day(spark, scratch):
    times = [D(2024, 1, 1, 8), D(2024, 1, 1, 8), D(2024, 1, 1, 8, 30), D(2024, 1, 1, 9), D(2024, 1, 3, 1), D(2024, 1, 3, 2),
             D(2024, 1, 4), D(2024, 1, 4, 0, 1)]
    root = write_tables(spark, scratch, [(i, None, t, None, None) for i, t in enumerate(times)])
    got = sorted(tuple(r) for r in batch.feed_outages(spark, root).collect())
    long_gap = (D(2024, 1, 1, 9), D(2024, 1, 3, 1))
    assert got == [(dt.date(2024, 1, 1), *long_gap), (dt.date(2024, 1, 2), *long_gap), (dt.date(2024, 1, 3), *long_gap),
                   (dt.date(2024, 1, 4), D(2024, 1, 4), D(2024, 1, 4, 0, 1))]
