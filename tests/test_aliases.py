"""The alias file: line parsing, last-wins dictionary, lookup, chains, changes."""

from __future__ import annotations

import datetime as dt

import pytest

from rollcall.operators.identity import (
    alias_chains, alias_conflicts, alias_scan, latest_aliases, parse_alias_line, resolve,
    roster_line_issues, seed_names, snapshot_changes,
)

LINE_CASES = [
    (" ann ->  Ann ", ("ann", "Ann", True)),
    ("a->b->c", ("a", "b", True)),
    ("->b", ("", "b", True)),
    ("a-> ", ("a", "", True)),
    ("a->->c", ("a", "", True)),
    ("a->", (None, None, False)),
    ("a->->", (None, None, False)),
    ("no arrow", (None, None, False)),
    ("", (None, None, False)),
    ("a => b", (None, None, False)),
    ("# comment", (None, None, False)),
    ("\tx\t->\ty\r", ("x", "y", True)),
    ("\u00a0a -> b\u00a0", ("\u00a0a", "b\u00a0", True)),  # no-break spaces stay
]


@pytest.mark.parametrize("line,expected", LINE_CASES)
def test_parse_alias_line(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string") \
        .select(parse_alias_line("line").alias("p")).select("p.*").first()
    assert tuple(got) == expected


def _lines(spark, rows, taken_at=dt.datetime(2024, 1, 1)):
    return spark.createDataFrame([(taken_at, n, l) for n, l in rows],
                                 "taken_at timestamp, line_no bigint, line string")


def test_last_valid_line_wins_and_one_hop(spark):
    lines = _lines(spark, [(1, "a -> b"), (2, "a -> c"), (3, "c -> d"), (4, "a ->"), (5, "x -> ")])
    aliases = latest_aliases(alias_scan(lines))
    assert sorted(map(tuple, aliases.collect())) == [("a", "c"), ("c", "d"), ("x", "")]
    authors = spark.createDataFrame([("a",), ("c",), ("x",), ("z",), (None,)], "author string")
    got = sorted(map(tuple, resolve(authors, aliases).collect()), key=str)
    assert got == sorted([("a", "c"), ("c", "d"), ("x", None), ("z", "z"), (None, None)], key=str)


def test_conflicts(spark):
    lines = _lines(spark, [(1, "a -> b"), (2, "a -> c"), (3, "a -> b"), (4, "d -> e"), (5, "d -> e")])
    got = [tuple(r) for r in alias_conflicts(alias_scan(lines)).collect()]
    assert got == [("a", "b", ["c"], 3)]


def _walk(mapping, alias):
    """Brute-force walk for the chain test."""
    seen, cur, hops = [alias], alias, 0
    while cur in mapping and mapping[cur] != cur:
        nxt = mapping[cur]
        if nxt in seen:
            return (alias, None, None, True)
        seen.append(nxt)
        cur, hops = nxt, hops + 1
    return (alias, cur, hops, False)


def test_chains_against_brute_force(spark):
    mapping = {"a": "b", "b": "c", "c": "d", "x": "y", "y": "x", "s": "s", "p": "q", "q": "q",
               "m": "n", "n": "o", "o": "m", "k": "m"}
    aliases = spark.createDataFrame(list(mapping.items()), "alias string, canonical string")
    got = sorted(tuple(r) for r in alias_chains(aliases).collect())
    assert got == sorted(_walk(mapping, a) for a in mapping)


def test_snapshot_changes(spark):
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    rows = ([(t1, 1, "a -> A"), (t1, 2, "b -> B")] + [(t2, 1, "a -> A2"), (t2, 2, "c -> C")]
            + [(t3, 1, "a -> A2"), (t3, 2, "c -> C"), (t3, 3, "bad line")])
    lines = spark.createDataFrame(rows, "taken_at timestamp, line_no bigint, line string")
    got = sorted(tuple(r) for r in snapshot_changes(lines).collect())
    assert got == sorted([(t2, "a", "changed", "A", "A2"), (t2, "b", "removed", "B", None),
                          (t2, "c", "added", None, "C")])


def test_seed_and_roster_issues(spark):
    # A made-up roster file with blank, padded and repeated lines.
    lines = ["Ann", " Ann", "Ann", "\t", "", " \t ", "Bo", "Bo "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert sorted(r.name for r in seed_names(df).collect()) == [" Ann", "Ann", "Bo", "Bo "]
    issues = {r.line: (r.n_lines, r.blank, r.padded, r.repeated)
              for r in roster_line_issues(df).collect()}
    assert issues == {"Ann": (2, False, False, True), " Ann": (1, False, True, False),
                      "\t": (1, True, False, False), "": (1, True, False, False),
                      " \t ": (1, True, False, False), "Bo ": (1, False, True, False)}
