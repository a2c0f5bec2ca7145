"""Edge cases of the keyword gate, line splitting and author extraction."""

from __future__ import annotations

import pytest

from rollcall.functions.text import WS, clean_authors, java_trim, keyword_gate, line_authors_all, split_lines

GATE_CASES = [
    ("github 2 new commits attachments", True),     # substrings suffice, not JSON
    ("attachments new commit github", True),        # any order
    ("GitHub new commit attachments", False),       # case-sensitive
    ("github new commit", False),                   # all three required
    (None, False),
]

AUTHOR_CASES = [
    ("a1: fix - Ann", ["Ann"]),
    ("a - Ann\r\nb - Bo\nc - Ann\n", ["Ann", "Bo"]),
    ("a - Ann\rb - Bo", ["Bo"]),                    # a lone CR does not split
    ("re-run job - Ann", ["Ann"]),                  # last hyphen wins
    ("fix - Mary-Jo", ["Jo"]),
    ("follow-up", ["up"]),
    ("Merge branch - Ann", []),
    ("emergency fix - Ann", []),                    # contains "merge"
    ("MERGE it - Ann", ["Ann"]),
    ("no author", []),
    ("fix \u2013 Ann", []),  # an en dash is not a hyphen
    ("fix -\t Ann \t", ["Ann"]),
    ("fix - \u00a0Ann", ["\u00a0Ann"]),  # a no-break space is kept
    ("a - ann\nb - Ann", ["ann", "Ann"]),
    ("fix - ", []),                                 # an empty name is no author
    ("", []),
    ("x -\x00Bo\x1f", ["Bo"]),
    ("(and 3 more commits)", []),
    ("コミット - 山田\r", ["山田"]),
]


def test_keyword_gate(spark):
    df = spark.createDataFrame(GATE_CASES, "raw string, expected boolean")
    rows = df.select(keyword_gate("raw").alias("got"), "expected").collect()
    assert [r.got for r in rows] == [r.expected for r in rows]


@pytest.mark.parametrize("text,expected", AUTHOR_CASES)
def test_clean_authors(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(clean_authors("t")).first()[0]
    assert sorted(got) == sorted(expected)


def test_null_text_gives_null(spark):
    got = spark.createDataFrame([(None,)], "t string").select(clean_authors("t")).first()[0]
    assert got is None


def test_lines_end_at_lf_with_one_cr_before_it(spark):
    texts = ["a\r\r\nb\n\rc\r\n", "a\rb", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", split_lines("t"))
    assert [r[1] for r in sorted(rows.collect())] == [["a\r", "b", "\rc", ""], ["a\rb"], [""], None]


def test_all_line_authors_keep_repeats(spark):
    text = "a - Ann\nb - Ann\nMerge - Ann\nc - Bo"
    got = spark.createDataFrame([(text,)], "t string").select(line_authors_all("t")).first()[0]
    assert got == ["Ann", "Ann", "Bo"]


def test_java_trim_matches_python_rule(spark):
    samples = ["\t a \r", "\x00x\x20", " y ", "", "   "]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in samples], "s string")
           .select(java_trim("s")).collect()]
    assert got == [s.strip(WS) for s in samples]


def test_authors_against_brute_force(spark):
    """Random texts: the Spark columns agree with a plain Python reading of the rules."""
    import random

    rng = random.Random(7)
    pieces = ["fix", "Merge", "merge", "MERGE", "-", " - ", "\t", "\r", "\n", "\r\n", "Ann",
              "Bö", " ", "x-y", ""]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(300)]

    def expected(text):
        out = []
        for line in text.split("\n"):
            line = line[:-1] if line.endswith("\r") else line
            if "Merge" in line or "merge" in line or "-" not in line:
                continue
            author = line.rsplit("-", 1)[1].strip(WS)
            if author:
                out.append(author)
        return out

    rows = spark.createDataFrame([(t,) for t in texts], "t string") \
        .select("t", line_authors_all("t").alias("a")).collect()
    for r in rows:
        assert r.a == expected(r.t), repr(r.t)
