"""Small document tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

LONG = "this line is shared by many documents of the test corpus"
SCHEMA = "doc_id long, text string, source string, n_words string"


def documents(spark, rows):
    """A table of (doc_id, text, source) with an extra column whose name clashes with results."""
    return spark.createDataFrame([(i, t, s, "x") for i, t, s in rows], SCHEMA)


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeéfgh") for _ in range(5)) for _ in range(n)]


def corpus() -> list[tuple]:
    """Copies, near copies, shared lines, nulls, empty and long texts."""
    base = words(1, 120)
    near = [*base[:60], "CHANGED", *base[61:]]
    rows = [(1, " ".join(base), "b"), (2, " ".join(base).upper().replace("É", "é"), "a"), (3, " ".join(near), None),
            (4, None, "a"), (5, "", "b"), (6, " \t\n ", "c"), (7, "one two", "c"), (8, "ONE\ttwo", "a"),
            (9, " ".join(words(2, 5000)), "b"), (10, " ".join(words(2, 5000)) + " end", "b")]
    rows += [(20 + i, f"{' '.join(words(20 + i, 30))}\n  {LONG.upper()} \n{LONG}\nshort", "d") for i in range(7)]
    return rows
