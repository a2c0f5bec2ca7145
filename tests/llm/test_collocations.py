"""Collocations against phrases counted directly in SQL."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pytest

from rollcall.llm import collocations as module
from rollcall.llm.collocations import collocations

SQL = Path(module.__file__).with_name("collocations.sql").read_text()
SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def _rows(texts):
    return [(i, text, lang, "x", 0) for i, (text, lang) in enumerate(texts)]


def _random_texts(n: int = 300):
    rng = random.Random(4)
    words = ["Été", "river", "RIVER", "of", "the", "x\x00", "stone\xa0wall", "日本", "q" * 50]
    gaps = [" ", " ", " ", " ", "\t", "  ", ", ", ".", "\r\n", "\x0b", "?! "]
    text = lambda: "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))
    return [(text(), rng.choice(["en", "en", "en", "fr", None, "und", ""])) for _ in range(n)]


@pytest.mark.parametrize("block_words", [500, module.BLOCK_WORDS])
def test_equals_phrases_counted_directly(spark, monkeypatch, block_words):
    # The workers read the size from the function's own module, so the blocks are made here.
    monkeypatch.setattr(module, "BLOCK_WORDS", block_words)
    rows = _rows([*_random_texts(), (None, "en"), ("", None), ("a b c " * 3000, "en"), *[("same words again.", "de")] * 12])
    documents = spark.createDataFrame(rows, SCHEMA).toPandas()
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    con = duckdb.connect()
    con.register("documents", documents)
    expected = con.execute(SQL).fetchall()
    assert len(expected) > 50
    assert sorted((r.lang, r.rank, r.phrase, r.n, r.n_left, r.n_right, r.n_words, r.score) for r in got) == sorted(expected)


def test_empty_and_short_tables(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame(_rows([("one two", "en"), (None, None)]), SCHEMA)).collect() == []


def test_large_counts_are_exact(spark):
    row = spark.sql("select 9000000000000000 n, 9000000000000001 l, 9000000000000000 r")
    assert row.select(module._strength("n", "l", "r")).first()[0] == 10**6 * 9000000000000000 // 9000000000000001
