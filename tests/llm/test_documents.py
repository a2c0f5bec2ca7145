"""Operators over whole document tables, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rollcall.llm.components import connected_components
from rollcall.llm.line_runs import LineRuns, drop_shared_lines
from rollcall.llm.mixing import mix_sources, mixed_documents
from rollcall.llm.ngram_join import SKETCH, fewest_shared, ngram_components
from tests.llm.rows import LONG, SCHEMA, corpus, documents, words

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_shared_lines_stay_in_the_last_document(spark):
    got = {r.doc_id: r for r in drop_shared_lines(documents(spark, corpus())).collect()}
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(ASCII_LOWER)
    holders = defaultdict(set)
    for i, text, _ in corpus():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text, _ in corpus():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert got[20].n_dropped == 2 and got[26].n_dropped == 0 and got[20].n_words == "x"


def test_rows_with_one_id_lose_only_their_own_shared_lines(spark):
    odd = [(20, "a\nb\nc\nd", "d"), (None, f"{LONG}\nfirst", "d"), (None, f"second\n{LONG}", "d")]
    rows = drop_shared_lines(documents(spark, [*corpus(), *odd])).where("doc_id is null or doc_id = 20").collect()
    got = {(r.doc_id, r.text, r.n_dropped) for r in rows}
    assert got == {(20, "a\nb\nc\nd", 0), (20, f"{' '.join(words(20, 30))}\nshort", 2), (None, "first", 1), (None, "second", 1)}


def test_runs_are_compacted_and_keep_their_counts(spark):
    runs = LineRuns(fanout=2)
    for batch in range(4):
        runs.add(spark.createDataFrame([(7, 7, batch), (batch, batch, batch)], "hash long, check long, doc_id long"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert [tuple(r) for r in runs.shared(4).collect()] == [(7, 7, 4, 3)]


def _components(rows):
    sets = {}
    for i, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_ngram_groups_match_all_pairs(spark):
    rows = corpus()
    long_text = rows[8][1].split()
    rows += [(100 + k, " ".join(long_text[:300 - 12 * k]), "e") for k in range(12)]  # a chain of ever shorter texts
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(documents(spark, rows)).collect()}
    assert got == _components(rows)
    assert got[2][1] == 1 and got[8][1] == 7 and got[111][1] == 100


def test_split_families_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr("rollcall.llm.ngram_join.NGRAMS_TOGETHER", 500)
    rows = [(i, " ".join([*corpus()[0][1].split()[:100 - i], f"end{i}"]), "a") for i in range(25)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(documents(spark, rows)).collect()}
    assert got == _components(rows)


def test_links_at_the_edge_of_the_sketch_are_found(spark):
    rows = []
    for pair in range(60):  # the shorter text's set fits into a sketch, the longer one's does not
        size = (55, 60, 63, 110, 120, 127)[pair % 6]
        text = [f"{w}{pair}" for w in words(1000 + pair, size * 5 // 4 + 4)]
        rows += [(2 * pair, " ".join(text), "a"), (2 * pair + 1, " ".join(text[:size + 4]), "a")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(documents(spark, rows)).collect()}
    assert got == _components(rows)
    assert all(group == i - i % 2 for i, (_, group) in got.items())


def test_sketch_bound_is_exact_for_small_sets():
    assert [fewest_shared(n, 0.8) for n in (1, 5, 10, 50)] == [1, 4, 8, 40]
    # The partner of a set near the sketch's size may be larger than a sketch.
    assert fewest_shared(SKETCH - 1, 0.8) == fewest_shared(SKETCH, 0.8) < 0.5 * SKETCH


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (5, 5), (None, 3)], "a long, b long")
    got = dict(map(tuple, connected_components(links).distinct().collect()))
    assert got == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


def test_sources_come_near_their_targets(spark):
    docs = documents(spark, [(i, " ".join(["w"] * (1 + i * 7 % 90)), "abc"[i % 3] if i % 50 else None) for i in range(600)])
    rows = mix_sources(docs).collect()
    total = sum(r.size for r in rows)
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        taken[r.source] += r.size * r.copies
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(total)
    assert all(abs(taken[s] - target[s]) <= 60 and target[s] <= 3 * size[s] + 1e-6 for s in target)
    level = {s: target[s] / w for s, w in zip(["a", "b", "c", None], (1, 2, 3, 1)) if target[s] < 3 * size[s] - 1e-6}
    assert max(level.values()) == pytest.approx(min(level.values()))
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs).collect()), key=str)
    assert mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_one_very_long_document_does_not_move_a_source_off_its_target(spark):
    short = {"a": [1 + i % 9 for i in range(3000)], "b": [1 + i % 3 for i in range(1250)]}
    lengths = [(s, n) for s in short for n in [10_000, *short[s]]]
    rows = mix_sources(documents(spark, [(i, "w " * n, s) for i, (s, n) in enumerate(lengths)]), weights=(1, 20)).collect()
    for source, part in (("a", 0.07), ("b", 2.85)):
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(part * own[0].source_size, rel=0.05)
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, abs=10)


def test_a_source_without_words_has_nothing_to_reach(spark):
    rows = mix_sources(documents(spark, [(1, None, "a"), (2, "", "a"), (3, "one two", "b")])).collect()
    assert {(r.doc_id, r.size, r.copies) for r in rows} == {(1, 0, 1), (2, 0, 1), (3, 2, 1)}


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (drop_shared_lines, ngram_components, mix_sources):
        assert operator(empty).collect() == []
    assert LONG
