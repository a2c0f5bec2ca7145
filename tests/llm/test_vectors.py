"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rollcall.llm.coded_search import approximate_top_k, encode, encode_queries, possible_pairs, rotation
from rollcall.llm.exact_search import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, rank string"


def _vectors(spark, monkeypatch):
    """600 vectors with ties, and rows that take no part; small blocks, so that several are merged."""
    monkeypatch.setattr("rollcall.llm.vector_blocks.VECTORS_A_BLOCK", 150)
    monkeypatch.setattr("rollcall.llm.vector_blocks.QUERIES_A_BLOCK", 20)
    monkeypatch.setattr("rollcall.llm.coded_search.CODES_A_BLOCK", 150)
    monkeypatch.setattr("rollcall.llm.coded_search.QUERIES_A_BLOCK", 20)
    rng = np.random.default_rng(1)
    data = (rng.standard_normal((600, 48)) + 2 * rng.standard_normal((6, 48))[np.arange(600) % 6]).astype(np.float32)
    data[300:310] = data[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(1000, None, "x"), (1020, [1.0, None], "x"), (1040, [float("nan")] * 48, "x"), (1060, [float("inf")] * 48, "x")]
    return data.astype(np.float64), spark.createDataFrame([*rows, *odd], SCHEMA)


def _best(scores, query, k):
    return [(i, scores[i]) for i in sorted((i for i in range(len(scores)) if i != query), key=lambda i: (-scores[i], i))[:k]]


def test_exact_search_equals_brute_force(spark, monkeypatch):
    data, vectors = _vectors(spark, monkeypatch)
    rows = exact_top_k(vectors, F.col("id") % 20 == 0, k=7).orderBy("query_id", "rank").collect()
    whole = np.floor(data * 64).astype(np.int64)
    expected = [(q, n, i, s) for q in range(0, 600, 20) for n, (i, s) in enumerate(_best(whole @ whole[q], q, 7), 1)]
    assert [tuple(r) for r in rows] == expected


def test_coded_search_finds_the_nearest(spark, monkeypatch):
    data, vectors = _vectors(spark, monkeypatch)
    rows = approximate_top_k(vectors, F.col("id") % 20 == 0, k=20).collect()
    assert len(rows) == 600
    true = {(q, i) for q in range(0, 600, 20) for i, _ in _best(data @ data[q], q, 20)}
    assert len(true & {(r.query_id, r.vec_id) for r in rows}) >= 0.95 * len(true)
    assert all(abs(r.score - data[r.query_id] @ data[r.vec_id]) < 1e-9 for r in rows)


def test_codes_bound_inner_products_and_leave_few_to_fetch():
    rng = np.random.default_rng(5)
    data, turn = rng.standard_normal((3000, 64)) * rng.uniform(0.5, 2, (3000, 1)), rotation(64, 1024)
    table = lambda names, ids, codes, *numbers: pa.table([pa.array(ids), pa.array([c.tobytes() for c in codes]), *map(pa.array, numbers)], names)
    queries = table(["id", "planes", "lowest", "step", "length"], np.arange(20), *encode_queries(data[:20], turn))
    codes = table(["id", "code", "length", "aligned"], np.arange(3000), *encode(data, turn))
    every = possible_pairs(3000, 1.9, 1024)(queries, codes)
    true = (data[every["query_id"].to_numpy()] * data[every["vec_id"].to_numpy()]).sum(axis=1)
    within = (every["low"].to_numpy() <= true) & (true <= every["high"].to_numpy())
    assert len(every) == 20 * 2999 and 0.92 < within.mean() < 0.97  # 94% of normally distributed errors
    assert len(possible_pairs(20, 1.9, 1024)(queries, codes)) < 0.1 * len(every)


def test_a_repeated_query_gets_k_other_neighbours(spark):
    data = np.random.default_rng(3).integers(-9, 9, (60, 16)).astype(float)
    data[0] *= 5
    vectors = spark.createDataFrame([(i, data[i].tolist(), "x") for i in [0] * 6 + list(range(1, 60))], SCHEMA)
    expected = [(n, i) for n, (i, _) in enumerate(_best(data @ data[0], 0, 4), 1)]
    for found in (exact_top_k(vectors, F.col("id") == 0, k=4), approximate_top_k(vectors, F.col("id") == 0, k=4, confidence=4)):
        assert [(r["rank"], r.vec_id) for r in found.orderBy("rank").collect()] == expected


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [2.0], "x"), (2, [0.0, 0.0], "x")], SCHEMA)
    every = F.col("id") % 20 == 0
    assert [tuple(r) for r in exact_top_k(few, every).collect()] == [(0, 1, 1, 8192), (0, 2, 2, 0)]
    assert [tuple(r) for r in approximate_top_k(few, every).collect()] == [(0, 1, 1, 2.0)]
    assert exact_top_k(few.limit(0), every).collect() == approximate_top_k(few.limit(0), every).collect() == []
