"""Exact nearest vectors by inner product, one block of dimensions after another."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.vector_blocks import nearest, places_needed, usable_vectors

DIMENSIONS_A_STEP = 16
QUERIES_AT_ONCE = 64


def branch_and_bound(k: int):
    """A block search that keeps dimensions as columns.

    After each block of dimensions a candidate's score is known up to the
    product of what is left of both vectors' lengths.  Candidates that cannot
    reach the k best lower bounds any more are dropped, and the next dimensions
    are read for the others only.
    """
    def search(query_ids, queries, ids, vectors):
        columns = np.ascontiguousarray(vectors.T)
        width = len(columns)
        steps = range(0, width, DIMENSIONS_A_STEP)
        rest = lambda m: [np.sqrt((m[:, s + DIMENSIONS_A_STEP:] ** 2).sum(axis=1)) for s in steps]
        left, query_left = rest(vectors), rest(queries)
        found = []
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            group = queries[at:at + QUERIES_AT_ONCE]
            first = group[:, :DIMENSIONS_A_STEP] @ columns[:DIMENSIONS_A_STEP]
            for i, query in enumerate(group):
                alive, score = None, first[i]
                most = places_needed(k, ids, query_ids[at + i])
                for n, start in enumerate(steps):
                    if n:
                        block = columns[start:start + DIMENSIONS_A_STEP]
                        score = score + query[start:start + DIMENSIONS_A_STEP] @ (block if alive is None else block[:, alive])
                    room = query_left[n][at + i] * (left[n] if alive is None else left[n][alive])
                    if len(score) > most:
                        reached = np.partition(score - room, -most)[-most]
                        # Bounds are rounded; a candidate is dropped only when it is clearly below.
                        stays = np.flatnonzero(score + room >= reached - 1e-9 * (1 + abs(reached)))
                        if len(stays) < 0.7 * len(score) or n == len(steps) - 1:
                            alive, score = (stays if alive is None else alive[stays]), score[stays]
                chosen = np.arange(len(ids)) if alive is None else alive
                found.append((query_ids[at + i], ids[chosen], np.rint(score).astype(np.int64)))
        return found
    return search


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
                id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest inner products over components floor(scale * x).

    ``is_query`` is a condition on the column ``id``.  Returns (query_id, rank,
    vec_id, score), ties to the smaller id, never the query itself.  Vectors
    that are null or hold null or non-finite components take no part; shorter
    vectors count as filled with zeros.  With fewer than k candidates all are
    returned, and an empty table gives an empty result.  Rows that repeat an id
    are candidates of their own, but are searched for once.  Sums are exact up to 2^53.
    """
    rows = usable_vectors(vectors, id_column, vector).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return nearest(rows, is_query, k, "long", branch_and_bound(k))
