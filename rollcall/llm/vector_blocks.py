"""Compare a set of query vectors with all vectors, block by block."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block; a task holds one block of each side.
QUERIES_A_BLOCK, VECTORS_A_BLOCK = 4096, 16384


def usable_vectors(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """(id, vector as doubles) without null ids, null vectors and null, NaN or infinite components."""
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", component))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An array column as rows of ``width`` doubles; shorter vectors are filled with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(column.value_lengths(), dtype=np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten(), dtype=np.float64)
    return out


def places_needed(k: int, ids: np.ndarray, query: int) -> int:
    """How many of a block's best to keep, so that ``k`` are left without the rows of the query's own id."""
    return k + max(1, np.count_nonzero(ids == query))


def meeting_blocks(queries: DataFrame, candidates: DataFrame, n_queries: int, n: int, sizes: tuple[int, int] | None = None):
    """Both sides dealt by ``id`` into blocks of bounded size; each pair of blocks is one group of the result."""
    queries_a_block, candidates_a_block = sizes or (QUERIES_A_BLOCK, VECTORS_A_BLOCK)
    rows, columns = math.ceil(n_queries / queries_a_block) or 1, math.ceil(n / candidates_a_block) or 1
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = queries.withColumn("column", every(columns)).withColumn("row", block(rows))
    right = candidates.withColumn("row", every(rows)).withColumn("column", block(columns))
    return left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))


def nearest(candidates: DataFrame, is_query, k: int, score_type: str,
            search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple]]) -> DataFrame:
    """The ``k`` best candidates of every query: (query_id, rank, vec_id, score).

    ``candidates`` has (id, vector); rows for which ``is_query`` holds are also
    the queries.  An id is searched once, with the smallest of its vectors, and
    none of its rows is a result.  Both sides are dealt into blocks of bounded size, and
    ``search(query ids, queries, ids, vectors)`` returns (query_id, ids, scores)
    with at least the k best of one block, so each task holds two blocks and
    passes on k rows a query.
    """
    n, n_queries = candidates.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    queries = candidates.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    kind = pa.int64() if score_type == "long" else pa.float64()
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", kind)])

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return schema.empty_table()
        width = max(max(np.asarray(t["vector"].combine_chunks().value_lengths())) for t in (queries, vectors))
        found = search(queries["id"].to_numpy(), matrix(queries["vector"], width),
                       vectors["id"].to_numpy(), matrix(vectors["vector"], width))
        parts = []
        for query, ids, scores in found:
            others = ids != query
            ids, scores = ids[others], scores[others]
            best = np.lexsort((ids, -scores))[:k]
            parts.append((np.full(len(best), query), ids[best], scores[best]))
        return pa.table([np.concatenate(c) for c in zip(*parts)], schema=schema)

    return k_best(meeting_blocks(queries, candidates, n_queries, n).applyInArrow(
        run, f"query_id long, vec_id long, score {score_type}"), k)


def k_best(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of every query with their ranks, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
