"""Approximate nearest vectors from randomly rotated one-bit codes.

Every vector is coded once: turned into a longer space by a random rotation, of
which only the signs stay, packed into words.  Queries meet these codes, not the
vectors.  A code estimates an inner product and bounds the estimate's error, and
only vectors that may belong to the k nearest are fetched and scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.staging import staged
from rollcall.llm.vector_blocks import k_best, matrix, meeting_blocks, usable_vectors

#: Bits of a query's turned components; each bit is compared with the codes on its own.
QUERY_BITS = 4
#: Codes are short, so a task holds many; the more it sees, the fewer pairs stay possible.
QUERIES_A_BLOCK, CODES_A_BLOCK = 512, 131_072
PAIRS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("low", pa.float64()), ("high", pa.float64())])


def rotation(width: int, bits: int, seed: int = 7) -> np.ndarray:
    """Random orthonormal rows that turn ``width`` components into ``bits``, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, width)))
    return (q * np.sign(np.diag(r))).T


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and how well each code points along its vector."""
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    turned = (vectors / lengths[:, None]) @ turn
    aligned = np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, aligned


def encode_queries(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, ...]:
    """Turned vectors in steps of equal size: packed bit planes, lowest values, steps and lengths."""
    turned = vectors @ turn
    lowest = turned.min(axis=1)
    step = (turned.max(axis=1) - lowest) / (2 ** QUERY_BITS - 1)
    levels = np.rint((turned - lowest[:, None]) / step[:, None]).astype(np.uint8)
    planes = np.stack([np.packbits(levels >> b & 1, axis=1) for b in range(QUERY_BITS)], axis=1)
    return planes.reshape(len(vectors), -1), lowest, step, np.sqrt((vectors ** 2).sum(axis=1))


def _coded(rows: DataFrame, width: int, bits: int, code: str, numbers: tuple[str, ...], encoder) -> DataFrame:
    """(id, code, numbers) of every (id, vector) row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(width, bits)
        for batch in batches:
            if batch.num_rows:
                packed, *values = encoder(matrix(batch.column(1), width), turn)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([p.tobytes() for p in packed], pa.binary()),
                                                  *map(pa.array, values)], ["id", code, *numbers])
    return rows.select("id", "vector").mapInArrow(run, ", ".join(["id long", f"{code} binary", *(f"{n} double" for n in numbers)]))


def _words(column: pa.ChunkedArray, bits: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1, bits // 64)


def possible_pairs(k: int, confidence: float, bits: int):
    """A function from a block of queries and one of codes to the pairs that may be among the k nearest.

    ``low`` and ``high`` bound a pair's inner product.  The part of an estimate's
    error that comes from the signs and the part from the query's steps are
    independent; ``confidence`` counts their common standard deviations.
    """
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return PAIRS.empty_table()
        ids, codes = vectors["id"].to_numpy(), np.ascontiguousarray(_words(vectors["code"], bits)[:, 0].T)
        scale = vectors["length"].to_numpy() / vectors["aligned"].to_numpy()
        spread = np.maximum(1 - vectors["aligned"].to_numpy() ** 2, 0) / (bits - 1)
        ones = np.bitwise_count(codes).sum(axis=0, dtype=np.int64)
        found = []
        for query, planes, lowest, step, length in zip(queries["id"].to_numpy(), _words(queries["planes"], bits),
                                                       *(queries[c].to_numpy() for c in ("lowest", "step", "length"))):
            held, total = np.zeros(len(ids), np.int32), 0
            for plane in planes[::-1]:
                held += held
                for code_word, word in zip(codes, plane):
                    held += np.bitwise_count(code_word & word)
                total = 2 * total + int(np.bitwise_count(plane).sum())
            # Components where the code's bit is set, less the others.
            estimate = (lowest * (2 * ones - bits) + step * (2 * held - total)) / np.sqrt(bits) * scale
            error = confidence * scale * np.sqrt(length ** 2 * spread + step ** 2 / 12)
            others = np.flatnonzero(ids != query)
            low, high = (estimate - error)[others], (estimate + error)[others]
            if len(others) > k:
                stays = high >= np.partition(low, -k)[-k]
                others, low, high = others[stays], low[stays], high[stays]
            found.append((np.full(len(others), query), ids[others], low, high))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=PAIRS)
    return run


def approximate_top_k(vectors: DataFrame, is_query: Column, k: int = 20, confidence: float = 1.5, bits: int = 512,
                      id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest vectors found, by inner product in double precision.

    ``is_query`` is a condition on the column ``id``.  Returns (query_id, rank,
    vec_id, score), ties to the smaller id, never the query itself; scores are
    those of the original vectors.  Every row is coded and searched; a larger
    ``confidence`` rescores more candidates and misses fewer, and longer codes
    (``bits``, at least the vectors' width) leave fewer to rescore.  Vectors that are
    null, zero or hold null or non-finite components take no part; shorter ones
    count as filled with zeros.  With fewer than k candidates all are returned.
    Rows that repeat an id are candidates of their own, but are searched for once.
    """
    rows = usable_vectors(vectors, id_column, vector).where(F.exists("vector", lambda x: x != 0))
    n, n_queries, width = rows.agg(F.count("*"), F.count(F.when(is_query, 1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    bits = -(-max(bits, width) // 64) * 64
    codes = staged(_coded(rows, width, bits, "code", ("length", "aligned"), encode), "vector-codes")
    queries = rows.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    planes = _coded(queries, width, bits, "planes", ("lowest", "step", "length"), encode_queries)
    pairs = staged(meeting_blocks(planes, codes, n_queries, n, (QUERIES_A_BLOCK, CODES_A_BLOCK)).applyInArrow(
        possible_pairs(k, confidence, bits), "query_id long, vec_id long, low double, high double"), "vector-pairs")
    # What the k-th best lower bound over all blocks rules out need not be fetched.
    by_low = Window.partitionBy("query_id").orderBy(F.desc("low"))
    reached = (pairs.withColumn("place", F.row_number().over(by_low)).where(F.col("place") <= k)
               .groupBy("query_id").agg(F.min("low").alias("low"), F.count("*").alias("n")))
    chosen = (pairs.select("query_id", "vec_id", "high").join(reached, "query_id")
              .where((F.col("n") < k) | (F.col("high") >= F.col("low"))).select("query_id", "vec_id").distinct())
    product = F.aggregate(F.zip_with("vector", "query", lambda a, b: F.coalesce(a * b, F.lit(0.0))), F.lit(0.0), lambda total, x: total + x)
    # Pairs are small until they meet the vectors; few queries are then broadcast by Spark itself.
    scored = (chosen.join(rows.withColumnRenamed("id", "vec_id"), "vec_id")
              .join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), "query_id")
              .select("query_id", "vec_id", product.alias("score")))
    return k_best(scored, k)
