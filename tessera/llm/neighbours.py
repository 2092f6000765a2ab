"""Exact nearest neighbours of many queries by a block matrix join.

Queries and candidates are cut into blocks, and each pair of blocks is one tile. Vectors
are rounded to int8, so a tile is one integer matrix product. Rounding errors are known per
vector and bound how far each product is from the true cosine; candidates that cannot reach
a query's k best are dropped without loss, and the rest are computed again in double
precision and kept in a heap for each query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of queries and of candidates, and candidates in one matrix product.
QUERY_BLOCK, CANDIDATE_BLOCK, STEP = 1024, 16384, 1024


def _quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 values of unit vectors, their scales, and the length of the rounding errors."""
    scales = np.abs(vectors).max(axis=1) / 127
    rounded = np.rint(vectors / scales[:, None]).astype(np.int8)
    return rounded, scales, np.linalg.norm(vectors - rounded * scales[:, None], axis=1)


def _cosine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1)))


def search_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest ``(query_id, id, cosine)`` of each query; ties go to smaller ids.

    Of candidates with equal vectors, only the ``k + 1`` with the smallest ids can matter.
    """
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1])))
    same = np.unique(whole.ravel(), return_inverse=True)[1]
    order = np.lexsort((same, ids))
    ids, vectors, same = ids[order], vectors[order], same[order]
    once = np.concatenate([[True], (ids[1:] != ids[:-1]) | (same[1:] != same[:-1])])
    ids, vectors, same = ids[once], vectors[once], same[once]
    groups = np.argsort(same, kind="stable")
    place = np.arange(len(ids)) - np.searchsorted(same[groups], same[groups])
    keep = np.sort(groups[place <= k])
    ids, vectors = ids[keep], vectors[keep]

    def unit(x: np.ndarray) -> np.ndarray:
        x = x / np.abs(x).max(axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    q, q_scale, q_error = _quantise(unit(queries))
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for a in range(0, len(ids), STEP):
        some = slice(a, a + STEP)
        c, c_scale, c_error = _quantise(unit(vectors[some]))
        # Sums of int8 products stay below 2**24 for up to 1040 dimensions: float32 is exact.
        kind = np.float32 if c.shape[1] <= 1040 else np.float64
        near = (q.astype(kind) @ c.astype(kind).T) * q_scale[:, None] * c_scale
        bound = q_error[:, None] * (1 + c_error) + c_error + 1e-6
        lower = near - bound
        floor = np.partition(lower, -min(k + 1, lower.shape[1]), axis=1)[:, -min(k + 1, lower.shape[1])]
        floor = np.maximum(floor, [h[0][0] if len(h) == k else -2 for h in heaps])
        rows, columns = np.nonzero(near + bound >= floor[:, None])
        for b in range(0, len(rows), 1 << 16):
            r, s = rows[b : b + (1 << 16)], columns[b : b + (1 << 16)] + a
            for i, j, score in zip(r.tolist(), ids[s].tolist(), _cosine(queries[r], vectors[s]).tolist()):
                if query_ids[i] != j:
                    (heapq.heappush if len(heaps[i]) < k else heapq.heappushpop)(heaps[i], (score, -j))
    return [(int(i), -j, score) for i, heap in zip(query_ids, heaps) for score, j in heap]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the largest cosine to each
    row for which ``is_query`` holds, of all rows with another id.

    Nearest first, ties to the smaller id; all candidates if there are fewer than ``k``.
    Vectors that are null, empty, zero, or hold null or non-finite components take no part,
    and only vectors of equal length are compared. Rows repeating an id and vector count
    once. Other columns are not read.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.where(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.size(vector_col).alias("length"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    total, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    n_query, n_candidate = (max(1, -(-n // size)) for n, size in ((queries, QUERY_BLOCK), (total, CANDIDATE_BLOCK)))

    def block(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.where("is_query").withColumn("query_block", block(n_query, 1)).withColumn("block", every(n_candidate))
    right = rows.withColumn("block", block(n_candidate, 2)).withColumn("query_block", every(n_query))
    keys = ["length", "query_block", "block"]

    def tile(q: pa.Table, c: pa.Table) -> pa.Table:
        out = []
        if q.num_rows and c.num_rows:
            (query_ids, queries), (ids, candidates) = ((t["id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)) for t in (q, c))
            out = search_tile(query_ids, queries, ids, candidates, k)
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 3, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    found = left.select(*keys, "id", "vector").groupBy(*keys).cogroup(right.select(*keys, "id", "vector").groupBy(*keys)).applyInArrow(tile, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
