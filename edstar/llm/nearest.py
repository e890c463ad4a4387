"""Exact nearest vectors by inner product, as a block matrix join.

Queries and candidates are dealt into blocks, and every pair of blocks is one
tile of the product matrix. A tile first multiplies vectors rounded to 8-bit
integers; the rounding error has a known bound, so most pairs can be ruled out.
Only the survivors are computed in double precision. The best of each tile are
merged by heaps.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

FOUND = "query_id bigint, vec_id bigint, score double"
NAMES = ["query_id", "vec_id", "score"]
# Vectors of a query block and of a candidate block: what one task holds at a time.
QUERY_BLOCK, BLOCK = 1024, 8192
# Candidates multiplied at once, and pairs recomputed at once.
STRIPE, PAIRS = 1024, 1 << 16


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, v)`` of the vectors that can be compared: not null or zero, and finite throughout."""
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    values = table["v"].combine_chunks()
    values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
    return ids, values.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def rounded(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row as 8-bit integers times a step of its own."""
    step = np.abs(m).max(axis=1) / 127
    return np.rint(m / step[:, None]).astype(np.int8), step


def tile(queries: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray],
         k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest of ``others`` to each query, as (query, id, score)."""
    query_ids, q = queries
    ids, v = others
    # Sums of 8-bit products are exact in this type.
    exact = np.float32 if q.shape[1] * 127 * 127 < 1 << 24 else np.float64
    q_codes, q_step = rounded(q)
    q_size = np.abs(q_codes).sum(axis=1, dtype=np.float64) * q_step
    q_codes = q_codes.astype(exact)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    floor = np.full(len(query_ids), -np.inf)
    for first in range(0, len(ids), STRIPE):
        part, part_ids = v[first:first + STRIPE], ids[first:first + STRIPE]
        codes, step = rounded(part)
        about = (q_codes @ codes.astype(exact).T).astype(np.float64) * q_step[:, None] * step
        slack = (q_size[:, None] * step + q_step[:, None] * np.abs(part).sum(axis=1)) * 0.5000001
        about[query_ids[:, None] == part_ids] = -np.inf
        if len(part_ids) > k:
            low = np.partition(about - slack, len(part_ids) - k, axis=1)[:, len(part_ids) - k]
            limit = np.maximum(floor, low)
        else:
            limit = floor
        rows, cols = np.nonzero((about + slack >= limit[:, None]) & (about > -np.inf))
        scores = np.empty(len(rows))
        for i in range(0, len(rows), PAIRS):
            scores[i:i + PAIRS] = np.einsum("ij,ij->i", q[rows[i:i + PAIRS]], part[cols[i:i + PAIRS]])
        order = np.lexsort((part_ids[cols], -scores, rows))
        rows, cols, scores = rows[order], cols[order], scores[order]
        head = np.searchsorted(rows, np.arange(len(query_ids) + 1))
        for i in np.flatnonzero(np.diff(head)).tolist():
            best = slice(head[i], min(head[i] + k, head[i + 1]))
            found = zip((-scores[best]).tolist(), part_ids[cols[best]].tolist())
            heaps[i] = heapq.nsmallest(k, [*heaps[i], *found])
            if len(heaps[i]) == k:
                floor[i] = -heaps[i][-1][0]
    return [(query, other, -score) for query, heap in zip(query_ids.tolist(), heaps) for score, other in heap]


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query, nearest first.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` in double
    precision; equal scores go to the smaller id, and a query never finds its
    own id. Vectors that are null or zero, or hold null or non-finite
    components, take no part; only vectors of equal length are compared. With
    fewer than ``k`` candidates all are returned. Repeated rows count once.
    """
    asked = usable(queries, key, vector).distinct()
    others = usable(candidates, key, vector).distinct()
    n_asked, n_others = (max(1, -(-df.count() // size)) for df, size in ((asked, QUERY_BLOCK), (others, BLOCK)))
    deal = F.pmod(F.xxhash64("id"), F.lit(2 ** 31))
    left = asked.select("id", "v", F.size("v").alias("dim"), (deal % n_asked).alias("row"),
                        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_others - 1))).alias("col"))
    right = others.select("id", "v", F.size("v").alias("dim"), (deal % n_others).alias("col"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_asked - 1))).alias("row"))

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        rows = tile(matrix(a), matrix(b), k) if a.num_rows and b.num_rows else []
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=NAMES)

    tiles = left.groupBy("row", "col", "dim").cogroup(right.groupBy("row", "col", "dim")).applyInArrow(run, FOUND)
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tiles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
