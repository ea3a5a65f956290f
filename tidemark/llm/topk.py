"""Exact top-k search by inner product over integer vectors.

Vectors are compared through the means and deviations of their segments.  For a segment of n places,
the product of two vectors is at most ``n * (mean * mean + deviation * deviation)``; summed over
segments this bounds the score from above, as it bounds their distance from below.  A few long
segments rule out most candidates, more and shorter ones most of the rest, and only what is left is
scored exactly.  No candidate that could be among the best is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_GROUP = 32_768
CANDIDATE_GROUP = 8192
#: So many queries meet so many rows at a time; the first step is smaller, since nothing is ruled out yet.
QUERIES, STEP, FIRST_STEP = 4096, 512, 64
LEVELS = (4, 16)
#: Scores stay exact in doubles below this.
_EXACT = float(1 << 52)


def quantize(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; null if the vector is null or holds a null or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _statistics(v: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of ``segments`` equal parts, scaled so that their product bounds the score."""
    parts = v.reshape(len(v), segments, -1)
    root = np.sqrt(parts.shape[2])
    return np.concatenate([parts.mean(2) * root, parts.std(2) * root], axis=1)


def _matrix(rows: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors, zero-padded to ``width``; of rows with equal ids the least vector counts."""
    if rows.id.duplicated().any():
        rows = rows.assign(key=[tuple(v) for v in rows.v]).sort_values(["id", "key"]).drop_duplicates("id")
    rows = rows.sort_values("id")
    big = max((int(np.abs(v).max()) for v in rows.v if len(v)), default=0)
    exact = big * big * width < _EXACT
    out = np.zeros((len(rows), width), float if exact else object)
    for i, v in enumerate(rows.v):
        out[i, :len(v)] = v if exact else v.tolist()
    return rows.id.to_numpy(np.int64), out


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], scores[rank < k]


def _products(a: np.ndarray, b: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """The product of every pair still ``alive``.  One matrix product for all is cheaper, unless few are left."""
    if 32 * np.count_nonzero(alive) > alive.size:
        return a @ b.T
    out = np.zeros(alive.shape)
    at = np.nonzero(alive)
    out[at] = np.einsum("ij,ij->i", a[at[0]], b[at[1]])
    return out


def _search(query_ids: np.ndarray, q: np.ndarray, row_ids: np.ndarray, r: np.ndarray, statistics: list[np.ndarray],
            k: int, step: int, first_step: int) -> tuple[np.ndarray, ...]:
    levels = [(_statistics(q, n), of_r) for n, of_r in zip(LEVELS, statistics, strict=True)]
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    least = np.full((len(q), 1), -np.inf)
    for begin in [0, *range(first_step, len(r), step)]:
        part = slice(begin, begin + step if begin else first_step)
        alive = query_ids[:, None] != row_ids[None, part]
        for of_q, of_r in levels:
            # Half a unit of room for rounding; scores are whole numbers.
            alive &= _products(of_q, of_r[part], alive) >= least - 0.5
        scores = _products(q, r[part], alive)
        at_q, at_r = np.nonzero(alive & (scores >= least))
        found = at_q, row_ids[part][at_r], scores[at_q, at_r]
        best = _best(*map(np.concatenate, zip(best, found, strict=True)), k)
        count = np.bincount(best[0], minlength=len(q))
        full = np.searchsorted(best[0], np.arange(len(q)), "right") - 1
        least[count == k, 0] = best[2][full[count == k]]
    return query_ids[best[0]], best[1], best[2].astype(np.int64)


def search_block(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], k: int,
                 step: int = STEP, first_step: int = FIRST_STEP) -> tuple[np.ndarray, ...]:
    """The k best rows of a block for each query: (query ids, row ids, scores)."""
    (query_ids, q), (row_ids, r) = queries, rows
    if q.dtype == object or r.dtype == object:
        # Components so large that doubles would round: plain integers, without bounds.
        scores = q.astype(object) @ r.astype(object).T
        at = np.nonzero(query_ids[:, None] != row_ids[None, :])
        best = _best(at[0], row_ids[at[1]], np.clip(scores[at], -2**63, 2**63 - 1).astype(np.int64), k)
        return query_ids[best[0]], *best[1:]
    statistics = [_statistics(r, n) for n in LEVELS]
    parts = [_search(query_ids[i:i + QUERIES], q[i:i + QUERIES], row_ids, r, statistics, k, step, first_step) for i in range(0, len(q), QUERIES)]
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def top_k(vectors: DataFrame, queries: Column, k: int = 20, id: str = "vec_id", vector: str = "embedding",
          scale: int = 64) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each row where ``queries`` holds.

    Returns ``query_id, rank`` (from 1)``, vec_id, score``; ties go to the smaller id and a row never
    finds its own id.  Vectors that are null or hold a null or non-finite component, and rows without
    an id, take no part.  Rows that repeat an id count once, with the least of their vectors; shorter
    vectors count as ending in zeros.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), quantize(F.col(vector), scale).alias("v"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where("id is not null and v is not null")
    n, asking, widest = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    unit = max(LEVELS)
    width = -(-max(widest or 1, 1) // unit) * unit
    groups, blocks = -(-asking // QUERY_GROUP) or 1, -(-n // CANDIDATE_GROUP) or 1

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    spread = F.xxhash64("id")
    asked = rows.where("asks").select("id", "v", F.pmod(spread, F.lit(groups)).cast("int").alias("g"), each(blocks).alias("b"))
    found = rows.select("id", "v", F.pmod(spread, F.lit(blocks)).cast("int").alias("b"), each(groups).alias("g"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        columns = search_block(_matrix(left, width), _matrix(right, width), k) if len(left) and len(right) else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)), dtype=np.int64)

    partial = asked.groupBy("g", "b").cogroup(found.groupBy("g", "b")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score").cast("decimal(20,0)")).alias("s"), "vec_id", "score"))), 1, k)
    return (partial.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"))
