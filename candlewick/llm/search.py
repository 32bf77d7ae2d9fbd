"""Exact top-k search by inner product with MaxScore pruning.

A dimension is a term, and its posting list holds the weight that each vector has
there. Candidates are dealt into shards and queries into blocks; each pair of them
is one group of a Spark job, so that memory is bounded at any size. In a group
every query sorts its terms by the most that they can add to a score. The terms
whose bounds together stay below the query's k-th best score so far are
non-essential: no vector can enter the result by them alone. The postings of the
essential terms are traversed, and the others are probed only for vectors that can
still compete. The best of all shards are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = 2048


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; missing components at the end are zero."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def _exact(queries: np.ndarray, postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both in floating point if no sum can leave its exact range, else as whole numbers of any size."""
    most = sum(int(q) * int(p) for q, p in zip(abs(queries).max(axis=0, initial=0), abs(postings).max(axis=1, initial=0)))
    kind = np.float64 if most < 1 << 53 else object
    return queries.astype(kind), postings.astype(kind)


class _Chunk:
    """Posting lists of some candidates, with the highest and lowest weight of each term."""

    def __init__(self, ids: np.ndarray, postings: np.ndarray) -> None:
        self.ids, self.postings = ids, postings
        self.high, self.low = postings.max(axis=1), postings.min(axis=1)


def max_score(query: np.ndarray, own: int, chunks: list[_Chunk], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates, best first, smaller ids first among equals."""
    best_ids, best = np.empty(0, np.int64), np.empty(0, query.dtype)
    for chunk in chunks:
        bounds = np.maximum(np.maximum(query * chunk.high, query * chunk.low), 0)
        order = np.argsort(bounds, kind="stable")
        reach = np.cumsum(bounds[order])
        least = best[-1] if len(best) == k else None
        cut = 0 if least is None else int(np.searchsorted(reach, least, side="left"))
        essential, others = order[cut:], order[:cut][::-1]
        score = query[essential] @ chunk.postings[essential]
        open_ = reach[cut - 1] if cut else 0
        alive = np.flatnonzero(chunk.ids != own) if least is None else np.flatnonzero((score + open_ >= least) & (chunk.ids != own))
        score = score[alive]
        for term in others:
            if not len(alive):
                break
            open_ = open_ - bounds[term]
            score = score + query[term] * chunk.postings[term, alive]
            compete = score + open_ >= least
            alive, score = alive[compete], score[compete]
        ids, scores = np.append(best_ids, chunk.ids[alive]), np.append(best, score)
        top = np.lexsort((ids, -scores))[:k]
        best_ids, best = ids[top], scores[top]
    return best_ids, best


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, shard_rows: int = 16_384, block_rows: int = 16_384
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both tables have a long ``id`` and a ``vector`` of whole numbers; vectors of
    unequal length are compared as if the shorter one went on with zeros. A
    candidate with the query's own id is skipped. Returns ``query_id``, ``rank``
    from 1, ``id`` and ``score``; equal scores go to the smaller id. Rows with a
    null id or vector take no part. Of query rows with the same id, the one with the
    smallest vector is asked; candidates with the same id are rows of their own. Scores
    must fit in 64 bits.
    """
    queries, candidates = (t.select("id", "vector").dropna() for t in (queries, candidates))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    shards = max(1, -(-candidates.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return rows.select("id", "vector", place.alias(own)).withColumn(other, every)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        width = max((int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (asked, held)), default=0)
        query, postings = _exact(_matrix(asked["vector"], width), _matrix(held["vector"], width).T)
        ids = held["id"].to_numpy()
        chunks = [_Chunk(ids[s : s + _CHUNK], np.ascontiguousarray(postings[:, s : s + _CHUNK])) for s in range(0, len(ids), _CHUNK)]
        found = [(own, *max_score(q, own, chunks, k)) for own, q in zip(asked["id"].to_numpy(), query)]
        return pa.table(
            {
                "query_id": pa.array([own for own, ids, _ in found for _ in ids], pa.int64()),
                "id": pa.array([i for _, ids, _ in found for i in ids], pa.int64()),
                "score": pa.array([int(s) for *_, scores in found for s in scores], pa.int64()),
            }
        )

    asked = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    held = dealt(candidates, "shard", shards, "block", blocks).groupBy("shard", "block")
    found = asked.cogroup(held).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
