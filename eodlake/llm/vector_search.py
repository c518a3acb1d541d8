"""Exact top-k inner products by buckets of vectors of similar length.

Within a bucket the longest vector turns a query's current k-th best score into the
least cosine that could still win.  If that exceeds 1 the bucket is skipped.  If it
is high, the query's largest coordinates bound those of any winner, and only vectors
inside the bounds are multiplied out; if it is low, only vectors long enough are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.sources.tables import read_table

K = 10
# Queries sent to the tasks at a time; more take more passes over the vectors.
QUERY_BLOCK = 20_000
BUCKET_ROWS = 512
COORDINATES = 3
# Above this least cosine coordinates prune better than lengths.
USE_COORDINATES = 0.5


def whole_numbers(column: pa.Array, scale: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows with a usable vector, and their components as ``floor(scale * x)``."""
    rows, vectors = [], []
    for i, v in enumerate(column):
        if v.is_valid and len(v.values) and v.values.null_count == 0:
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(x).all():
                rows.append(i)
                vectors.append(np.floor(scale * x))
    return np.array(rows, np.int64), vectors


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products.  Sums that a double holds exactly take the fast way."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[-1]
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    whole = whole(queries) @ whole(vectors).T
    return np.clip(whole, -(2**63), 2**63 - 1).astype(np.int64)


class Best:
    """The k best ``(score, id)`` of one query so far; equal scores go to the smaller id."""

    def __init__(self, k: int):
        self.k, self.score, self.id = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        return float(self.score[-1]) if len(self.score) == self.k else -np.inf

    def add(self, score: np.ndarray, ids: np.ndarray) -> None:
        score, ids = np.concatenate([self.score, score]), np.concatenate([self.id, ids])
        order = np.lexsort((ids, -score))[: self.k]
        self.score, self.id = score[order], ids[order]


def _search_bucket(q: np.ndarray, q_length: float, own: int, best: Best, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
    """Offer every vector of a bucket, sorted by falling length, that could enter ``best``."""
    if not np.isinf(best.least) and q_length > 0 and best.least > 0:
        # A little slack keeps rounding from dropping a tie.
        cosine = best.least / (q_length * lengths[0]) * (1 - 1e-9) if lengths[0] > 0 else 2.0
        if cosine > 1:
            return
        if cosine >= USE_COORDINATES:
            keep = np.ones(len(ids), bool)
            spread = np.arccos(cosine)
            for f in np.argsort(-np.abs(q))[:COORDINATES]:
                angle = np.arccos(np.clip(q[f] / q_length, -1, 1))
                high = 1.0 if angle <= spread else np.cos(angle - spread)
                low = -1.0 if angle + spread >= np.pi else np.cos(angle + spread)
                keep &= (vectors[:, f] <= (high + 1e-9) * lengths) & (vectors[:, f] >= (low - 1e-9) * lengths)
        else:
            keep = lengths * q_length * (1 + 1e-9) >= best.least
        ids, vectors = ids[keep], vectors[keep]
    score = products(q[None, :], vectors)[0]
    fair = (ids != own) & (score >= best.least)
    best.add(score[fair], ids[fair])


def _search(batches: Iterator[pa.RecordBatch], queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int, scale: float) -> Iterator[pa.RecordBatch]:
    """Each task's own k best vectors for every query; ``queries``: ids and components by dimension."""
    found = {d: [Best(k) for _ in ids] for d, (ids, _) in queries.items()}
    for batch in batches:
        rows, vectors = whole_numbers(batch.column(1), scale)
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        sizes = np.array([len(v) for v in vectors])
        for d, (own, q) in queries.items():
            at = np.flatnonzero(sizes == d)
            if len(at) == 0:
                continue
            x = np.stack([vectors[i] for i in at])
            lengths = np.sqrt((x * x).sum(axis=1))
            order = np.argsort(-lengths, kind="stable")
            x, lengths, x_id = x[order], lengths[order], ids[rows[at[order]]]
            q_lengths = np.sqrt((q * q).sum(axis=1))
            for a in range(0, len(x), BUCKET_ROWS):
                bucket = slice(a, a + BUCKET_ROWS)
                for i, best in enumerate(found[d]):
                    _search_bucket(q[i], q_lengths[i], own[i], best, x_id[bucket], x[bucket], lengths[bucket])
    for d, (own, _) in queries.items():
        n = [len(b.id) for b in found[d]]
        if sum(n):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(own, n)),
                    pa.array(np.concatenate([b.id for b in found[d]])),
                    pa.array(np.concatenate([b.score for b in found[d]])),
                ],
                names=["query_id", "vec_id", "score"],
            )


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = K, scale: float = 1024.0, id_col: str = "vec_id", vector_col: str = "embedding", query_block: int = QUERY_BLOCK
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, as ``query_id, rank, vec_id, score``.

    Components are turned into ``floor(scale * x)`` first, so scores are exact integers, or the
    nearest 64-bit number where they are larger; equal scores rank by id, and a query never finds its own id.
    Vectors that are NULL, empty or hold a NULL or non-finite component take no part.  A query meets
    only vectors of its own dimension.

    ``query_block`` queries travel to the tasks at a time, so memory is bounded and
    more queries take more passes.
    """
    candidates = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).dropna()
    wanted = queries.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).dropna()
    blocks = int(wanted.count() // query_block) + 1
    found = None
    for b in range(blocks):
        rows = wanted.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).collect() if blocks > 1 else wanted.collect()
        at, usable = whole_numbers(pa.array([r.vector for r in rows], pa.list_(pa.float64())), scale)
        by_size: dict[int, list[int]] = {}
        for i, v in enumerate(usable):
            by_size.setdefault(len(v), []).append(i)
        block = {d: (np.array([rows[at[i]].id for i in x], np.int64), np.stack([usable[i] for i in x])) for d, x in by_size.items()}
        sent = vectors.sparkSession.sparkContext.broadcast(block)
        part = candidates.mapInArrow(lambda batches, sent=sent: _search(batches, sent.value, k, scale), "query_id long, vec_id long, score long")
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark, tables: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = read_table(spark, tables, "embeddings")
    return top_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
