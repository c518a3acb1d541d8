"""Whitening of vectors: uncorrelated components of variance 1, most important first.

Tasks add up their vectors and then their centred products; only sums of the size of one
vector, and of its square, are shuffled and reach the driver.  The components come from
``spectral`` and travel back to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.spectral import EPS, eigenvectors
from eodlake.sources.tables import read_table

COMPONENTS = 32


@dataclass(frozen=True)
class Fit:
    """Count and sums of the fitted vectors, and their components as columns with the variance along each."""

    n: int
    sums: list
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is neither NULL nor empty and has only finite components."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return vectors.filter((F.size(vector_col) > 0) & F.forall(vector_col, finite))


def vector_sums(vectors: DataFrame, vector_col: str) -> tuple[int, list]:
    """Number and sums of the vectors; whole numbers add up exactly.  Of several lengths the most frequent one counts."""
    kind = vectors.schema[vector_col].dataType.elementType.simpleString()
    kind = "bigint" if kind in ("tinyint", "smallint", "int", "bigint") else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, list] = {}
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                part = matrix(batch.column(0).filter(pa.array(sizes == size))).astype(np.int64 if kind == "bigint" else np.float64)
                n, sums = total.get(size, (0, 0))
                total[size] = n + len(part), sums + part.sum(axis=0)
        for size, (n, sums) in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([n], pa.int64()), pa.array([sums.tolist()])], names=["size", "n", "sums"])

    parts = vectors.select(vector_col).mapInArrow(add, f"size int, n bigint, sums array<{kind}>")
    places = parts.select("size", "n", F.posexplode("sums")).groupBy("size", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
    sizes = places.groupBy("size").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("sums"))
    best = sizes.orderBy(F.desc("n"), "size").first()
    return (0, []) if best is None else (best.n, [s.total for s in best.sums])


def covariance(vectors: DataFrame, vector_col: str, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance with divisor ``n`` of vectors that all have the length of ``mean``, which is taken off before multiplying."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = matrix(batch.column(0)) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(mean)), pa.int32()), pa.array(total.tolist())], names=["row", "sums"])

    parts = vectors.select(vector_col).mapInArrow(multiply, "row int, sums array<double>")
    cells = parts.select("row", F.posexplode("sums")).groupBy("row", "pos").agg(F.sum("col").alias("total"))
    found = np.zeros((len(mean), len(mean)))
    for cell in cells.collect():
        found[cell.row, cell.pos] = cell.total / n
    return (found + found.T) / 2


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding") -> Fit | None:
    """Fit on all usable vectors of the most frequent length; None without any."""
    rows = usable(vectors, vector_col)
    n, sums = vector_sums(rows, vector_col)
    if n == 0:
        return None
    mean = np.array([s / n for s in sums])
    spread = covariance(rows.filter(F.size(vector_col) == len(sums)), vector_col, n, mean)
    variances, components = eigenvectors(spread)
    return Fit(n, sums, variances, components, float(np.trace(spread)))


def whiten(vectors: DataFrame, fit: Fit | None, vector_col: str = "embedding", k: int = COMPONENTS) -> DataFrame:
    """Add ``whitened``, the first ``k`` components of each vector (all, if it has fewer), each with mean 0 and variance 1.

    Rows whose vector is NULL, empty, of another length than the fitted ones, or holds a NULL or
    non-finite entry go.  Components along which the fitted vectors do not vary are NULL.  A column
    of this name is replaced.
    """
    kept = usable(vectors.drop("whitened"), vector_col)
    if fit is None:
        return kept.limit(0).withColumn("whitened", F.lit(None).cast("array<double>"))
    kept = kept.filter(F.size(vector_col) == len(fit.sums))
    at = kept.columns.index(vector_col)
    mean, varies = fit.mean, fit.variances[:k] > len(fit.sums) * EPS * fit.total_variance
    scaled = fit.components[:, :k] / np.sqrt(np.where(varies, fit.variances[:k], 1.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (matrix(batch.column(at)) - mean) @ scaled
            entries = pa.array(found.ravel(), mask=np.tile(~varies, len(found)))
            ends = pa.array(np.arange(len(found) + 1) * len(varies), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, entries)], names=[*batch.schema.names, "whitened"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(project, f"{fields}, whitened array<double>")


def identity_error(whitened: DataFrame, fit: Fit) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most in one entry."""
    k = min(COMPONENTS, len(fit.sums))
    varies = int((fit.variances[:k] > len(fit.sums) * EPS * fit.total_variance).sum())
    if varies == 0:
        return 0.0
    seen = whitened.select(F.slice("whitened", 1, varies).alias("whitened"))
    return float(np.abs(covariance(seen, "whitened", fit.n, np.zeros(varies)) - np.eye(varies)).max())


def whitened_embeddings(spark, tables: str) -> DataFrame:
    """Every embedding in whitened components, one row for each, with the share of the variance they explain.

    Entries are first turned into ``floor(64 * c) + 1000000``; rows with an entry that no 64-bit number holds go.
    ``deviation`` is the squared distance to the mean, times the squared count; NULL beyond 64 bits.
    """
    rows = usable(read_table(spark, tables, "embeddings"), "embedding")
    whole = rows.select("vec_id", F.transform("embedding", lambda c: F.try_add(F.floor(64 * c.cast("double")), F.lit(1_000_000))).alias("x"))
    fit = fit_whitening(whole, "x")
    found = whiten(whole, fit, "x")
    if fit is None:
        n, deviation, explained, error = 0, F.lit(None).cast("bigint"), F.array().cast("array<double>"), 0.0
    else:
        n, error = fit.n, identity_error(found, fit)
        off = F.zip_with("x", F.lit(fit.sums), lambda x, s: F.try_subtract(F.try_multiply(F.lit(n).cast("bigint"), x), s))
        deviation = F.aggregate(off, F.lit(0).cast("bigint"), lambda total, o: F.try_add(total, F.try_multiply(o, o)))
        explained = F.lit((fit.variances / fit.total_variance if fit.total_variance > 0 else np.zeros(len(fit.sums))).tolist())
    spread = found.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return spread.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
