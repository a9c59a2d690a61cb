"""Whitening of vectors along their principal components.

Spark adds up sums and centred products in one pass each; only these, whose size is set
by the number of dimensions, reach the driver. There the covariance is split by
spectral divide and conquer: the polar factor of the covariance less a shift tells the
directions of more variance than the shift from those of less. Both parts are split
again until single components are left. Their projection is then broadcast to all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatvault.llm.tables import saved

LARGEST = 2.0**40  # scaled entries from here on make a vector unusable
EPS = np.finfo(float).eps


def quantised(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vectors`` with ``embedding`` as whole numbers, so that sums over any number of them are exact.

    Each entry is multiplied by ``scale`` and rounded down. Vectors that are NULL, empty or hold
    a NULL, non-finite or huge entry (2**40 or more after scaling) are left out.
    """
    fits = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double") * scale) < LARGEST, F.lit(False)))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    return vectors.where(fits & (F.size("embedding") > 0)).withColumn("embedding", whole)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix by the QR form of the weighted Halley iteration."""
    x = a / np.linalg.norm(a)
    low = min(1.0, max(1 / np.linalg.norm(np.linalg.inv(x)), EPS**2))
    eye = np.eye(len(a))
    for _ in range(40):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))[0]
        step = q / r * x + (p - q / r) / np.sqrt(r) * both[: len(a)] @ both[len(a) :].T
        step = (step + step.T) / 2
        done = np.abs(step - x).max() < np.cbrt(EPS)  # convergence is cubic: the step after this one would change nothing
        x, low = step, min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if done:
            return x
    return x


def eigenvectors(v: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix as columns, in no particular order."""
    exact = 16 * EPS * np.linalg.norm(v)
    rng = np.random.default_rng(0)

    def split(a: np.ndarray) -> np.ndarray:
        n, diagonal = len(a), np.diag(a)
        if n == 1 or np.abs(a - np.diag(diagonal)).max() <= exact / 16:
            return np.eye(n)
        # The mean has eigenvalues on both sides; the median splits more evenly, but may miss.
        best, least = None, np.inf
        for shift in (np.median(diagonal), diagonal.mean(), *np.quantile(diagonal, (0.25, 0.75)), diagonal.mean() * (1 + 1e-9)):
            try:
                above = (np.eye(n) + polar_factor(a - shift * np.eye(n))) / 2
            except np.linalg.LinAlgError:  # the shift is an eigenvalue
                continue
            k = round(np.trace(above))
            if 0 < k < n:
                basis = np.linalg.qr(above @ rng.standard_normal((n, k)), mode="complete")[0]
                basis = np.linalg.qr(above @ basis[:, :k], mode="complete")[0]
                cross = np.abs(basis[:, k:].T @ a @ basis[:, :k]).max()
                if cross < least:
                    best, least = (basis, k), cross
                if cross <= exact:
                    break
        if best is None:
            return np.eye(n)  # equal eigenvalues: every basis will do
        basis, k = best
        parts = [part @ split(part.T @ a @ part) for part in (basis[:, :k], basis[:, k:])]
        return np.hstack(parts)

    return split((v + v.T) / 2)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _offsets(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exact: 64-bit where that holds it, else Python's integers."""
    wide = 2 * n * int(np.abs(x).max(initial=1)) >= 1 << 62
    return x.astype(object) * n - np.array(sums, object) if wide else x * n - np.array(sums, np.int64)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of the vectors of the most frequent length (ties: the greatest), and their sum in each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = _rows(batch.column(0).filter(pa.array(sizes == size)))
                known = found.setdefault(int(size), [0, 0])
                known[0] += len(part)
                known[1] += part.sum(axis=0).astype(object)
        rows = [{"size": s, "at": i, "n": n, "total": Decimal(int(t))} for s, (n, total) in found.items() for i, t in enumerate(total)]
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("size", pa.int32()), ("at", pa.int32()), ("n", pa.int64()), ("total", pa.decimal128(38, 0))])
    parts = vectors.select("embedding").mapInArrow(run, "size int, at int, n long, total decimal(38,0)")
    found = parts.groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total"))
    first = found.where("at = 0").orderBy(F.col("n").desc(), F.col("size").desc()).first()
    if first is None:
        return 0, []
    rows = found.where(F.col("size") == first["size"]).orderBy("at").collect()  # one row for each dimension
    return first["n"], [int(r["total"]) for r in rows]


def _covariance(vectors: DataFrame, n: int, sums: list[int] | None = None) -> np.ndarray:
    """Covariance with divisor ``n``; without ``sums`` the vectors are taken as centred."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            x = _rows(batch.column(0))
            x = x if sums is None else (_offsets(x, n, sums) / n).astype(float)
            total = total + x.T @ x
        total = np.atleast_2d(total)
        a, b = np.triu_indices(len(total))
        yield pa.record_batch([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total[a, b])], ["a", "b", "v"])

    parts = vectors.mapInArrow(run, "a int, b int, v double").groupBy("a", "b").agg(F.sum("v").alias("v"))
    size = len(sums) if sums is not None else len(vectors.first()[0])
    out = np.zeros((size, size))
    for a, b, v in parts.collect():  # one row for each pair of dimensions
        out[a, b] = out[b, a] = v / n
    return out


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 8) -> DataFrame:
    """Coordinates of ``vectors(vec_id, embedding)`` along their principal components, scaled to unit variance.

    ``embedding`` holds whole numbers, as ``quantised`` makes them. Returns for each vector and each
    of the first ``components`` (fewer if fewer have any variance): ``vec_id, component``
    (from 1, by falling variance), ``n`` (vectors), ``deviation`` (exact sum of ``(n*x - sum)**2``
    over the dimensions, a measure of how unusual the vector is), ``whitened``, ``explained``
    (share of the variance) and ``identity_error``: the largest entry by which the covariance of
    ``whitened``, measured over all vectors, differs from the identity.

    Vectors of another length than most are left out. Repeated rows count as often as they occur; no
    vectors, or none that differ, give no rows.
    """
    schema = (
        f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0),"
        " whitened double, explained double, identity_error double"
    )
    n, sums = _sums(vectors)
    same = vectors.where(F.size("embedding") == len(sums)).select("vec_id", "embedding")
    cov = _covariance(same.select("embedding"), n, sums) if n else np.zeros((0, 0))
    basis = eigenvectors(cov) if n else cov
    variance = np.einsum("ij,ij->j", basis, cov @ basis)
    order = np.argsort(-variance)[:components]
    order = order[variance[order] > len(cov) * EPS * np.trace(cov)] if n else order
    if not len(order):
        return spark.createDataFrame([], schema)
    project = basis[:, order] / np.sqrt(variance[order])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = _offsets(_rows(batch.column(1)), n, sums)
            if len(off) and len(sums) * int(np.abs(off).max()) ** 2 >= 1 << 63:
                off = off.astype(object)
            far = pa.array([Decimal(int(d)) for d in (off * off).sum(axis=1)], pa.decimal128(38, 0))
            white = (off / n).astype(float) @ project
            white = pa.ListArray.from_arrays(np.arange(0, white.size + 1, len(order), dtype=np.int32), white.ravel())
            yield pa.record_batch([batch.column(0), far, white], ["vec_id", "deviation", "whitened"])

    ddl = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    white = saved(spark, same.mapInArrow(run, ddl), "whitened")
    error = float(np.abs(_covariance(white.select("whitened"), n) - np.eye(len(order))).max())
    share = F.array(*[F.lit(float(s)) for s in variance[order] / np.trace(cov)])
    each = white.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
    return each.select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
