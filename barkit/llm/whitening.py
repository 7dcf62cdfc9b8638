"""Embedding whitening: a pivoted Cholesky factor of the centred scatter, then
one-sided Jacobi rotations directly on that factor.

The components are fitted on each distinct vector once, so copies don't weigh
on them. Spark sums the vectors and then the products of their centred
components; only these sums, one number per pair of dimensions, reach the
Spark driver. Pivoting takes the dimension with the largest remaining variance
next and stops at the rank of the data. Rotating pairs of the factor's columns
until all are orthogonal leaves the eigenvalues as squared column norms and the
components as normalised columns; the scatter matrix is never squared or
inverted.

Vectors that are NULL or empty or hold NULL or non-finite components are left
out. So are, where lengths differ, all but those of the most common length (the
longest of equally common ones). Every other row is returned, also a repeated
one, with as many components as the data have, up to the number asked for:
none where all vectors are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm import storage
from barkit.llm.vectors import embeddings, matrix, whole_vectors

SCALE = 256
COMPONENTS = 4
LONGEST = 2**63 - 1


class Whitening(NamedTuple):
    """``n`` distinct vectors with these ``sums``; ``eigenvalues`` of their
    covariance, falling, one column of ``components`` each; ``total`` variance."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times n squared, exact; None where it
        exceeds a long."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        exact = np.int64 if largest**2 * x.shape[1] <= LONGEST else object
        off = x.astype(exact) * self.n - np.array(self.sums, exact)
        return [d if d <= LONGEST else None for d in (off * off).sum(axis=1).tolist()]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to the matrix, one column per rank. Up to
    the order of its rows it is lower triangular."""
    rest = np.diag(matrix).copy()
    factor = np.zeros((len(matrix), 0))
    least = len(matrix) * np.finfo(float).eps * max(rest.max(initial=0.0), 0.0)
    while factor.shape[1] < len(matrix) and rest.max() > least:
        pivot = int(rest.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(rest[pivot])
        column[rest == 0.0] = 0.0  # dimensions that are already done
        factor = np.column_stack([factor, column])
        rest = np.maximum(rest - column**2, 0.0)
        rest[pivot] = 0.0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal. The columns are dealt
    into disjoint pairs, all rotated at once; after a full turn of the deal
    every column has met every other."""
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order = np.arange(columns.shape[1])
    turned = len(order) > 1
    while turned:
        turned = False
        for _ in range(len(order) - 1):
            a, b = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            p, q = columns[:, a], columns[:, b]
            norm_p, norm_q, both = (p * p).sum(0), (q * q).sum(0), (p * q).sum(0)
            skewed = np.abs(both) > np.finfo(float).eps * (len(factor) + 8) * np.sqrt(norm_p * norm_q)
            if skewed.any():
                turned = True
                ratio = (norm_q - norm_p)[skewed] / (2 * both[skewed])
                tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                p, q = p[:, skewed], q[:, skewed]
                columns[:, a[skewed]] = cosine * (p - tangent * q)
                columns[:, b[skewed]] = cosine * (tangent * p + q)
            order[1:] = np.roll(order[1:], 1)
    return columns[:, : factor.shape[1]]


def eigen(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero eigenvalues, falling, and their unit vectors as columns, each
    with its largest entry positive."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    units = columns[:, order] / norms[order]
    signs = np.sign(units[np.abs(units).argmax(axis=0), np.arange(len(order))]) if len(order) else 1.0
    return norms[order] ** 2, units * signs


def scatter(vectors: DataFrame, size: int, centred) -> np.ndarray:
    """Sum over all vectors of the products of each two of the ``size`` numbers
    that ``centred`` makes of a vector. Each task sends one sum per pair."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = centred(matrix(batch.column("x")))
                total += rows.T @ rows
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])

    sums = vectors.select("x").mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    whole = np.zeros((size, size))
    for r in sums.collect():
        whole[r.i, r.j] = whole[r.j, r.i] = r.total
    return whole


def fit(distinct: DataFrame, count: int) -> Whitening | None:
    """The first ``count`` components of distinct vectors ``x`` of one length."""
    sums = distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("total"), F.count("*").alias("n")).orderBy("i").collect()
    if not sums:
        return None
    centre = Whitening(sums[0].n, [r.total for r in sums], np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    covariance = scatter(distinct, len(sums), centre.centred) / centre.n
    values, units = eigen(covariance)
    return centre._replace(eigenvalues=values[:count], components=units[:, :count], total=float(np.trace(covariance)))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the
    identity: the largest absolute entry of their difference."""
    size = len(model.eigenvalues)
    return float(np.abs(scatter(distinct, size, model.whitened) / model.n - np.eye(size)).max(initial=0.0))


def whiten(vectors: DataFrame, count: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """One row per vector and component: the whitened value, the share of the
    variance that the component explains, and the vector's deviation."""
    rows = whole_vectors(vectors, scale).where("size(x) > 0")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (common["size"] if common else 0))
    distinct = storage.stored(rows.select("x").distinct(), "distinct-vectors")
    model = fit(distinct, count)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    error, found = identity_error(distinct, model), len(model.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not found:
                continue
            x = matrix(batch.column("x"))
            row, component = np.divmod(np.arange(len(x) * found), found)
            columns = [
                batch.column("vec_id").take(pa.array(row)),
                pa.array((component + 1).astype(np.int32)),
                pa.array(np.full(len(row), model.n)),
                pa.array(model.deviations(x), pa.int64()).take(pa.array(row)),
                pa.array(model.whitened(x).ravel()),
                pa.array((model.eigenvalues / model.total)[component]),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of every embedding."""
    return whiten(embeddings(spark, tables_dir))
