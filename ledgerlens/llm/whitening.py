"""Whitening of embeddings, with an exact covariance from sums of squares only.

Entries are fixed-point integers. The covariance of two dimensions follows from three
variances by polarisation: ``2 cov(a, b) = var(a + b) - var(a) - var(b)``. So each task adds
up squares of centred values, for every dimension and every sum of two dimensions, as exact
integers; a few thousand totals reach the driver, whatever the number of rows. The
eigenvectors of the assembled matrix turn the rows into uncorrelated ones of variance 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

_HALF_BITS = 20
#: Rows whose products of two half numbers can be summed in 64 bits.
_BLOCK = 1 << 16
_EXACT = pa.decimal128(38, 0)
#: Scaled entries from here on leave no room for exact differences in 64 bits.
_LARGEST = 2.0 ** 61


@dataclass
class Whitening:
    """Rows ``n``, their sums per dimension, and the ``components`` (columns, by falling eigenvalue)."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def fixed_point(vectors: DataFrame, id_col: str, vector_col: str, scale: int, offset: int) -> DataFrame:
    """``id`` and ``x``, the entries as ``floor(scale * entry) + offset``.

    Vectors that are null or hold a null, non-finite or far too large entry are left out, and
    so are those that have not the commonest length.
    """
    v = F.col(vector_col).cast("array<double>")
    whole = vectors.select(F.col(id_col).alias("id"), v.alias("v")).where(
        F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _LARGEST / scale)) & (F.size("v") > 0))
    sizes = whole.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return whole.where(F.size("v") == (sizes[0]["size"] if sizes else 0)).select(
        "id", F.transform("v", lambda c: F.floor(c * scale) + F.lit(offset).cast("long")).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls and with lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums`` as exact integers: 64-bit ones where a sum of two of them fits, else Python's."""
    base = [s // n for s in sums]
    small = x - np.array(base, np.int64)
    rest = np.array([s - n * b for s, b in zip(sums, base)], np.int64)  # from 0 to n
    if (int(np.abs(small).max(initial=0)) + 1) * n < 1 << 61:
        return small * n - rest
    return small.astype(object) * n - rest.astype(object)


def square_sums(values: np.ndarray, axis: int) -> list[int]:
    """Exact sums of squares along an axis of at most ``_BLOCK`` (down) or any (across) integers."""
    if values.dtype == object or int(np.abs(values).max(initial=0)) >= 1 << (2 * _HALF_BITS + 2):
        values = values.astype(object)
        return list((values * values).sum(axis))
    high, low = values >> _HALF_BITS, values & ((1 << _HALF_BITS) - 1)
    parts = [(p * q).sum(axis).tolist() for p, q in ((high, high), (high, low), (low, low))]
    return [(hh << (2 * _HALF_BITS)) + (hl << (_HALF_BITS + 1)) + ll for hh, hl, ll in zip(*parts)]


def polarised_covariance(squares: dict[tuple[int, int], int], n: int, size: int) -> np.ndarray:
    """The covariance matrix from the exact sums of squares of ``n * x - sums``.

    ``squares[a, a]`` belongs to dimension a and ``squares[a, b]`` to the sum of a and b.
    """
    cov = np.empty((size, size))
    for a in range(size):
        cov[a, a] = Fraction(squares[a, a], n ** 3)
        for b in range(a + 1, size):
            cov[a, b] = cov[b, a] = Fraction(squares[a, b] - squares[a, a] - squares[b, b], 2 * n ** 3)
    return cov


def fit(rows: DataFrame, max_components: int) -> Whitening | None:
    """The whitening of ``rows`` (see :func:`fixed_point`), or None without rows."""
    one = rows.select(F.size("x").alias("size")).first()
    if one is None:
        return None
    size = one["size"]
    total = rows.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(size)]).first()
    n, sums = total[0], [int(s) for s in total[1:]]

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                d = centred(matrix(batch.column("x").slice(start, _BLOCK)), n, sums)
                columns = np.ascontiguousarray(d.T)
                for a in range(size):
                    pairs = columns[a:] + columns[a]
                    pairs[0] = columns[a]
                    for b, total in enumerate(square_sums(pairs, 1), a):
                        totals[a, b] += total
        keys = list(totals)
        yield pa.RecordBatch.from_pydict({
            "a": pa.array([a for a, _ in keys], pa.int32()), "b": pa.array([b for _, b in keys], pa.int32()),
            "squares": pa.array([Decimal(totals[k]) for k in keys], _EXACT)})

    found = rows.select("x").mapInArrow(squares, "a int, b int, squares decimal(38,0)").groupBy("a", "b").agg(
        F.sum("squares").alias("squares")).collect()  # one row for each pair of dimensions
    cov = polarised_covariance({(r["a"], r["b"]): int(r["squares"]) for r in found}, n, size)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(-values, kind="stable")
    varied = order[values[order] > values.max() * size * np.finfo(float).eps][:max_components]
    return Whitening(n, sums, vectors[:, varied], values[varied], float(np.trace(cov)))


def apply(rows: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``deviation`` (the exact squared distance of ``n * x`` from the sums) and the ``whitened`` row."""
    n, sums = model.n, model.sums
    weights = model.components / np.sqrt(model.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                d = centred(matrix(batch.column("x")), n, sums)
                white = (d.astype(float) / n) @ weights
                offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id"),
                    "deviation": pa.array([Decimal(s) for s in square_sums(d, 1)], _EXACT),
                    "whitened": pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))})

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(project, f"id {id_type}, deviation decimal(38,0), whitened array<double>")


def identity_error(white: DataFrame, components: int) -> float:
    """The largest entry of the whitened rows' covariance minus the identity, measured on all rows."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(components), np.zeros((components, components))
        for batch in batches:
            if batch.num_rows:
                w = matrix(batch.column("whitened"))
                n, sums, products = n + len(w), sums + w.sum(0), products + w.T @ w
        totals = [float(n), *sums, *products.ravel()]
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(totals)), pa.int32()), "total": totals})

    found = white.select("whitened").mapInArrow(moments, "at int, total double").groupBy("at").agg(F.sum("total")).collect()
    totals = np.array([total for _, total in sorted(found)])
    means = totals[1:components + 1] / totals[0]
    cov = totals[components + 1:].reshape(components, components) / totals[0] - np.outer(means, means)
    return float(np.abs(cov - np.eye(components)).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64,
           offset: int = 1_000_000, max_components: int = 32) -> DataFrame:
    """One row for each usable vector: its id and its whitened form.

    Columns: the id column, ``n`` (rows the whitening was fitted on, which are all usable
    ones), ``deviation`` (sum over the dimensions of ``(n * x - sum)²``, exact), ``whitened``
    (an array with a value for each component, by falling eigenvalue), ``explained`` (each
    component's share of the variance) and ``identity_error`` (see :func:`identity_error`).

    Null vectors and vectors with null or non-finite entries are left out, as are those of an
    unusual length; zero vectors and repeated rows or ids count like any other. Directions in
    which the rows do not vary cannot be whitened and give no component, so rows that are all
    equal have an empty ``whitened``. Without usable rows the result is empty. Other columns
    are not read.
    """
    rows = stored(fixed_point(vectors, id_col, vector_col, scale, offset), "fixed-point")
    model = fit(rows, max_components)
    if model is None:
        return rows.select(
            F.col("id").alias(id_col), F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("deviation"),
            F.array().cast("array<double>").alias("whitened"), F.array().cast("array<double>").alias("explained"),
            F.lit(0.0).alias("identity_error"))
    white = stored(apply(rows, model), "whitened")
    count = len(model.eigenvalues)
    return white.select(
        F.col("id").alias(id_col), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues]).cast("array<double>").alias("explained"),
        F.lit(identity_error(white, count) if count else 0.0).alias("identity_error"))
