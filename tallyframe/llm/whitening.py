"""Embedding whitening with principal components found by FEAST contour integration.

Spark adds up the mean and the covariance over all distinct vectors. Their size depends only on
the dimension, so the eigenvalue problem fits on the driver. There, an interval around the
wanted eigenvalues is found by counting the eigenvalues above a number (the inertia of the
shifted matrix). A circle over the interval is integrated numerically: each point costs one solve with the
complex shifted covariance, and their sum keeps only directions whose eigenvalues lie inside.
Rayleigh-Ritz extracts the components from them, and the inertia tells whether any is missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import read
from tallyframe.llm.staging import stored

#: Vectors of one block in bytes, so that a task's memory doesn't depend on the dimension.
BLOCK = 8 << 20


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``.

    Elimination with symmetric pivots keeps the signs: a single pivot counts by its own, a
    block of two rows always stands for one positive and one negative eigenvalue.
    """
    a, above = matrix - bound * np.eye(len(matrix)), 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        r = int(diagonal.argmax())
        off = np.abs(a - np.diag(np.diag(a)))
        p, q = np.unravel_index(int(off.argmax()), off.shape)
        if off[p, q] == 0 == diagonal[r]:
            break
        pivot = [r] if diagonal[r] >= 0.64 * off[p, q] else [int(p), int(q)]
        above += 1 if len(pivot) == 2 else int(a[r, r] > 0)
        rest = np.setdiff1d(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
        a = (a + a.T) / 2
    return above


def _edge(matrix: np.ndarray, wanted: int) -> tuple[float, float]:
    """Two numbers within a hundredth, the lower with at least ``wanted`` eigenvalues above it and the higher with fewer."""
    low, high = 0.0, float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    for _ in range(60):
        if high - low <= 0.01 * low:
            break
        middle = (low + high) / 2
        low, high = (middle, high) if eigenvalues_above(matrix, middle) >= wanted else (low, middle)
    return low, high


def _interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval around the ``wanted`` largest eigenvalues (all, if fewer are positive), and how many it holds."""
    wanted = min(wanted, eigenvalues_above(matrix, float(np.abs(matrix).sum(axis=1).max()) * len(matrix) * 1e-15))
    (low, _), (_, top) = _edge(matrix, wanted), _edge(matrix, 1)
    # the further below them the interval starts, the sharper its edge, unless many others come in
    for share in (0.7, 0.8, 0.9, 0.95, 0.99, 0.999):
        count = eigenvalues_above(matrix, low * share)
        if count <= wanted + 8:
            break
    return low * share, top * (1 + 1e-6), count


def components_between(matrix: np.ndarray, bound: float, top: float, count: int, points: int = 8, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of a symmetric matrix from ``bound`` to ``top``, falling, and their unit vectors as columns."""
    d = len(matrix)
    middle, radius = (bound + top) / 2, (top - bound) / 2
    # Gauss-Legendre points on the upper half circle; the lower half is their mirror image
    nodes, weights = np.polynomial.legendre.leggauss(points)
    turn = np.exp(1j * np.pi / 2 * (1 - nodes))
    subspace = np.random.default_rng(0).standard_normal((d, min(d, 2 * count + 8)))
    for _ in range(rounds):
        projected = sum(w / 2 * (radius * z * np.linalg.solve((middle + radius * z) * np.eye(d) - matrix, subspace)).real
                        for w, z in zip(weights, turn))
        basis = np.linalg.qr(projected)[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        subspace = basis @ inner
        inside = (values > bound) & (values < top)
        error = np.abs(matrix @ subspace[:, inside] - subspace[:, inside] * values[inside]).max(initial=0.0)
        if inside.sum() == count and error <= 1e-14 * top * np.sqrt(d):
            order = np.flatnonzero(inside)[::-1]
            return values[order], subspace[:, order]
    raise ArithmeticError(f"found {int(inside.sum())} of {count} components with an error of {error}")


def principal_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, with their unit vectors as columns. Directions without variance are left out."""
    scale = float(np.trace(covariance))
    if not scale > 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    values, vectors = components_between(covariance / scale, *_interval(covariance / scale, wanted))
    return values[:wanted] * scale, vectors[:, :wanted]


def _blocks(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the batches, and their vectors ``x`` as rows of a matrix."""
    rows = max(1, BLOCK // (8 * dimension))
    for batch in batches:
        for at in range(0, len(batch), rows):
            piece = batch.slice(at, rows)
            yield piece, piece["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _covariance(vectors: DataFrame, dimension: int, n: int, centre: np.ndarray, turn: np.ndarray | None = None) -> np.ndarray:
    """The covariance of the vectors, or of their products with ``turn``; divisor ``n``, centred before multiplying.

    Every task adds up its own matrix, and the matrices are added row by row in Spark.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _blocks(batches, dimension):
            centred = (x - centre) if turn is None else (x - centre) @ turn
            total = centred.T @ centred + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": np.repeat(np.arange(len(total)), len(total)), "at": np.tile(np.arange(len(total)), len(total)), "sum": total.ravel()})

    size = dimension if turn is None else turn.shape[1]
    out = np.zeros((size, size))
    for row, sums in vectors.mapInArrow(add, "row long, at long, sum double").groupBy("row", "at").agg(F.sum("sum").alias("sum")).groupBy("row").agg(
            F.sort_array(F.collect_list(F.struct("at", "sum"))).getField("sum")).collect():
        out[row] = sums
    return (out + out.T) / 2 / n


def whiten(rows: DataFrame, vector: str, count: int, scale: int = 256, key: str = "vec_id") -> DataFrame:
    """``key``, n, deviation, whitened, explained and identity_error for every row with a whole vector.

    Vectors count in steps of ``1 / scale``, rounded down. Mean and covariance are over distinct
    vectors, ``n`` of them, so copies have no weight. ``deviation`` is the squared distance from
    the mean times n squared, exact, or NULL if it doesn't fit a long. ``whitened`` and
    ``explained`` are arrays with an entry for each of the ``count`` strongest components that have
    any variance: the row's place along it, and its share of the total variance.
    ``identity_error`` says how far the covariance of all places is from the identity matrix.

    Rows are left out whose vector is NULL or empty, holds NULL, NaN or infinite entries, or is not
    of the length that most distinct vectors have. Repeated rows stay; an empty table gives none.
    """
    kind = rows.schema[key].dataType.simpleString()
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    steps: Column = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    placed = rows.where((F.size(vector) > 0) & F.coalesce(whole, F.lit(False))).select(F.col(key).cast("string").alias("key"), steps.alias("x"))
    distinct = stored(placed.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    shape = "key string, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if lengths is None:
        return rows.sparkSession.createDataFrame([], shape).withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)
    dimension, n = lengths
    fit = distinct.where(F.size("x") == dimension)
    at_most = F.sum(F.col("c").cast("decimal(38,0)")).alias("s")
    sums = [int(s) for _, s in sorted(fit.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(at_most).collect())]
    centre = np.array([s / n for s in sums])
    covariance = _covariance(fit, dimension, n, centre)
    values, vectors = principal_components(covariance, count)
    turn = vectors / np.sqrt(values)
    explained = (values / np.trace(covariance)).tolist() if len(values) else []
    error = float(np.abs(_covariance(fit, dimension, n, centre, turn) - np.eye(len(values))).max()) if len(values) else 0.0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # differences are exact wherever they fit a long, even if the products and sums wrap around
        wrapped, about = np.array([s % (1 << 64) for s in sums], np.uint64).view(np.int64), np.array(sums, float)
        for piece, x in _blocks(batches, dimension):
            fits = ((x.astype(float) * n - about) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = ((x * n - wrapped) ** 2).sum(axis=1)
            places = (x - centre) @ turn
            yield pa.RecordBatch.from_pydict({
                "key": piece["key"], "n": np.full(len(x), n), "deviation": pa.array(deviation, mask=~fits),
                "whitened": pa.array(list(places), pa.list_(pa.float64())), "explained": pa.array([explained] * len(x), pa.list_(pa.float64())),
                "identity_error": np.full(len(x), error)})

    found = placed.where(F.size("x") == dimension).mapInArrow(place, shape)
    return found.select(F.col("key").cast(kind).alias(key), *[c for c in found.columns if c != "key"])


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's places along the four strongest components, a row for each."""
    found = whiten(read(spark, tables, "embeddings"), "embedding", 4)
    entry = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return found.select("vec_id", "n", "deviation", "identity_error", entry).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
