"""Whitening of vectors: principal components by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.tables import store
from courierlens.llm.vectors import matrix

#: Components are settled once they are off by this share of the largest one.
TOLERANCE = 1e-13


class Centre:
    """The mean of ``n`` distinct vectors, as a whole part and the rest of the sums."""

    def __init__(self, n: int, sums: list[int]) -> None:
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n for s in sums], np.int64)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus the mean; large common parts cancel before anything is rounded."""
        return (rows - self.whole) - self.rest / self.n

    def deviations(self, rows: np.ndarray) -> pa.Array:
        """Squared distance of each row from the mean times ``n * n``, exact; null beyond 64 bits."""
        gaps = self.n * (rows.astype(np.int64) - self.whole) - self.rest
        over = np.square(gaps.astype(np.float64)).sum(axis=1) >= 2.0 ** 63
        return pa.array(np.square(gaps).sum(axis=1), pa.int64(), mask=over)


def _sum_over(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure``, which turns a matrix of vectors into ``size`` numbers, over a whole table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += measure(matrix(batch.column("x"))).ravel()
        yield pa.RecordBatch.from_pydict({"part": pa.array([total])})

    sums = ", ".join(f"sum(part[{i}])" for i in range(size))
    return np.array(vectors.mapInArrow(run, "part array<double>").selectExpr(f"array({sums})").first()[0])


def _away_from(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """The part of a vector that is orthogonal to a basis; the second pass removes the first one's rounding."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def bidiagonalise(products: Callable[[np.ndarray], tuple[np.ndarray, float]], dims: int, count: int,
                  seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of a tall matrix X, and their right vectors as columns.

    ``products(q)`` returns ``X'(Xq)`` and the squared length of ``Xq`` from one pass over the rows of X.
    Each step turns the last right vector v into a left vector u along ``Xv``, and u into the next right
    vector along ``X'u``, both made orthogonal to all earlier ones. Left vectors have one entry per row
    of X, so they are never stored: each is ``Xw`` for a short w. In exact arithmetic ``upper`` has two
    diagonals; what the orthogonalisation removes is kept in it too, so that ``XV = U upper`` holds.

    Equal singular values show up once in a run from one start vector. So when the leading ones have
    settled, the run starts again from a random vector orthogonal to all before, until such a run finds
    nothing larger than the last one wanted. It ends after ``dims`` steps in any case.
    """
    rng = np.random.default_rng(seed)
    right, left, pulled = (np.zeros((dims, 0)) for _ in range(3))
    upper = np.zeros((dims, dims))
    beta, begun, scale, vector = 0.0, 0, 0.0, None
    for j in range(dims):
        if vector is None:
            vector, beta = _away_from(right, rng.standard_normal(dims)), 0.0
        vector = _away_from(right, vector)
        right = np.column_stack([right, vector / np.linalg.norm(vector)])
        source = right[:, j] - (beta * left[:, j - 1] if beta else 0.0)
        upper[j - 1, j] = beta
        for _ in range(3):
            pull, square = products(source)
            overlap = left.T @ pull
            source, pull = source - left @ overlap, pull - pulled @ overlap
            upper[:j, j] += overlap
            if overlap @ overlap <= 1e-4 * square:
                break
        alpha = float(np.sqrt(max(square - overlap @ overlap, 0.0)))
        scale = max(scale, alpha)
        if alpha <= 1e-10 * scale:
            alpha, source, pull = 0.0, np.zeros(dims), np.zeros(dims)
        upper[j, j] = alpha
        left = np.column_stack([left, source / (alpha or 1.0)])
        pulled = np.column_stack([pulled, pull / (alpha or 1.0)])
        vector = _away_from(right, pulled[:, j])
        beta = float(np.linalg.norm(vector))
        if beta <= 1e-12 * scale:
            vector, beta = None, 0.0
        size = j + 1
        if size < count or size == dims:
            continue
        outer, values, _ = np.linalg.svd(upper[:size, :size])
        if beta * np.abs(outer[-1, :count]).max() > TOLERANCE * scale:
            continue
        ends, own, _ = np.linalg.svd(upper[begun:size, begun:size])
        if beta * abs(ends[-1, 0]) > 1e-4 * scale:
            continue
        if begun and own[0] <= values[count - 1] * (1 + 1e-9):
            break
        begun, vector = size, None
    size = right.shape[1]
    _, values, inner = np.linalg.svd(upper[:size, :size])
    return values[:count], right @ inner[:count].T


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Project vectors of whole numbers on their leading principal components, each scaled to variance one.

    Returns one row per vector and component: the id, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (squared distance from the mean times n squared, exact; null beyond
    64 bits), ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``
    (how far the whitened covariance is from the identity at most). Mean and covariance are those of the
    distinct vectors, so copies don't count; each copy still gets its rows.

    Null and empty vectors and those with a null component take no part, nor do vectors of another length than
    the most frequent one (the longer of equals). Components without variance are left out, so fewer than
    two distinct vectors give an empty result. Null and repeated ids each keep their rows.

    Every step of the search is one pass over the distinct vectors; it takes at most as many as there are dimensions.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col), F.col(vector_col).cast("array<long>").alias("x")).where(
        (F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull()))
    schema = (f"`{id_col}` {rows.schema[0].dataType.simpleString()}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    common = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    dims = common["dims"]
    rows = rows.where(F.size("x") == dims)
    fit = store(rows.select("x").distinct(), "distinct-vectors")
    sums = ", ".join(f"sum(x[{i}])" for i in range(dims))
    n, total = fit.selectExpr("count(*)", f"array({sums})").first()
    centre = Centre(n, total)
    variance = _sum_over(fit, 1, lambda x: np.square(centre(x)).sum(keepdims=True))[0] / n
    if variance == 0:
        return spark.createDataFrame([], schema)

    def products(q: np.ndarray) -> tuple[np.ndarray, float]:
        def measure(x: np.ndarray) -> np.ndarray:
            x = centre(x)
            along = x @ q
            return np.append(x.T @ along, along @ along)

        found = _sum_over(fit, dims + 1, measure) / n
        return found[:-1], found[-1]

    deviations, axes = bidiagonalise(products, dims, min(components, dims))
    real = deviations > 1e-9 * deviations[0]
    explained, scaled = deviations[real] ** 2 / variance, axes[:, real] / deviations[real]
    count = len(explained)

    def covariance(x: np.ndarray) -> np.ndarray:
        x = centre(x) @ scaled
        return x.T @ x

    error = np.abs(_sum_over(fit, count * count, covariance).reshape(count, count) / n - np.eye(count)).max()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) == 0:
                continue
            x = matrix(batch.column("x"))
            each = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays([
                batch.column(id_col).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)), centre.deviations(x).take(each), pa.array((centre(x) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
