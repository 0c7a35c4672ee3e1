"""Whitening of embedding vectors along their strongest principal components.

The covariance of all vectors is summed up by Spark; what is left is a matrix
whose size depends on the vectors' length alone. Its largest eigenvalues are
found by contour integration: a closed curve in the complex plane is laid around
an interval of eigenvalues, a few solves with the shifted matrix along the curve
filter everything else out of a random subspace, and a Rayleigh-Ritz step reads
the eigenvectors off what remains. Counting the positive pivots of the shifted
matrix tells how many eigenvalues lie above a point, hence whether any is missing.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import stored

COMPONENTS = 8
# Entries become whole numbers: floor(STEPS * entry) + OFFSET.
STEPS = 1024
OFFSET = 100_000
# Entries beyond this many steps count as this many, so that sums of them stay exact.
LARGEST = 2**31
# Eigenvalues below this share of their sum are rounding errors of zero.
NEGLIGIBLE = 1e-12
NODES = 8
MAX_PASSES = 60


def whole_vectors(embeddings: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Ids and vectors in whole steps (``x``).

    Null and empty vectors and those with a null, NaN or infinite entry are left out.
    """
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(float(LARGEST))), F.lit(float(-LARGEST))))
    return embeddings.where(F.coalesce(usable, F.lit(False)) & (F.size(column) > 0)).select(
        F.col(id_column).alias("vec_id"), F.transform(column, lambda c: steps(c) + OFFSET).alias("x")
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _added_up(partial: DataFrame) -> np.ndarray:
    """Sum of the arrays in column ``part``, place by place; there is one array per task."""
    places = partial.select(F.posexplode("part").alias("place", "value"))
    return np.array([r.value for r in places.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()])


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance matrix of the column ``x``, with divisor ``n`` and centred before multiplying."""
    width = len(mean)

    def products(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            gap = _matrix(batch["x"], width) - mean
            total += gap.T @ gap
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    return _added_up(vectors.select("x").mapInArrow(products, "part array<double>")).reshape(width, width) / n


def count_above(matrix: np.ndarray, point: float) -> int:
    """Number of eigenvalues of a symmetric matrix above a point, from the signs of its pivots."""
    left, above = matrix - point * np.eye(len(matrix)), 0
    while len(left):
        diagonal = np.abs(np.diag(left))
        beside = np.abs(left - np.diag(np.diag(left)))
        # A pair serves as one pivot where every single one is too small to divide by.
        single = diagonal.max() >= 0.6 * beside.max()
        pivot = [int(diagonal.argmax())] if single else [int(i) for i in np.unravel_index(beside.argmax(), beside.shape)]
        block = left[np.ix_(pivot, pivot)]
        if not block.any():
            break
        above += int((np.linalg.eigvalsh(block) > 0).sum())
        rest = np.delete(np.arange(len(left)), pivot)
        side = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
    return above


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, expected: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues inside an interval, falling, and their unit eigenvectors as columns.

    ``expected`` is how many there are; the subspace grows until all are found.
    """
    size, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    columns = min(size, 2 * expected + 4)
    basis = np.random.default_rng(1).standard_normal((size, columns))
    for turn in range(1, MAX_PASSES + 1):
        solves = (w * t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, basis) for w, t in zip(weights, turns, strict=True))
        basis, _ = np.linalg.qr(np.real(sum(solves)))
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ inner
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        wrong = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        if len(inside) == expected and wrong <= 1e-14 * scale * np.sqrt(size):
            break
        if turn % 8 == 0 and columns < size:
            columns = min(size, 2 * columns)
            basis = np.hstack([basis, np.random.default_rng(turn).standard_normal((size, columns - basis.shape[1]))])
    if len(inside) != expected:
        raise ArithmeticError(f"{expected} eigenvalues lie above {low}, but {len(inside)} were found")
    return values[inside], basis[:, inside]


def principal_components(matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, with unit eigenvectors as columns.

    There are fewer than ``wanted`` if the others are zero.
    """
    low, high = NEGLIGIBLE * np.trace(matrix), 1.01 * np.abs(matrix).sum(axis=1).max()
    if high <= 0:
        return np.empty(0), np.empty((len(matrix), 0))
    found, above = count_above(matrix, low), high
    # Halve the interval until few more than the wanted ones are left in it.
    for _ in range(MAX_PASSES):
        if found <= wanted + 4:
            break
        middle = (low + above) / 2
        inside = count_above(matrix, middle)
        low, above, found = (middle, above, inside) if inside >= wanted else (low, middle, found)
    if not found:
        return np.empty(0), np.empty((len(matrix), 0))
    values, vectors = eigenpairs_between(matrix, low, high, found)
    return values[:wanted], vectors[:, :wanted]


def whiten(embeddings: DataFrame, id_column: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the strongest components and scale them to unit variance.

    Returns a row per vector and component: vec_id, component (from 1), n (number
    of vectors), deviation (squared distance of n times the vector from the sum of
    all; null beyond the range of a long), whitened, explained (the component's
    share of the variance) and identity_error (how far the covariance of the
    whitened values is from the identity at most).

    Null, empty and non-finite vectors are left out, and so are vectors of another
    length than most (the longer on a tie). Repeated rows count each time. Without
    variance, as for a single vector or an empty table, there are no rows. Other
    columns are ignored.
    """
    spark = embeddings.sparkSession
    vectors = whole_vectors(embeddings, id_column, column)
    lengths = vectors.groupBy(F.size("x").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("width")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if usual is None:
        return spark.createDataFrame([], schema)
    width, n = usual["width"], usual["n"]
    vectors = vectors.where(F.size("x") == width)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        total = sum((_matrix(batch["x"], width).sum(axis=0) for batch in batches), np.zeros(width, dtype=np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    total = _added_up(vectors.select("x").mapInArrow(sums, "part array<long>"))
    mean = total / n
    matrix = covariance(vectors, mean, n)
    values, axes = principal_components(matrix, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], width)
            gap = n * x - total
            if float(np.abs(gap).max(initial=0)) ** 2 * width < 2**63:
                deviation = pa.array((gap * gap).sum(axis=1))
            else:
                exact = (gap.astype(object) ** 2).sum(axis=1)
                deviation = pa.array([v if v < 2**63 else None for v in exact], pa.int64())
            places = pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], deviation, places], ["vec_id", "deviation", "places"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    whitened = stored(vectors.mapInArrow(project, f"vec_id {kind}, deviation long, places array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    gaps = [F.abs(F.covar_pop(F.col("places")[i], F.col("places")[j]) - float(i == j)) for i, j in pairs]
    worst = whitened.agg(F.greatest(*gaps, F.lit(0.0)).alias("worst")).first()["worst"]
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(matrix)])
    return whitened.select("vec_id", "deviation", F.posexplode("places").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(worst).alias("identity_error"),
    )
