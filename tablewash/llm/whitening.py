"""Whitening of vectors: their principal directions, each scaled to unit variance.

Two passes over the vectors sum up what the covariance needs. It is taken apart by spectral
division: the polar factor of the shifted covariance, which QR-based dynamically weighted
Halley steps find, is +1 on the directions above the shift and -1 on those below. Projections
onto the two parts split the matrix in two, and each half again, down to single directions.
Only sums and the covariance reach the driver, whose size is the square of the vectors' length.

Vectors are whole numbers, see ``fixed_point``. Their sums do not depend on the order of adding,
so a repeated task or another partitioning gives the same directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

_EPS = np.finfo(float).eps
_LARGEST = 1 << 50  # fixed-point entries stop here, far from overflow
_ROWS = 4096  # vectors worked on at once


def fixed_point(vector: Column, scale: float = 1024, offset: int = 0) -> Column:
    """``floor(scale * entry) + offset`` of every entry as whole numbers.

    Null if the vector is null or empty or has an entry that is null, NaN or infinite.
    """
    sound = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    scaled = lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(_LARGEST))), F.lit(-float(_LARGEST))))
    return F.when(sound, F.transform(vector, lambda c: (scaled(c) + offset).cast("long")))


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based dynamically weighted Halley steps."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    least = _EPS  # no singular value that counts is smaller
    for _ in range(30):
        if abs(least - 1) < 10 * _EPS:
            break
        square = least * least
        d = np.cbrt(4 * (1 - square) / (square * square))
        a = np.sqrt(1 + d) + 0.5 * np.sqrt(max(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)), 0))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.concatenate([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        least = min(1.0, least * (a + b * square) / (1 + c * square))
    return x


def split_spaces(matrix: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the directions of a symmetric matrix above and below ``shift``."""
    size = len(matrix)
    projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
    above = int(np.clip(round(np.trace(projector)), 0, size))
    basis = np.eye(size)[:, np.argsort(-np.diag(projector), kind="stable")]
    for _ in range(3):  # subspace iteration; a projector needs one step, the others clean up rounding
        basis, _ = np.linalg.qr(np.concatenate([projector @ basis[:, :above], basis[:, above:] - projector @ basis[:, above:]], axis=1))
    return basis[:, :above], basis[:, above:]


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors in columns, of a symmetric matrix."""
    norm = np.linalg.norm(matrix)

    def parts(block: np.ndarray) -> np.ndarray:
        size = len(block)
        middle = np.trace(block) / size
        if size == 1 or np.linalg.norm(block - middle * np.eye(size)) <= size * _EPS * norm:
            return np.eye(size)
        diagonal = np.sort(np.diag(block))
        best = None
        # The mean always has eigenvalues on both sides; a shift that hits one of them gives no clean split.
        for shift in (np.median(diagonal), middle, *(middle + k * np.linalg.norm(block - middle * np.eye(size)) / (8 * size) for k in (1, -1, 2, -2))):
            high, low = split_spaces(block, shift)
            if high.shape[1] and low.shape[1]:
                left = np.linalg.norm(high.T @ block @ low)
                if best is None or left < best[0]:
                    best = left, high, low
                if left <= 4 * size * _EPS * norm:
                    break
        if best is None:
            raise np.linalg.LinAlgError("no shift splits the covariance")
        halves = [basis @ parts((half := basis.T @ block @ basis) / 2 + half.T / 2) for basis in best[1:]]
        return np.concatenate(halves, axis=1)

    vectors = parts(matrix)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What whitening takes from the vectors it was fitted on."""

    n: int
    sums: list[int]  # by dimension
    variances: np.ndarray  # of the directions, falling; those without variance are left out
    directions: np.ndarray  # unit vectors in columns
    total: float  # variance over all directions

    def whiten(self, rows: DataFrame, vector_col: str, out: str = "whitened", most: int | None = None) -> DataFrame:
        """Add ``out``: the places of every vector along the first ``most`` directions, in standard deviations from the mean.

        Null for vectors that are null or of another length than the fitted ones. All rows and columns stay,
        but for an earlier column named ``out``.
        """
        kept = rows.drop(out)
        shared = rows.sparkSession.sparkContext.broadcast((*self._centre(), self.directions[:, :most] / np.sqrt(self.variances[:most])))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centre, rest, scaled = shared.value
            for whole in batches:
                for low in range(0, whole.num_rows, _ROWS):
                    batch = whole.slice(low, _ROWS)
                    fits, values = _matrix(batch.column(vector_col), len(centre))
                    found = ((values - centre).astype(float) - rest) @ scaled
                    bounds = np.concatenate([[0], np.cumsum(fits) * found.shape[1]]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel()), mask=pa.array(~fits))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, out])

        return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(out, ArrayType(DoubleType()))]))

    def _centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole numbers and what is left of it."""
        whole = [(2 * s + self.n) // (2 * self.n) for s in self.sums]
        return np.array(whole, np.int64), np.array([(s - w * self.n) / self.n for s, w in zip(self.sums, whole)])


def _matrix(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which lists have ``length`` entries, and their values, one list a row."""
    fits = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(column), length), False))
    return fits, pc.list_flatten(column.filter(pa.array(fits))).to_numpy(zero_copy_only=False).reshape(-1, length)


def _summed(vectors: DataFrame, length: int, sums_of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Element-wise sums of what ``sums_of`` makes of the vectors, added up within each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                own = sums_of(_matrix(batch.column(0).slice(low, _ROWS), length)[1])
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.from_numpy_dtype(total.dtype)))], ["sums"])

    # Each task adds one array, so what comes together grows with the tasks, not with the vectors.
    places = vectors.mapInArrow(run, f"sums array<{kind}>").select(F.posexplode("sums").alias("place", "value"))
    return np.array([r.total for r in places.groupBy("place").agg(F.sum("value").alias("total")).orderBy("place").collect()])


def fit_whitening(rows: DataFrame, vector_col: str) -> Whitening | None:
    """Fit a whitening on all vectors of a column of whole numbers.

    Null vectors don't count, nor do those of another length than most have (the longer one of
    two equally common). None if no vector is left. Directions in which the vectors don't vary,
    beyond rounding, can't be scaled and are left out; rows that repeat count as often as they come.
    """
    vectors = rows.select(F.col(vector_col).alias("vector")).where("vector is not null")
    common = vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    if common is None:
        return None
    length, n = common
    sums = [int(s) for s in _summed(vectors, length, lambda x: x.sum(0), "long")]
    fitted = Whitening(n, sums, np.zeros(0), np.zeros((length, 0)), 0.0)
    centre, rest = fitted._centre()

    def products(x: np.ndarray) -> np.ndarray:
        away = (x - centre).astype(float)
        return away.T @ away

    covariance = _summed(vectors, length, products, "double").reshape(length, length) / n - np.outer(rest, rest)
    values, directions = eigen((covariance + covariance.T) / 2)
    real = values > length * _EPS * max(values[0], 0)
    fitted.variances, fitted.directions, fitted.total = values[real], directions[:, real], float(np.trace(covariance))
    return fitted


def identity_error(whitened: DataFrame, column: str = "whitened") -> float | None:
    """How far the covariance of whitened vectors is from the identity: its largest absolute difference in an entry."""
    vectors = whitened.select(F.col(column).alias("vector")).where("vector is not null")
    first = vectors.select(F.size("vector")).first()
    if first is None or not first[0]:
        return None
    length = first[0]
    sums = _summed(vectors, length, lambda x: np.vstack([x.sum(0), x.T @ x, np.full(length, len(x))]), "double").reshape(-1, length)
    n, mean = sums[-1, 0], sums[0] / sums[-1, 0]
    return float(np.abs(sums[1:-1] / n - np.outer(mean, mean) - np.eye(length)).max())
