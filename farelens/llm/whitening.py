"""Whitening of embeddings: their leading principal components, each with variance 1.

Sums and the covariance of all vectors are added up over tasks; the driver gets one matrix
as wide as a vector. Its leading eigenvectors are found one by one, by spectrum slicing:
the signs of the pivots in an LDL' factorisation of the matrix less a shift (in tridiagonal
form, where it needs no exchange of rows) tell how many eigenvalues lie above the shift. Halving by such counts isolates each eigenvalue,
Rayleigh quotient iteration then converges on it in a few steps, and as the result lies
between bounds with known counts, it is sure to have the right number.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def tridiagonal(matrix: np.ndarray) -> tuple:
    """The diagonal and the squares beside it of a tridiagonal matrix with the eigenvalues of
    a symmetric one, by reflections."""
    rest, beside = matrix.copy(), np.zeros(max(0, len(matrix) - 1))
    for k in range(len(beside)):
        column, rest_k = rest[k + 1:, k].copy(), rest[k + 1:, k + 1:]
        beside[k] = np.linalg.norm(column)
        column[0] += np.copysign(beside[k], column[0])
        if beside[k]:
            column /= np.linalg.norm(column)
            image = rest_k @ column
            image -= column * (column @ image)
            rest_k -= 2 * (np.outer(column, image) + np.outer(image, column))
    return np.diag(rest).copy(), beside ** 2


def eigenvalues_above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are above `shift`: as many as pivots of
    its LDL' factorisation, less the shift, are positive."""
    above, pivot, least = 0, 1.0, np.finfo(float).tiny * max(1.0, float(squares.max(initial=0)))
    for entry, square in zip((diagonal - shift).tolist(), [0.0, *squares.tolist()]):
        pivot = entry - square / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
    return above


def _iterate(matrix: np.ndarray, shift: float, found: list, scale: float, rng) -> tuple:
    """An eigenvalue near `shift` and its unit eigenvector, at right angles to those found."""
    identity, basis = np.eye(len(matrix)), np.array(found).reshape(-1, len(matrix))
    vector, step = rng.normal(size=len(matrix)), 0
    while True:
        vector = vector - basis.T @ (basis @ vector)
        vector /= np.linalg.norm(vector)
        # The first steps keep the shift; then it follows the vector, whose error falls to its cube.
        value = float(vector @ matrix @ vector)
        if step == 12 or step > 3 and np.linalg.norm(matrix @ vector - value * vector) <= 1e-15 * scale:
            return value, vector
        near = shift if step < 3 else value
        try:
            vector = np.linalg.solve(matrix - near * identity, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (near + 1e-15 * scale) * identity, vector)
        step += 1


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors
    as columns. Equal eigenvalues get vectors at right angles to each other."""
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0)) or 1.0
    slices, least = tridiagonal(matrix), 1e-14 * scale
    values, vectors, rng = [], [], np.random.default_rng(0)
    for number in range(1, min(k, len(matrix)) + 1):
        # Bounds, and how many eigenvalues are above each.
        low, high, above_low, above_high = -1.01 * scale, 1.01 * scale, len(matrix), 0
        while True:
            narrow = high - low <= least
            if narrow or above_low - above_high == 1:
                value, vector = _iterate(matrix, (low + high) / 2, vectors, scale, rng)
                if low - least <= value <= high + least:
                    break
                if narrow:
                    raise ArithmeticError(f"no eigenvector found for eigenvalue {number}")
            middle = (low + high) / 2
            above = eigenvalues_above(*slices, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(-1, len(matrix)).T


def same_numbers(entries: np.ndarray) -> np.ndarray:
    return entries


def usable(vectors: pa.Array) -> np.ndarray:
    """False for a vector that is null or empty or has a null, infinite or NaN entry."""
    good = pc.fill_null(pc.greater(pc.list_value_length(vectors), 0), False).to_numpy(zero_copy_only=False).copy()
    entries = pc.list_flatten(vectors)
    finite = pc.fill_null(pc.is_finite(entries), False)
    if not pc.all(finite).as_py() and len(entries):
        good[pc.list_parent_indices(vectors).filter(pc.invert(finite)).to_numpy()] = False
    return good


def _matrix(vectors: pa.Array, good: np.ndarray, numbers) -> np.ndarray:
    """The vectors marked as good, which have one length, as lines of numbers(entries)."""
    entries = pc.list_flatten(vectors if good.all() else vectors.filter(pa.array(good)))
    return numbers(entries.to_numpy(zero_copy_only=False)).reshape(int(good.sum()), -1)


def _sized(vectors: pa.Array, size: int) -> np.ndarray:
    """True for usable vectors of one length."""
    return usable(vectors) & (pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False) == size)


def _sums(vectors: DataFrame, numbers) -> DataFrame:
    """(size, pos, sum, n) over all usable vectors of one column: their sum in each dimension,
    apart for each length that occurs. Whole numbers are summed exactly."""
    given = np.int64 if isinstance(vectors.schema[0].dataType.elementType, IntegralType) else np.float64
    whole = np.issubdtype(numbers(np.zeros(1, dtype=given)).dtype, np.integer)
    dtype, kind = (np.int64, "bigint") if whole else (np.float64, "double")

    def add(batches):
        found = {}
        for batch in batches:
            column = batch.column(0)
            good, sizes = usable(column), pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[good]).tolist():
                own = _matrix(column, good & (sizes == size), numbers)
                n, total = found.get(size, (0, 0))
                found[size] = n + len(own), total + own.sum(axis=0, dtype=dtype)
        for size, (n, total) in found.items():
            yield pa.RecordBatch.from_pydict({"size": [size] * size, "pos": list(range(size)), "sum": pa.array(total), "n": [n] * size})

    return vectors.mapInArrow(add, f"size bigint, pos bigint, sum {kind}, n bigint").groupBy("size", "pos").agg(
        F.sum("sum").alias("sum"), F.sum("n").alias("n"))


def _covariance(vectors: DataFrame, model: "Whitening", centred, size: int) -> np.ndarray:
    """The covariance of centred(matrix) over all vectors of the fit; centred takes the mean off."""

    def products(batches):
        total = np.zeros((size, size))
        seen = False
        for batch in batches:
            good = _sized(batch.column(0), len(model.sums))
            if good.any():
                rows, seen = centred(_matrix(batch.column(0), good, model.numbers)), True
                total += rows.T @ rows
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array(list(total))], ["line", "products"])

    # Each task gives one matrix, however many vectors it has; its lines are added up apart.
    lines = vectors.mapInArrow(products, "line bigint, products array<double>").groupBy("line").applyInPandas(
        lambda pdf: pd.DataFrame({"line": pdf["line"].iloc[:1], "products": [np.sum(np.stack(pdf["products"]), axis=0)]}),
        "line bigint, products array<double>")
    return np.stack(lines.toPandas().sort_values("line")["products"]) / model.n


class Whitening:
    """The mean and the leading components of `n` vectors.

    sums: the vectors' sum per dimension; values: the components' variances, falling;
    directions: their unit eigenvectors as columns; explained: their shares of all variance.
    identity_error: the largest difference between the covariance of all whitened
    vectors and the identity.
    """

    def __init__(self, n: int, sums: list, numbers=same_numbers):
        self.n, self.sums, self.numbers = n, sums, numbers
        means = [Fraction(s) / n for s in sums]
        # In two parts, so that large values lose no digits.
        self._whole = np.array([m.__floor__() for m in means], dtype=float)
        self._part = np.array([float(m - m.__floor__()) for m in means])
        self.values, self.directions, self.explained = np.zeros(0), np.zeros((len(sums), 0)), np.zeros(0)
        self.identity_error = 0.0

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        return matrix - self._whole - self._part

    def whitened(self, matrix: np.ndarray) -> np.ndarray:
        return self.centred(matrix) @ (self.directions / np.sqrt(self.values))

    def deviations(self, matrix: np.ndarray) -> pa.Array:
        """Squared distances of whole vectors from the mean, times n squared: exact, and null
        where they exceed a long."""
        rough = np.square(self.centred(matrix) * self.n).sum(axis=1)
        away = self.n * matrix - np.array(self.sums)
        exact = np.einsum("ij,ij->i", away, away)
        # Near the limit, where the rough value can't tell, Python's own numbers do.
        for i in np.flatnonzero((rough > 2.0 ** 62) & (rough < 2.0 ** 64)).tolist():
            total = sum((self.n * x - s) ** 2 for x, s in zip(matrix[i].tolist(), self.sums))
            rough[i], exact[i] = (0, total) if total < 2 ** 63 else (2.0 ** 64, 0)
        return pa.array(exact, mask=rough >= 2.0 ** 63)

    def transform(self, vectors: DataFrame, vector: str = "vector", out: str = "whitened", deviation: str = None) -> DataFrame:
        """vectors with `out` in place of `vector`: one double for each component, or null for a
        vector that is not usable or not as long as those of the fit. `deviation` names a further
        column for the deviations of whole vectors."""

        def column(batches):
            for batch in batches:
                given = batch.column(batch.schema.get_field_index(vector))
                good = _sized(given, len(self.sums))
                matrix = _matrix(given, good, self.numbers) if good.any() else np.zeros((0, len(self.sums)), dtype=np.int64)
                # The place of each good row in the matrix; the others stay null.
                place = pa.array(np.cumsum(good) - 1, mask=~good)
                whitened = pa.array(list(self.whitened(matrix)), pa.list_(pa.float64())).take(place)
                columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
                columns = {out if name == vector else name: whitened if name == vector else c for name, c in columns.items()}
                if deviation:
                    columns[deviation] = self.deviations(matrix).take(place)
                yield pa.RecordBatch.from_pydict(columns)

        schema = [f"`{out}` array<double>" if f.name == vector else f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema]
        return vectors.mapInArrow(column, ", ".join(schema + [f"`{deviation}` bigint"] * bool(deviation)))


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 8, numbers=same_numbers):
    """Fit a Whitening to all usable vectors of a column of numeric arrays, or return None
    if there are none. A vector is not usable if it is null or empty or has a null, infinite
    or NaN entry.

    numbers: a function of a numpy array that all entries go through first, here and in the
    transform, for instance to make them whole: sums of whole numbers are exact.

    Repeated rows count each time. Vectors must have one length; if not, those of the
    commonest length are fitted (the longer of two equally common). Directions without
    variance are no components, so there can be fewer than `components`; equal vectors
    have none.
    """
    rows = vectors.select(F.col(vector).alias("vector"))
    sums = _sums(rows, numbers).toPandas()
    if sums.empty:
        return None
    own = sums[sums["size"] == sums.sort_values(["n", "size"])["size"].iloc[-1]].sort_values("pos")
    model = Whitening(int(own["n"].iloc[0]), own["sum"].tolist(), numbers)
    spread = _covariance(rows, model, model.centred, len(own))
    values, directions = leading_eigenpairs(spread, components)
    some = values > 1e-12 * np.trace(spread)
    model.values, model.directions, model.explained = values[some], directions[:, some], values[some] / (np.trace(spread) or 1.0)
    if some.any():
        found = _covariance(rows, model, model.whitened, int(some.sum()))
        model.identity_error = float(np.abs(found - np.eye(len(found))).max())
    return model
