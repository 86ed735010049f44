"""Whitening of vectors by the leading components of their covariance.

The components are found by contour integration: the resolvent of the covariance, integrated
around an interval of eigenvalues, projects onto their eigenvectors, and a Rayleigh-Ritz
step takes them out of the projected space. Inertia counts say how many eigenvalues an
interval holds, so none is missed. Only sums whose size depends on the dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.checkpoints import stored

#: Points on the upper half of the circle around an interval.
CONTOUR = 8
#: Eigenvalues of one interval, unless they are too close to be told apart.
SLICE = 8
EPS = np.finfo(np.float64).eps


@dataclass
class Whitening:
    """What a list of ``n`` vectors of whole numbers says about their spread.

    ``sums`` by dimension, the ``values`` (falling) and ``axes`` (columns) of the leading
    components, the ``total`` variance, and ``identity_error``, the largest difference
    between the covariance of the whitened list and the identity.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    total: float
    identity_error: float | None


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v[0] += size if v[0] >= 0 else -size
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def _count_above(form: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """Eigenvalues above ``shift``: positive pivots of the shifted matrix, by the law of inertia."""
    diagonal, squares = form
    positive, pivot = 0, 1.0
    for a, b in zip(diagonal.tolist(), [0.0, *squares.tolist()], strict=True):
        pivot = a - shift - b / pivot
        pivot = pivot if pivot else -1e-300
        positive += pivot > 0
    return positive


def _within(matrix: np.ndarray, low: float, high: float, expected: int, scale: float) -> np.ndarray:
    """Eigenvectors of the ``expected`` eigenvalues between ``low`` and ``high``, as columns."""
    d = len(matrix)
    basis = np.random.default_rng(0).standard_normal((d, min(d, 2 * expected + 8)))
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = radius * np.exp(1j * np.pi * (np.arange(CONTOUR) + 0.5) / CONTOUR)
    shifted = (centre + turns)[:, None, None] * np.eye(d) - matrix
    for _ in range(100):
        # The lower half of the circle gives the complex conjugates.
        solved = np.linalg.solve(shifted, np.broadcast_to(basis, (CONTOUR, *basis.shape)).astype(complex))
        basis, _ = np.linalg.qr((turns[:, None, None] * solved).real.mean(0))
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        inside = (values > low) & (values <= high)
        rest = matrix @ basis[:, inside] - basis[:, inside] * values[inside]
        if inside.sum() == expected and np.abs(rest).max() <= 16 * d * EPS * scale:
            return basis[:, inside]
    raise ArithmeticError(f"no {expected} eigenvectors found between {low} and {high}")


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues above zero of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out.
    """
    scale = float(np.trace(matrix)) if len(matrix) else 0.0
    if scale <= 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    form = _tridiagonal(matrix)
    low, high = 4 * len(matrix) * EPS * scale, 1.001 * scale
    wanted = min(most, _count_above(form, low))
    top = high
    while _count_above(form, low) > wanted and top - low > 4 * EPS * scale:
        middle = (low + top) / 2
        low, top = (middle, top) if _count_above(form, middle) >= wanted else (low, middle)
    open_slices, found = [(low, high)], []
    while open_slices:
        a, b = open_slices.pop()
        inside = _count_above(form, a) - _count_above(form, b)
        if inside > SLICE and b - a > 1e-9 * scale:
            open_slices += [(a, (a + b) / 2), ((a + b) / 2, b)]
        elif inside:
            found.append(_within(matrix, a, b, inside, scale))
    # One more Rayleigh-Ritz step makes vectors of neighbouring slices orthogonal too.
    basis, _ = np.linalg.qr(np.hstack(found))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    axes = (basis @ turned)[:, ::-1]
    if (values > low - 4 * len(matrix) * EPS * scale).sum() != _count_above(form, low):
        raise ArithmeticError("a component is missing")
    axes = axes * np.where(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])] < 0, -1, 1)
    return values[::-1][:wanted], axes[:, :wanted]


def grid_points(vector: Column, steps: int, origin: int) -> Column:
    """Each entry as the whole number ``floor(steps * entry) + origin``; NULL if the vector or an entry is NULL or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(origin)))


def _summed(fit: DataFrame, make: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[tuple[int, int], float]:
    """Totals over all vectors, by place, of the matrix that ``make`` computes from a block of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for points in _by_length(batch.column(0)).values():
                size, made = points[1].shape[1], make(points[1])
                totals[size] = totals[size] + made if size in totals else made
        for size, total in totals.items():
            i, j = np.nonzero(np.ones_like(total, bool))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), size)), pa.array(i), pa.array(j), pa.array(total.ravel())], names=["size", "i", "j", "v"])

    made = fit.mapInArrow(run, f"size long, i long, j long, v {kind}")
    return {(r[0], r[1], r[2]): r[3] for r in made.groupBy("size", "i", "j").agg(F.sum("v")).collect()}


def _by_length(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Places and values, as a matrix, of the vectors of each length but 0."""
    lengths = np.diff(column.offsets.to_numpy())
    flat, places = column.flatten().to_numpy(zero_copy_only=False), {}
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == size)
        places[size] = at, flat[starts[at][:, None] + np.arange(size)]
    return places


def fit_whitening(points: DataFrame, column: str, most: int = 16) -> Whitening:
    """The ``most`` leading components of the different vectors of whole numbers in a column.

    NULL and empty vectors are left out, and so are vectors of another length than most
    have (of equally common lengths the greatest counts). Vectors that do not differ have no component.
    """
    fit = stored(points.where(F.size(column) > 0).select(column).distinct(), "vectors")
    sums = _summed(fit, lambda x: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]), "long")
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, None)
    n, d = max((count, size) for (size, i, j), count in sums.items() if i == 1 and j == 0)
    total = np.array([sums[d, 0, j] for j in range(d)], np.int64)
    fit = fit.where(F.size(column) == d)

    def covariance(axes: np.ndarray) -> np.ndarray:
        def products(x: np.ndarray) -> np.ndarray:
            turned = _centred(x, total, n) @ axes
            return turned.T @ turned

        found = _summed(fit, products, "double")
        k = axes.shape[1]
        return np.array([[found[d, i, j] for j in range(k)] for i in range(k)]) / n

    spread = covariance(np.eye(d))
    values, axes = leading_components((spread + spread.T) / 2, most)
    if not len(values):
        return Whitening(n, total, values, axes, 0.0, None)
    # ``_summed`` files totals under the length of the vectors, also for the fewer whitened dimensions.
    error = float(np.abs(covariance(axes / np.sqrt(values)) - np.eye(len(values))).max())
    return Whitening(n, total, values, axes, float(np.trace(spread)), error)


def _centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """``x - sums / n``, without rounding away what a large common part would hide."""
    whole = sums // n
    return (x - whole).astype(np.float64) - (sums - n * whole) / n


def whiten(points: DataFrame, model: Whitening, column: str, into: str = "whitened") -> DataFrame:
    """``points`` with the coordinates of each vector along the model's components, each of variance 1 over the fitted list.

    Adds ``into`` (an array, component 1 first) and ``deviation``, the sum over the dimensions of
    ``(n * x - sums) ** 2``, exact, NULL where it does not fit a long. Rows whose vector is NULL or not as long
    as the model's are left out. Columns with the new names are replaced.
    """
    kept = [c for c in points.columns if c not in (into, "deviation", column)]
    axes = model.axes / np.sqrt(model.values)
    names = [*kept, into, "deviation"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.columns[-1].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            made = _centred(x, model.sums, model.n) @ axes
            # Whole numbers wrap around at 2 ** 64, so a total that fits is exact.
            far = model.n * x - model.sums
            fits = (_centred(x, model.sums, model.n) ** 2).sum(1) * float(model.n) ** 2 < 0.999 * 2.0**63
            offsets = pa.array((np.arange(len(x) + 1) * made.shape[1]).astype(np.int32))
            turned = pa.ListArray.from_arrays(offsets, pa.array(made.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], turned, pa.array((far * far).sum(1), mask=~fits)], names=names)

    source = points.where((F.size(column) > 0) & (F.size(column) == len(model.sums))).select(*[points[c] for c in kept], points[column].alias("__points"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-1])
    return source.mapInArrow(run, f"{schema}`{into}` array<double>, deviation long")
