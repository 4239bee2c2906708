"""Least squares from one distributed aggregate.

Full-batch gradient descent on mean squared error only ever needs
``A = X̃ᵀX̃ / n`` and ``b = X̃ᵀy / n`` (``X̃`` has a trailing column of ones for the intercept):
the gradient at ``θ`` is ``2(Aθ - b)``. One Spark aggregate therefore does all the data
work, whatever the iteration count, and the descent runs on a ``(d+1)²`` matrix on the
driver (Chu et al., 2006).

Small dimensions use one ``sum`` column per matrix entry. Wider ones use Spark's dense
covariance kernel, with one pass per group where statistics are grouped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

WIDE = 24


@dataclass
class GramStats:
    n: int
    A: np.ndarray  # (d+1, d+1), mean of x̃x̃ᵀ
    b: np.ndarray  # (d+1,), mean of x̃·y
    yy: float  # mean of y²

    @property
    def dim(self) -> int:
        return self.A.shape[0] - 1

    def __add__(self, other: "GramStats") -> "GramStats":
        n = self.n + other.n
        if n == 0:
            return GramStats(0, np.zeros_like(self.A), np.zeros_like(self.b), 0.0)
        wa, wb = self.n / n, other.n / n
        return GramStats(n, wa * self.A + wb * other.A, wa * self.b + wb * other.b, wa * self.yy + wb * other.yy)

    def __sub__(self, other: "GramStats") -> "GramStats":
        n = self.n - other.n
        if n <= 0:
            return GramStats(0, np.zeros_like(self.A), np.zeros_like(self.b), 0.0)
        wa, wb = self.n / n, other.n / n
        return GramStats(n, wa * self.A - wb * other.A, wa * self.b - wb * other.b, wa * self.yy - wb * other.yy)


def _entries(x: Column, dim: int) -> list[Column]:
    return [x.getItem(i) for i in range(dim)] + [F.lit(1.0)]


def gram_sums(x: Column, y: Column, dim: int) -> list[Column]:
    """The aggregates that ``gram_of`` turns into ``GramStats``. All are counts or sums, so
    partial results of separate rows can be added."""
    e = _entries(x, dim)
    sums = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    for i in range(dim + 1):
        sums.append(F.sum(e[i] * y).alias(f"b{i}"))
        sums += [F.sum(e[i] * e[j]).alias(f"a{i}_{j}") for j in range(i, dim + 1)]
    return sums


def gram_of(row: Row, dim: int) -> GramStats:
    n = int(row["n"])
    A = np.zeros((dim + 1, dim + 1))
    b = np.array([row[f"b{i}"] or 0.0 for i in range(dim + 1)])
    for i in range(dim + 1):
        for j in range(i, dim + 1):
            A[i, j] = A[j, i] = row[f"a{i}_{j}"] or 0.0
    return GramStats(n, A / max(n, 1), b / max(n, 1), (row["yy"] or 0.0) / max(n, 1))


def gram_by(
    df: DataFrame, features: str, label: str, dim: int, by: str | None = None
) -> dict[object, GramStats]:
    """``GramStats`` of rows with a label, per value of ``by`` (or one group ``None``).

    The number of groups must be small (folds, not rows): each group is one result row.
    """
    data = df.where(F.col(label).isNotNull())
    x = F.col(features)
    y = F.col(label).cast("double")
    keys = [by] if by else []
    if dim <= WIDE:
        sums = gram_sums(x, y, dim)
        rows = (data.groupBy(*keys).agg(*sums) if keys else data.agg(*sums)).collect()
        return {(r[by] if by else None): gram_of(r, dim) for r in rows}
    if by is None:
        return {None: _gram_dense(data, x, y, dim)}
    groups = [r[0] for r in data.select(by).distinct().collect()]
    return {g: _gram_dense(data.where(F.col(by).eqNullSafe(F.lit(g))), x, y, dim) for g in groups}


def _gram_dense(data: DataFrame, x: Column, y: Column, dim: int) -> GramStats:
    """Wide dense features through Spark's own covariance kernel.

    ``Correlation.corr`` runs the JVM's blocked Gramian aggregate over ``z = [x, y]``; with
    the column means and variances from one ``Summarizer`` pass, ``Σzzᵀ`` is recovered as
    ``(n - 1)·Cov + n·μμᵀ``. Constant columns have an undefined correlation and zero
    covariance.
    """
    z = data.select(array_to_vector(F.concat(x, F.array(y))).alias("z"))
    if not z.take(1):
        return GramStats(0, np.zeros((dim + 1, dim + 1)), np.zeros(dim + 1), 0.0)
    s = z.agg(Summarizer.metrics("mean", "variance", "count").summary(F.col("z")).alias("s")).first().s
    n = int(s["count"]) if s is not None else 0
    if n == 0:
        return GramStats(0, np.zeros((dim + 1, dim + 1)), np.zeros(dim + 1), 0.0)
    mean = s.mean.toArray()
    if n == 1:
        corr, var = np.zeros((dim + 1, dim + 1)), np.zeros(dim + 1)
    else:
        corr = Correlation.corr(z, "z").first()[0].toArray()
        var = np.nan_to_num(s.variance.toArray(), nan=0.0)
    sd = np.sqrt(np.clip(var, 0.0, None))
    cov = np.nan_to_num(corr, nan=0.0) * np.outer(sd, sd)
    zz = ((n - 1) * cov + n * np.outer(mean, mean)) / n
    A = np.empty((dim + 1, dim + 1))
    A[:dim, :dim] = zz[:dim, :dim]
    A[:dim, dim] = A[dim, :dim] = mean[:dim]
    A[dim, dim] = 1.0
    b = np.append(zz[:dim, dim], mean[dim])
    return GramStats(n, A, b, float(zz[dim, dim]))


def gram(df: DataFrame, features: str, label: str, dim: int) -> GramStats:
    stats = gram_by(df, features, label, dim)
    return stats.get(None, GramStats(0, np.zeros((dim + 1, dim + 1)), np.zeros(dim + 1), 0.0))


def least_squares(stats: GramStats) -> np.ndarray:
    """Minimum-norm solution of ``Aθ = b``; unique fitted values even when features are
    collinear."""
    if stats.n == 0:
        raise ValueError("no labelled rows to fit")
    theta, *_ = np.linalg.lstsq(stats.A, stats.b, rcond=None)
    return theta


def ridge_errors(folds: Sequence[GramStats], strengths: Sequence[float]) -> list[float]:
    """Cross-validated mean squared error of ridge regression for each strength.

    Each fold is scored by weights fitted on the others, which minimise the mean squared error
    plus strength times the sum of squared weights, the intercept left out. One
    eigendecomposition per fold serves all strengths. Folds weigh equally.
    """
    errors = np.zeros(len(strengths))
    for i, held in enumerate(folds):
        rest = sum((f for j, f in enumerate(folds) if j != i), GramStats(0, np.zeros_like(held.A), np.zeros_like(held.b), 0.0))
        d = rest.dim
        mean = rest.A[:d, d]
        values, vectors = np.linalg.eigh(rest.A[:d, :d] - np.outer(mean, mean))
        towards = vectors.T @ (rest.b[:d] - mean * rest.b[d])
        for k, strength in enumerate(strengths):
            w = vectors @ (towards / (np.maximum(values, 0.0) + strength))
            theta = np.append(w, rest.b[d] - mean @ w)
            errors[k] += theta @ held.A @ theta - 2 * held.b @ theta + held.yy
    return (errors / len(folds)).tolist()


@dataclass
class DescentResult:
    theta: np.ndarray
    steps: int
    converged: bool


def gradient_descent(
    stats: GramStats,
    lr: float,
    tol: float,
    max_iter: int | None = None,
    theta0: np.ndarray | None = None,
) -> DescentResult:
    """Plain full-batch descent ``θ ← θ - lr·2(Aθ - b)`` from ``theta0`` (zeros), stopping
    after the first step whose change has Euclidean norm at most ``tol``.

    The steps obey ``Δₛ = Mˢ Δ₀`` with ``M = I - 2·lr·A`` symmetric, so in the eigenbasis of
    ``A`` every component of the change shrinks geometrically and ``‖Δₛ‖`` never grows.
    The stopping step is found by bisection on that norm and the weights after it by the
    geometric sums; this equals iterating the update, without a loop over millions of
    tiny steps. Descent converges only when ``lr < 1 / λmax(A)``; otherwise it raises.
    """
    if stats.n == 0:
        raise ValueError("no labelled rows to fit")
    d = stats.A.shape[0]
    t0 = np.zeros(d) if theta0 is None else np.asarray(theta0, dtype=float)
    lam, Q = np.linalg.eigh(stats.A)
    lam = np.clip(lam, 0.0, None)
    mu = 1.0 - 2.0 * lr * lam
    delta0 = -2.0 * lr * (stats.A @ t0 - stats.b)
    c = Q.T @ delta0
    live = np.abs(c) > 1e-300
    if np.any(live & (np.abs(mu) >= 1.0) & (lam > 0)):
        raise ValueError(
            f"gradient descent diverges: learning rate {lr} must be below 1/λmax = {1.0 / lam.max():.6g}"
        )

    def norm_at(s: int) -> float:
        with np.errstate(under="ignore"):
            return float(np.sqrt(np.sum((np.abs(mu) ** (2.0 * s)) * c * c)))

    cap = max_iter if max_iter is not None else 1 << 62
    if norm_at(0) <= tol:
        s = 0
    else:
        lo, hi = 0, 1
        while hi < cap and norm_at(hi) > tol:
            lo, hi = hi, min(hi * 2, cap)
        if norm_at(hi) > tol:
            s = cap - 1
            converged = False
            return DescentResult(_after(t0, Q, mu, c, s + 1), s + 1, converged)
        while hi - lo > 1:
            mid = (lo + hi) // 2
            if norm_at(mid) <= tol:
                hi = mid
            else:
                lo = mid
        s = hi
    theta = _after(t0, Q, mu, c, s + 1)
    if not np.all(np.isfinite(theta)):
        raise ValueError("gradient descent produced non-finite weights")
    return DescentResult(theta, s + 1, True)


def _after(t0: np.ndarray, Q: np.ndarray, mu: np.ndarray, c: np.ndarray, m: int) -> np.ndarray:
    """Weights after ``m`` steps: ``θ₀ + Q·diag(Σ_{u<m} μᵘ)·c``."""
    with np.errstate(under="ignore", over="ignore", invalid="ignore"):
        one = np.isclose(mu, 1.0, rtol=0.0, atol=1e-15)
        geo = np.where(one, float(m), (1.0 - mu**m) / np.where(one, 1.0, 1.0 - mu))
    return t0 + Q @ (geo * c)


def iterate_descent(stats: GramStats, lr: float, tol: float, max_iter: int, theta0=None) -> DescentResult:
    """The same descent by explicit iteration, for checking and short runs."""
    t = np.zeros(stats.A.shape[0]) if theta0 is None else np.asarray(theta0, dtype=float)
    for step in range(1, max_iter + 1):
        delta = -lr * 2.0 * (stats.A @ t - stats.b)
        t = t + delta
        if np.linalg.norm(delta) <= tol:
            return DescentResult(t, step, True)
    return DescentResult(t, max_iter, False)
