"""Vector arithmetic on ``array<double>`` columns.

When the dimension is known the expressions are unrolled into plain arithmetic on
``element_at``, which whole-stage codegen compiles; otherwise they fall back to the
``zip_with``/``aggregate`` higher-order functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.strings import col_of

UNROLL_LIMIT = 32


def _terms_sum(terms: list[Column]) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def dot_constant(x: str | Column, weights: Sequence[float]) -> Column:
    """``x · w`` for a fixed weight vector ``w``."""
    v = col_of(x)
    w = [float(a) for a in weights]
    if len(w) <= UNROLL_LIMIT:
        terms = []
        for i, a in enumerate(w):
            xi = v.getItem(i)
            if a == 1.0:
                terms.append(xi)
            elif a == -1.0:
                terms.append(-xi)
            else:
                terms.append(xi * F.lit(a))
        return _terms_sum(terms)
    lit_w = F.array(*[F.lit(a) for a in w])
    return F.aggregate(F.zip_with(v, lit_w, lambda p, q: p * q), F.lit(0.0), lambda s, t: s + t)


def dot(x: str | Column, y: str | Column, dim: int | None = None) -> Column:
    """``x · y`` of two array columns."""
    a, b = col_of(x), col_of(y)
    if dim is not None and dim <= UNROLL_LIMIT:
        return _terms_sum([a.getItem(i) * b.getItem(i) for i in range(dim)])
    return F.aggregate(F.zip_with(a, b, lambda p, q: p * q), F.lit(0.0), lambda s, t: s + t)


def squared_distance(x: str | Column, y: str | Column, dim: int | None = None) -> Column:
    a, b = col_of(x), col_of(y)
    if dim is not None and dim <= UNROLL_LIMIT:
        terms = []
        for i in range(dim):
            d = a.getItem(i) - b.getItem(i)
            terms.append(d * d)
        return _terms_sum(terms)
    return F.aggregate(
        F.zip_with(a, b, lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda s, t: s + t
    )


def euclidean_distance(x: str | Column, y: str | Column, dim: int | None = None) -> Column:
    return F.sqrt(squared_distance(x, y, dim))


def checked_vector(c: str | Column, dim: int) -> Column:
    """The vector, or a runtime error when its length is not ``dim`` or it is not finite.

    A dot product of unequal arrays would otherwise be NULL and ``NaN > 0`` true, both
    giving plausible but wrong hashes.
    """
    v = col_of(c)
    bad_len = F.size(v) != F.lit(dim)
    non_finite = F.exists(v, lambda e: F.isnan(e) | (F.abs(e) == F.lit(float("inf"))) | e.isNull())
    return (
        F.when(v.isNull(), v)
        .when(bad_len, F.raise_error(F.concat(F.lit(f"vector length differs from {dim}: "), F.size(v).cast("string"))))
        .when(non_finite, F.raise_error(F.lit("vector has a non-finite or null entry")))
        .otherwise(v)
    )
