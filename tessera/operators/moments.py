"""Count, mean and population variance, directly or merged from partial summaries.

``moments`` uses Spark's central-moment aggregates, which keep ``(n, mean, M2)`` per task
and merge them pairwise (the update of Chan, Golub and LeVeque), so the result does not
depend on how rows are split into tasks and does not suffer the cancellation of
``E[x²] - E[x]²``.

``merge_moments`` combines stored partials without the raw rows:
``N = Σnᵢ``, ``μ = Σnᵢμᵢ / N``, ``v = Σnᵢ(vᵢ + (μᵢ - μ)²) / N``. The second sum is centred on
``μ``, which is computed first as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def moments(
    df: DataFrame, col: str, by: Sequence[str] = (), names: tuple[str, str, str] = ("n", "mean", "var_pop")
) -> DataFrame:
    """``n`` (non-NULL values), ``mean`` and ``var_pop``; both NULL when ``n = 0``.

    With no ``by`` keys the result is one row even for empty input.
    """
    x = F.col(col).cast("double")
    aggs = [
        F.count(x).alias(names[0]),
        F.avg(x).alias(names[1]),
        F.var_pop(x).alias(names[2]),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def merge_moments(
    partials: DataFrame,
    by: Sequence[str] = (),
    n: str = "n",
    mean: str = "mean",
    var: str = "var_pop",
) -> DataFrame:
    """Merge ``(n, mean, var_pop)`` partials; partials with ``n = 0`` contribute nothing.

    Grouped merges join the per-group mean back (one row per group, already aggregated);
    the global merge uses a scalar subquery.
    """
    live = partials.where(F.col(n) > 0).select(
        *by, F.col(n).cast("bigint").alias("_n"), F.col(mean).alias("_m"), F.col(var).alias("_v")
    )
    if by:
        centre = live.groupBy(*by).agg(
            (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("_mu")
        )
        joined = live.join(centre, list(by))
        mu = F.col("_mu")
    else:
        mu = live.agg(F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).scalar()
        joined = live.withColumn("_mu", mu)
        mu = F.col("_mu")
    spread = F.col("_n") * (F.col("_v") + (F.col("_m") - mu) * (F.col("_m") - mu))
    aggs = [
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(n),
        F.first(mu).alias(mean) if by else (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias(mean),
        (F.sum(spread) / F.sum("_n")).alias(var),
    ]
    return joined.groupBy(*by).agg(*aggs) if by else joined.agg(*aggs)
