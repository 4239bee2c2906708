"""Holdout splits and k-fold cross-validation for the least-squares models.

Both splits need exact positions, so they use ``with_ordinal`` (range partitioning plus
per-partition offsets) instead of an unpartitioned window. Cross-validation aggregates
the Gram statistics once per fold in a single grouped aggregate; each training set's
statistics are the total minus its fold's. Scoring then attaches the ``k`` fitted models
(a ``k``-row table, broadcast) to the rows of their fold, and the fold errors come from
one more grouped aggregate over squared residuals, which avoids the cancellation of
deriving the error from the sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import dot_constant
from tessera.ml.solvers import GramStats, gram_by
from tessera.operators.ordering import with_ordinal


def holdout_split(
    df: DataFrame, order: Sequence[Column], fraction: float = 0.7, name: str = "split"
) -> DataFrame:
    """Label rows ``train`` for the first ``floor(fraction·n)`` under ``order``, else
    ``test``. The product is taken in double arithmetic."""
    n = df.agg(F.count(F.lit(1))).scalar()
    cut = F.floor(F.lit(float(fraction)) * n.cast("double"))
    ranked = with_ordinal(df, order, name="_pos")
    return ranked.withColumn(name, F.when(F.col("_pos") <= cut, "train").otherwise("test")).drop("_pos")


def assign_folds(df: DataFrame, id_col: str, k: int, seed: int = 0, name: str = "fold") -> DataFrame:
    """Folds ``0..k-1`` of sizes differing by at most one, repeatable for a seed.

    Rows are ordered by a seeded hash of the id (ties by id) and dealt out in turn.
    """
    order = [F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col)]
    ranked = with_ordinal(df, order, name="_pos")
    return ranked.withColumn(name, ((F.col("_pos") - 1) % k).cast("int")).drop("_pos")


def fold_models(
    stats: dict[int, GramStats], fit: Callable[[GramStats], np.ndarray]
) -> dict[int, np.ndarray]:
    total = None
    for s in stats.values():
        total = s if total is None else total + s
    return {f: fit(total - s) for f, s in stats.items()}


def cross_validated_mse(
    df: DataFrame,
    features: str,
    label: str,
    dim: int,
    fold_col: str,
    fit: Callable[[GramStats], np.ndarray],
) -> tuple[float, dict[int, float]]:
    """Unweighted mean over folds of the test MSE of a model fitted on the other folds."""
    labelled = df.where(F.col(label).isNotNull())
    stats = gram_by(labelled, features, label, dim, by=fold_col)
    models = fold_models(stats, fit)
    spark = df.sparkSession
    rows = [(int(f), [float(v) for v in w]) for f, w in models.items()]
    table = spark.createDataFrame(rows, f"{fold_col} int, _w array<double>")
    scored = labelled.join(F.broadcast(table), fold_col)
    x = F.col(features)
    pred = sum((x.getItem(i) * F.col("_w").getItem(i) for i in range(dim)), F.col("_w").getItem(dim))
    err = (F.col(label) - pred) * (F.col(label) - pred)
    per_fold = scored.groupBy(fold_col).agg(F.avg(err).alias("mse")).collect()
    mses = {int(r[fold_col]): float(r["mse"]) for r in per_fold}
    return float(np.mean(list(mses.values()))), mses


def mse(df: DataFrame, label: str, prediction: Column) -> DataFrame:
    """``n`` labelled rows and their mean squared error (NULL when ``n = 0``)."""
    labelled = df.where(F.col(label).isNotNull())
    err = (F.col(label) - prediction) * (F.col(label) - prediction)
    return labelled.agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse"))


def prediction_column(features: str, weights: Sequence[float]) -> Column:
    return dot_constant(F.col(features), weights[:-1]) + F.lit(float(weights[-1]))
