"""Approximate aggregates backed by Spark's built-in sketches.

Each sketch is an ordinary aggregate: tasks build partial sketches, the shuffle moves one
sketch per task, and the merge runs in the final aggregate. Memory per task is fixed by
the sketch size, not by the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_top_items(
    df: DataFrame, col: str, k: int, max_tracked: int = 65536, count_name: str = "approx_count"
) -> DataFrame:
    """Frequent-items sketch (``approx_top_k``): up to ``k`` items with estimated counts.

    The estimate's error is proportional to ``total / max_tracked``; raise ``max_tracked``
    for tighter counts.
    """
    top = df.agg(F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(max_tracked)})").alias("t"))
    return top.select(F.explode("t").alias("e")).select(
        F.col("e.item").alias(col), F.col("e.count").cast("bigint").alias(count_name)
    )


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01, name: str = "n") -> DataFrame:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(name))


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10000, value_type: str = "bigint"
) -> DataFrame:
    """One row per probability: ``q`` and a value from the data whose rank lies within
    ``n / accuracy`` of ``q·n`` (Greenwald-Khanna summary via ``percentile_approx``)."""
    qs = [float(p) for p in probs]
    agg = df.agg(F.percentile_approx(col, qs, accuracy).alias("v"))
    probs_col = F.array(*[F.lit(p) for p in qs])
    return agg.select(
        F.posexplode(probs_col).alias("i", "q"), F.col("v")
    ).select(F.col("q"), F.element_at(F.col("v"), F.col("i") + 1).cast(value_type).alias("price"))


def distinct_sketches(df: DataFrame, by: str, col: str, size: int = 14) -> DataFrame:
    """One mergeable distinct-count sketch per value of ``by``, as ``sketch``. With ``size`` 14
    a sketch has at most 16 KB and an estimate is off by about 0.8 per cent."""
    return df.groupBy(by).agg(F.hll_sketch_agg(col, size).alias("sketch"))


def running_distinct(sketches: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add the distinct count of each row's sketch united with those of all rows before it.

    All sketches pass one window in order, so their number must be small: countries or
    categories, not users.
    """
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sketches.withColumn(name, F.hll_sketch_estimate(F.hll_union_agg("sketch").over(before)))
