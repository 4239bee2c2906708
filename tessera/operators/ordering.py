"""Sorting, top-k and global ordinals without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import freeze

# monotonically_increasing_id puts the partition index in the upper 31 bits and the
# row's position within its partition in the lower 33 bits.
_ROW_BITS = 33


def partition_count(df: DataFrame) -> int:
    """``spark.sql.shuffle.partitions`` (sized for the data by whoever runs the job), and
    at least one partition per core."""
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``.

    ``orderBy`` directly followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    task keeps its own ``k`` best rows and only those reach the final merge, so no full
    sort happens. ``order`` should end in a unique key to make ties deterministic.
    """
    return df.orderBy(*order).limit(k)


def with_ordinal(
    df: DataFrame, order: Sequence[Column], name: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Add a 1-based position under a total ``order`` (ends in a unique key), no gaps.

    An unpartitioned ``row_number()`` would move every row to one task. Instead the rows
    are range-partitioned on the order keys and sorted within each partition; a row's
    position is its index in its partition plus the number of rows in all earlier
    partitions. The per-partition counts form a table with one row per partition, small
    by construction, which is broadcast back. The placed rows are checkpointed first:
    range bounds come from a sample, so planning the exchange once for the counts and once
    for the rows could put a row in two different partitions.
    """
    n = partitions or partition_count(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = freeze(ranged.withColumn("_mid", mid)).select(
        "*",
        F.shiftright(F.col("_mid"), _ROW_BITS).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _ROW_BITS), _ROW_BITS)).alias(
            "_idx"
        ),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        "_part", (F.sum("_cnt").over(w) - F.col("_cnt")).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_idx") + F.lit(1))
        .drop("_mid", "_part", "_idx", "_offset")
    )
