"""Idempotent sinks for streaming queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"


class BatchPartitionSink:
    """``foreachBatch`` target writing each micro-batch to ``<path>/batch_id=<n>``.

    A replayed batch (after a failure between writing and committing) overwrites its own
    partition, so nothing is counted twice. With update-mode aggregations each batch
    holds the new running values of the keys it changed; ``latest`` reads them back.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame | None:
    """Per key, the values written by the most recent batch (an aggregate, no window)."""
    df = read_batches(spark, path)
    if df is None:
        return None
    payload = F.struct(*[F.col(v) for v in values])
    if keys:
        best = df.groupBy(*keys).agg(F.max_by(payload, F.col(BATCH)).alias("_v"))
        return best.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    best = df.agg(F.max_by(payload, F.col(BATCH)).alias("_v"))
    return best.select(*[F.col(f"_v.{v}").alias(v) for v in values])
