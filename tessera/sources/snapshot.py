"""A keyed snapshot table on plain Parquet with idempotent upserts.

Rows are hash-bucketed on the key into ``bucket=<n>`` partitions. An upsert reads only
the buckets its incoming keys touch, reduces old and new rows per key with the caller's
rule, and rewrites just those buckets with dynamic partition overwrite. Re-applying rows
that are already merged leaves every bucket as it was. The merged rows are checkpointed
before the write, so the job never reads a partition it is overwriting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.session import checkpoint_root

BUCKET = "bucket"


class KeyedSnapshot:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        reduce: Callable[[DataFrame], DataFrame],
        buckets: int = 64,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.reduce = reduce
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def read(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def upsert(self, rows: DataFrame) -> None:
        """Merge ``rows`` (same columns as the table) into the snapshot."""
        incoming = self.reduce(rows).withColumn(BUCKET, self._bucket())
        current = self.read()
        if current is None:
            merged = incoming
        else:
            touched = incoming.select(BUCKET).distinct()
            # At most ``buckets`` rows: a bounded broadcast.
            old = current.join(F.broadcast(touched), BUCKET, "left_semi").drop(BUCKET)
            merged = self.reduce(old.unionByName(incoming.drop(BUCKET))).withColumn(
                BUCKET, self._bucket()
            )
        checkpoint_root(self.spark)
        # Several tasks (and files) per bucket, so a large bucket is not written by one task.
        per_bucket = max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions", "200")) // self.buckets)
        sub = F.pmod(F.xxhash64(F.col(self.key), F.lit(1)), F.lit(per_bucket))
        frozen = merged.repartition(BUCKET, sub).checkpoint(eager=True)
        (
            frozen.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.path)
        )
