"""The most frequent items of a huge set, counted exactly in few rows.

Most different phrases of a corpus occur once or twice, yet a plain count has to shuffle
every one of them. Here a first pass only counts hashed buckets. No item occurs more often
than its bucket, so once ``k`` items with a known count are at hand, all buckets below the
lowest of these can be left out, and with them nearly all items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import top_k
from tessera.session import freeze


def exact_top_items(
    df: DataFrame, items_col: str, k: int, buckets: int = 1 << 20, item: str = "item", count: str = "n"
) -> DataFrame:
    """The ``k`` strings that are in the most arrays of ``items_col``, with that number; ties
    go to the smaller string. An array must not hold a string twice.

    ``buckets`` bounds the two tables that are broadcast, to eight bytes each.
    """
    rows = df.select(F.explode(items_col).alias(item))
    bucket = F.pmod(F.xxhash64(item), F.lit(buckets)).alias("bucket")
    sizes = freeze(rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("held")))

    def counted(chosen: DataFrame) -> DataFrame:
        kept = rows.withColumn("bucket", bucket).join(F.broadcast(chosen.select("bucket")), "bucket", "left_semi")
        return top_k(kept.groupBy(item).agg(F.count(F.lit(1)).alias(count)), [F.desc(count), F.asc(item)], k)

    # The fullest buckets are where frequent items are; k of them give a lower bound.
    first = counted(top_k(sizes, [F.desc("held"), F.asc("bucket")], 4 * k)).agg(F.count(F.lit(1)).alias("n"), F.min(count).alias("least")).first()
    return counted(sizes.where(F.col("held") >= (first.least if first.n == k else 0)))
