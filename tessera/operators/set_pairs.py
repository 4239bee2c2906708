"""Pairs of rows whose sets largely agree, found without comparing all pairs.

The sizes of two sets tell how many members they must share to be similar enough. With the
members of all sets in one common order, rare ones first, the first two that they share then
stand near the front of both. Sets are therefore joined on their sizes and on two such members,
a combination that few sets have even where every single member is frequent. Large sets have
many combinations, but there are few such sets: they are joined on the first shared member.
Equal sets are compared once, whatever the number of rows that hold them.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import top_k
from tessera.session import freeze

NONE = -1  # in place of a second member


def _coded(exploded: DataFrame, frequent: int) -> DataFrame:
    """``exploded`` with the number ``code`` of each member and ``n``, how many sets hold it.

    The ``frequent`` most common members are broadcast, so that none is a hot key of the join."""
    counts = exploded.groupBy("member").agg(F.count(F.lit(1)).alias("n"))
    counts = freeze(counts.withColumn("code", F.monotonically_increasing_id()))
    common = F.broadcast(top_k(counts, [F.desc("n"), F.asc("member")], frequent))
    found = exploded.join(common, "member", "left")
    rare = found.where("code IS NULL").drop("n", "code").join(counts, "member")
    return found.where("code IS NOT NULL").unionByName(rare)


def meeting_points(ordered: Column, similarity: Fraction, least: int, paired: int) -> Column:
    """For every size that a similar set can have, the members by which the two can meet."""
    top, bottom = similarity.numerator, similarity.denominator
    size = F.size(ordered)

    def points(other: Column) -> Column:
        shared = F.ceil((size + other) * top / (top + bottom)).cast("int")
        # The last place of the first and of the second shared member.
        first, second = size - shared + 1, size - shared + 2
        ones = F.transform(F.slice(ordered, F.lit(1), first), lambda x: F.struct(
            other.alias("other"), x.alias("first"), F.lit(NONE).cast("long").alias("second")))
        twos = F.flatten(F.transform(F.sequence(F.lit(1), first), lambda i: F.transform(
            F.slice(ordered, i + 1, second - i), lambda y: F.struct(
                other.alias("other"), F.get(ordered, i - 1).alias("first"), y.alias("second")))))
        return F.when((shared > 1) & (F.greatest(size, other) <= paired), twos).otherwise(ones)

    smallest = F.greatest(F.ceil(size * top / bottom), F.lit(least)).cast("int")
    return F.flatten(F.transform(F.sequence(smallest, F.floor(size * bottom / top).cast("int")), points))


def similar_sets(
    df: DataFrame, id_col: str, set_col: str, similarity: Fraction, least: int = 1, frequent: int = 10_000, paired: int = 16
) -> DataFrame:
    """All pairs of rows whose sets have at least the given Jaccard similarity.

    ``set_col`` holds arrays of different non-NULL strings; rows with fewer than ``least``
    members, or NULL, take no part. Returns ``id_a``, ``id_b`` (``id_a < id_b``),
    ``n_shared`` and ``similarity``, each pair once. Ids must be unique.

    Sets of up to ``paired`` members are joined on two members, larger ones on one. The
    ``frequent`` most common members are broadcast.
    """
    top, bottom = similarity.numerator, similarity.denominator
    least = max(1, least)
    rows = df.where(F.size(set_col) >= least).select(F.col(id_col).alias("id"), F.array_sort(set_col).alias("members"))
    # A text that is equal only for equal sets: every member with its length before it.
    key = F.array_join(F.transform("members", lambda m: F.concat_ws(":", F.char_length(m), m)), "")
    rows = freeze(rows.select("id", "members", key.alias("key")))
    different = rows.groupBy("key").agg(F.first("members").alias("members"))
    sets = freeze(different.withColumn("set", F.monotonically_increasing_id()))
    held = freeze(rows.select("id", "key").join(sets.select("key", "set", F.size("members").alias("size")), "key").drop("key"))
    coded = _coded(sets.select("set", F.explode("members").alias("member")), frequent)
    ordered = F.array_sort(F.collect_list(F.struct("n", "code")))["code"]
    placed = coded.groupBy("set").agg(ordered.alias("codes"))
    points = freeze(placed.select("set", "codes", F.inline(meeting_points(F.col("codes"), similarity, least, paired))))

    def side(s: str, mine: str, theirs: str) -> DataFrame:
        return points.select(F.col("set").alias(f"set_{s}"), F.col("codes").alias(f"codes_{s}"), "first", "second",
                             F.size("codes").alias(mine), F.col("other").alias(theirs))

    smaller = side("a", "small", "large").where("small <= large")
    larger = side("b", "large", "small").where("small <= large")
    shared = F.array_intersect("codes_a", "codes_b")
    near = smaller.join(larger, ["small", "large", "first", "second"]).where(
        ((F.col("small") < F.col("large")) | (F.col("set_a") < F.col("set_b")))
        & (F.size(shared) * (top + bottom) >= top * (F.col("small") + F.col("large")))
        # Of several meeting points, the first members that both have find the pair.
        & (F.get(shared, F.lit(0)) == F.col("first"))
        & ((F.col("second") == NONE) | (F.get(shared, F.lit(1)) == F.col("second")))
    ).select("set_a", "set_b", F.size(shared).alias("n_shared"), (F.col("small") + F.col("large") - F.size(shared)).alias("n_all"))

    first, second = (held.select(F.col("set").alias(f"set_{s}"), F.col("id").alias(f"id_{s}")) for s in "ab")
    different = near.join(first, "set_a").join(second, "set_b").select(
        F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"), "n_shared", "n_all")
    sized = held.select(F.col("set").alias("set_b"), F.col("id").alias("id_a"), F.col("size").alias("n_shared"))
    equal = sized.join(second, "set_b").where("id_a < id_b").select(
        "id_a", "id_b", "n_shared", F.col("n_shared").alias("n_all"))
    return different.unionByName(equal).select(
        "id_a", "id_b", "n_shared", (F.col("n_shared") / F.col("n_all")).alias("similarity"))
