"""Groups of names that differ by single characters, without comparing names in pairs.

Leaving out one character turns two names that differ in one place into the same text, cut
at the same place; and it turns a name with one character more into the shorter name. So
names are linked through the texts they leave behind: all names with one text and place are
one edit apart from each other, however many they are, and one link each is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import ASCII_LOWER, ASCII_UPPER
from tessera.session import freeze


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: the smallest node that it is
    connected to, directly or through others.

    Every round points each node at the smallest root around it and then follows that
    node's own root, so distances about halve. Links with one root on both sides are done
    and leave the table.
    """
    roots = freeze(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")))
    open_links = freeze(links.where("a != b").distinct())
    while open_links.take(1):
        both = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lower = both.groupBy(F.col("a").alias("root")).agg(F.min("b").alias("next")).where(F.col("next") < F.col("root"))
        lower = freeze(lower)
        # Follow the new roots until none of them moves on.
        while True:
            step = lower.join(lower.select(F.col("root").alias("next"), F.col("next").alias("last")), "next", "left")
            moved = freeze(step.select("root", F.coalesce("last", "next").alias("next"), F.col("last").isNotNull().alias("moved")))
            lower = moved.drop("moved")
            if not moved.where("moved").take(1):
                break
        roots = freeze(roots.join(lower, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        a, b = (lower.select(F.col("root").alias(s), F.col("next").alias(f"next_{s}")) for s in "ab")
        open_links = freeze(open_links.join(a, "a", "left").join(b, "b", "left").select(
            F.coalesce("next_a", "a").alias("a"), F.coalesce("next_b", "b").alias("b")).where("a != b").distinct())
    return roots


def name_groups(names: DataFrame, name_col: str, count_col: str, least_length: int = 8) -> DataFrame:
    """The usual spelling of every name of ``names(name, count)``, where each name is one row.

    Names are linked when they are equal but for A-Z and a-z, or when both have at least
    ``least_length`` characters and inserting, deleting or replacing one character turns one
    into the other. A group holds all names connected by links. Returns the name and its
    count with ``group_name``, the group's most counted name (ties to the first in code-point
    order), and ``group_size``. NULL names are left out.
    """
    folded = F.translate(name_col, ASCII_UPPER, ASCII_LOWER)
    named = freeze(names.where(F.col(name_col).isNotNull()).withColumn("folded", folded))
    words = named.select(F.col("folded").alias("word")).distinct().where(F.char_length("word") >= least_length)
    places = F.sequence(F.lit(1), F.char_length("word"))
    left = words.select("word", F.explode(places).alias("place")).select(
        "word", "place",
        F.concat(F.expr("substring(word, 1, place - 1)"), F.expr("substring(word, place + 1)")).alias("text"))
    left = freeze(left)
    replaced = left.groupBy("text", "place").agg(F.min("word").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = left.join(replaced, ["text", "place"]).select(F.col("word").alias("a"), "b").where("a != b")
    inserted = left.join(words.select(F.col("word").alias("text")), "text").select(F.col("word").alias("a"), F.col("text").alias("b"))
    groups = linked_groups(links.unionByName(inserted).distinct())

    rooted = named.join(groups.withColumnRenamed("node", "folded"), "folded", "left").withColumn(
        "root", F.coalesce("root", "folded"))
    first = F.min(F.struct((-F.col(count_col)).alias("rarity"), F.col(name_col).alias("name")))
    usual = rooted.groupBy("root").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    return rooted.join(usual, "root").select(name_col, count_col, F.col("first.name").alias("group_name"), "group_size")
