"""Exact duplicates by content-defined chunk recipes.

A text is cut at the first sentence end or line break past a minimum length, so equal
texts are cut alike. Every chunk gets a 128-bit identifier, and two texts are equal when
their ordered identifier lists are equal. Only distinct chunks travel through a shuffle,
to verify that no identifier stands for two different chunks; long documents themselves
never move. All steps are built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import fold_ascii, stage

CHUNK = r"(?s).{512,4096}?(?<=[.!?\n])|.{1,4096}"


def hash_pair(chunk: Column) -> Column:
    """Two differently seeded 64-bit hashes of a chunk."""
    return F.struct(F.xxhash64(chunk).alias("a"), F.xxhash64(F.lit(1), chunk).alias("b"))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    identify: Callable[[Column], Column] = hash_pair,
) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest id of its group),
    ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text. NULL and empty
    texts form one group. A row without an id is kept only where no row of its group has
    one. An empty table gives an empty result; other columns are ignored.

    If ``identify`` ever gives two different chunks the same identifier, the chunks
    themselves take the place of the identifiers, so the result is exact in any case.
    """
    text = fold_ascii(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    chunked = texts.withColumn("chunks", F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)))

    distinct = chunked.select(F.explode("chunks").alias("chunk")).select(
        identify(F.col("chunk")).alias("id"), "chunk"
    ).distinct()
    clashes = distinct.groupBy("id").count().where("count > 1")
    recipe = F.col("chunks") if not clashes.isEmpty() else F.transform("chunks", identify)

    recipes = stage(
        chunked.select("doc_id", recipe.alias("recipe"), F.sha2("text", 256).alias("text_sha256")),
        "recipes",
    )
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return recipes.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
