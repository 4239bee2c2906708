"""Removal of lines that many documents share: menus, licence notes, footers.

Lines are exploded as hashes, documents are counted per hash, and each document is put
together again without the positions whose hash is over the limit. The text moves once, to
meet those positions. All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import ASCII_SPACE, fold_ascii, stage


def line_keys(text: Column) -> Column:
    """A 128-bit hash per line, equal for lines that differ only in A-Z case and in
    white space at the ends; NULL for blank lines, which are never dropped."""

    def key(line: Column) -> Column:
        stripped = F.btrim(line, F.lit(ASCII_SPACE))
        return F.when(stripped != "", F.md5(stripped))

    return F.transform(F.split(fold_ascii(text), "\n", -1), key)


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10
) -> DataFrame:
    """Drop every line whose key occurs in ``min_docs`` or more documents.

    Returns the rows of ``docs`` with all their columns, ``text_col`` holding the lines
    that stay, joined by newlines, and two counts: ``n_lines`` before dropping and
    ``n_dropped``. Columns of these names are replaced. A NULL or empty text is one
    empty line and comes back as empty; repeated rows count as documents of their own. An empty table gives no rows.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    # Rows that agree in id and text drop the same lines, so they may share the positions.
    tag = F.xxhash64("text").alias("tag")
    keyed = stage(rows.select("id", tag, line_keys(F.col("text")).alias("keys")), "line_keys")

    shared = (
        keyed.select(F.explode(F.array_distinct("keys")).alias("key"))
        .where("key IS NOT NULL")
        .groupBy("key")
        .count()
        .where(F.col("count") >= min_docs)
        .select("key")
    )
    # Only lines that can be dropped meet the shared keys: blank ones stay behind.
    drops = (
        keyed.select("id", "tag", F.posexplode("keys").alias("pos", "key"))
        .where("key IS NOT NULL")
        .join(shared, "key")
        .groupBy(F.col("id").alias("drop_id"), F.col("tag").alias("drop_tag"))
        .agg(F.sort_array(F.collect_set("pos")).alias("drop"))
    )
    lines = F.split("text", "\n", -1)
    # The runs of lines between dropped ones.
    starts = F.concat(F.array(F.lit(0)), F.transform("drop", lambda at: at + 1))
    ends = F.concat("drop", F.array(F.size("lines")))
    runs = F.zip_with(starts, ends, lambda start, end: F.slice("lines", start + 1, end - start))
    kept = F.when(F.col("drop").isNull(), F.col("lines")).otherwise(F.flatten(runs))
    joined = rows.withColumn("tag", tag).join(
        drops, F.col("id").eqNullSafe(F.col("drop_id")) & (F.col("tag") == F.col("drop_tag")), "left"
    )
    counts = {"n_lines": F.size("lines").cast("long"), "n_dropped": (F.size("lines") - F.size("kept")).cast("long")}
    own = [F.col("row")[c].alias(c) if c != text_col else F.array_join("kept", "\n").alias(c)
           for c in docs.columns if c not in counts]
    return joined.withColumn("lines", lines).withColumn("kept", kept).select(*own, *(c.alias(n) for n, c in counts.items()))
