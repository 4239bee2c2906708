"""Rankings over a multi-valued tag column such as ``"rock; pop; indie"``.

A tag list is split at every separator; each piece is trimmed of spaces (U+0020 only) and
empty pieces are dropped. Tags compare exactly (``Rock`` and ``rock`` differ). Counts are
occurrences: a tag repeated in one list counts each time.

Scale notes: every count is a ``groupBy`` whose partial aggregation runs before the
shuffle, so a hot tag holding a third of all rows costs one partial row per task. Top-k
results are at most ``k`` rows, which is the only thing ever broadcast. Leaders are found
by aggregating the maximum per tag and joining back on ``(tag, score)``, never by a window
over all rows of a tag, which would send a hot tag to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.strings import col_of
from tessera.operators.ordering import top_k
from tessera.session import freeze

FREQUENT = 10_000  # tags whose maxima are broadcast


def tag_array(c: str | Column, sep: str = ";") -> Column:
    """Kept tags of a tag-list string, in list order; NULL input gives NULL."""
    pieces = F.transform(F.split(col_of(c), sep, -1), lambda p: F.btrim(p, F.lit(" ")))
    return F.filter(pieces, lambda p: p != F.lit(""))


def explode_tags(
    df: DataFrame,
    tags_col: str,
    keep: Sequence[str] = (),
    sep: str = ";",
    tag_name: str = "tag",
    pos_name: str | None = None,
) -> DataFrame:
    """One row per kept tag occurrence, carrying ``keep`` columns.

    With ``pos_name`` the 1-based position among the row's kept tags is added.
    """
    arr = tag_array(tags_col, sep)
    if pos_name:
        return df.select(*keep, F.posexplode(arr).alias("_p", tag_name)).select(
            *keep, (F.col("_p") + 1).cast("int").alias(pos_name), tag_name
        )
    return df.select(*keep, F.explode(arr).alias(tag_name))


def explode_raw_pieces(
    df: DataFrame, tags_col: str, keep: Sequence[str] = (), sep: str = ";"
) -> DataFrame:
    """Pieces split at ``sep`` but not trimmed; only exactly empty pieces are dropped."""
    arr = F.filter(F.split(col_of(tags_col), sep, -1), lambda p: p != F.lit(""))
    return df.select(*keep, F.explode(arr).alias("tag_raw"))


def tag_counts(tags: DataFrame, tag_col: str = "tag") -> DataFrame:
    """``(tag, count_tag)`` over exploded occurrences."""
    return tags.groupBy(tag_col).agg(F.count(F.lit(1)).alias("count_tag"))


def top_tags(
    df: DataFrame, tags_col: str = "tags_lastfm", k: int = 10, sep: str = ";"
) -> DataFrame:
    """The ``k`` most frequent tags, ties by tag in code-point order."""
    counts = tag_counts(explode_tags(df, tags_col, sep=sep))
    return top_k(counts, [F.desc("count_tag"), F.asc("tag")], k)


def top_tags_untrimmed(
    df: DataFrame, tags_col: str = "tags_lastfm", k: int = 10, sep: str = ";"
) -> DataFrame:
    """Top tags grouped by the untrimmed piece, the literal semantics of split-then-group.

    ``" rock"`` and ``"rock"`` are separate groups that display alike; ``" "`` displays
    as ``""``.
    """
    counts = (
        explode_raw_pieces(df, tags_col, sep=sep)
        .groupBy("tag_raw")
        .agg(F.count(F.lit(1)).alias("count_tag"))
    )
    best = top_k(counts, [F.desc("count_tag"), F.asc("tag_raw")], k)
    return best.select("tag_raw", F.btrim("tag_raw", F.lit(" ")).alias("tag"), "count_tag")


def distinct_item_tags(
    df: DataFrame, id_col: str, tags_col: str, keep: Sequence[str] = (), sep: str = ";"
) -> DataFrame:
    """One row per distinct (item, tag): the list is de-duplicated inside each row."""
    arr = F.array_distinct(tag_array(tags_col, sep))
    return df.select(id_col, *keep, F.explode(arr).alias("tag"))


def restrict_to_tags(pairs: DataFrame, tags: DataFrame, tag_col: str = "tag") -> DataFrame:
    """Semi-join on a small tag table (a top-k result, so bounded by ``k``)."""
    return pairs.join(F.broadcast(tags.select(tag_col)), tag_col, "left_semi")


def leaders(
    pairs: DataFrame, score_col: str, tag_col: str = "tag", small_tags: bool = False
) -> DataFrame:
    """Rows holding their tag's highest non-NULL score; ties are all kept.

    ``small_tags`` says the tag set is bounded (for example the top ten), so the
    per-tag maxima are broadcast; otherwise they are joined by a shuffle on ``(tag, score)``.
    Before that, rows below the maximum of one of the ``FREQUENT`` most common tags are left
    out, so that the many equal low scores of such a tag don't meet in one task.
    """
    scored = pairs.where(F.col(score_col).isNotNull())
    if small_tags:
        maxima = scored.groupBy(tag_col).agg(F.max(score_col).alias(score_col))
        return scored.join(F.broadcast(maxima), [tag_col, score_col], "inner")
    maxima = freeze(scored.groupBy(tag_col).agg(F.max(score_col).alias(score_col), F.count(F.lit(1)).alias("_n")))
    common = top_k(maxima, [F.desc("_n"), F.asc(tag_col)], FREQUENT).select(tag_col, F.col(score_col).alias("_top"))
    near = scored.join(F.broadcast(common), tag_col, "left").where(
        F.col("_top").isNull() | (F.col(score_col) == F.col("_top"))).drop("_top")
    return near.join(maxima.drop("_n"), [tag_col, score_col], "inner")


def tag_leaders(
    df: DataFrame,
    id_col: str = "mbid",
    name_col: str = "artist_lastfm",
    score_col: str = "scrobbles_lastfm",
    tags_col: str = "tags_lastfm",
    k: int = 10,
    sep: str = ";",
) -> DataFrame:
    """For each of the ``k`` most frequent tags, the items with the highest score."""
    top = top_tags(df, tags_col, k, sep)
    pairs = distinct_item_tags(df, id_col, tags_col, keep=[name_col, score_col], sep=sep)
    best = leaders(restrict_to_tags(pairs, top), score_col, small_tags=True)
    return best.select("tag", id_col, name_col, score_col)


def leaders_per_tag(
    df: DataFrame,
    id_col: str = "mbid",
    name_col: str = "artist_lastfm",
    score_col: str = "scrobbles_lastfm",
    tags_col: str = "tags_lastfm",
    sep: str = ";",
) -> DataFrame:
    """For every tag, the items holding its highest score, ties kept."""
    pairs = distinct_item_tags(df, id_col, tags_col, keep=[name_col, score_col], sep=sep)
    return leaders(pairs, score_col).select("tag", id_col, name_col, score_col)


def top_tag_per_group(
    df: DataFrame, group_col: str, tags_col: str = "tags_lastfm", sep: str = ";"
) -> DataFrame:
    """For every group value, its most frequent tag, ties by tag ascending.

    The winner is the minimum of ``(-count, tag)`` per group: an aggregate with partial
    combining, so a hot group never has to fit one task.
    """
    tags = explode_tags(df, tags_col, keep=[group_col], sep=sep)
    counts = tags.groupBy(group_col, "tag").agg(F.count(F.lit(1)).alias("count_tag"))
    best = counts.groupBy(group_col).agg(
        F.min(F.struct((-F.col("count_tag")).alias("neg"), F.col("tag").alias("tag"))).alias("b")
    )
    return best.select(group_col, F.col("b.tag").alias("tag"), (-F.col("b.neg")).alias("count_tag"))


def tag_pair_counts(
    df: DataFrame, tags: DataFrame, tags_col: str = "tags_lastfm", sep: str = ";"
) -> DataFrame:
    """Items carrying both tags, for each unordered pair of tags from a small tag table.

    The tag table (a top-k result) becomes one scalar array; each item's distinct tags
    are intersected with it and the pairs are formed inside the row, at most
    ``k·(k-1)/2`` per item.
    """
    wanted = tags.agg(F.collect_list("tag")).scalar()
    # The subquery may not sit inside a higher-order function, so the row's tags and the
    # wanted list are projected first and intersected in a second projection.
    staged = df.select(F.array_distinct(tag_array(tags_col, sep)).alias("_t"), wanted.alias("_w"))
    mine = F.array_sort(F.array_intersect(F.col("_t"), F.col("_w")))
    n = F.size(F.col("_m"))
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.transform(
                F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda j: j > i),
                lambda j: F.struct(
                    F.element_at(F.col("_m"), i).alias("tag_a"),
                    F.element_at(F.col("_m"), j).alias("tag_b"),
                ),
            ),
        )
    )
    with_tags = staged.select(mine.alias("_m")).where(F.size("_m") >= 2)
    return (
        with_tags.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("n_artists"))
    )
