"""Jobs over the ``artists`` table: tag rankings, leaders, country rollups and loading."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import tags as tg
from tessera.operators.moments import moments
from tessera.operators.ordering import top_k, with_ordinal
from tessera.operators.set_pairs import similar_sets
from tessera.operators.sketches import approx_distinct, approx_top_items, distinct_sketches, running_distinct
from tessera.operators.spelling import name_groups
from tessera.session import run_path
from tessera.sources.tables import read_table
from tessera.sources.sinks import replace_table

ARTISTS = "artists"

# The ten columns of the artist records, as declared by their source schema.
ARTIST_SCHEMA = T.StructType(
    [
        T.StructField("mbid", T.StringType()),
        T.StructField("artist_mb", T.StringType()),
        T.StructField("artist_lastfm", T.StringType()),
        T.StructField("country_mb", T.StringType()),
        T.StructField("country_lastfm", T.StringType()),
        T.StructField("tags_mb", T.StringType()),
        T.StructField("tags_lastfm", T.StringType()),
        T.StructField("listeners_lastfm", T.IntegerType()),
        T.StructField("scrobbles_lastfm", T.IntegerType()),
        T.StructField("ambiguous_artist", T.BooleanType()),
    ]
)


def _artists(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, ARTISTS, list(cols) or None)


def tag_leaders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each of the ten most frequent tags, the artists with the most plays."""
    df = _artists(spark, folder, "mbid", "artist_lastfm", "tags_lastfm", "scrobbles_lastfm")
    return tg.tag_leaders(df, k=k)


def top_tags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return tg.top_tags(_artists(spark, folder, "tags_lastfm"), k=k)


def top_tags_untrimmed(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return tg.top_tags_untrimmed(_artists(spark, folder, "tags_lastfm"), k=k)


def most_scrobbled_artist(spark: SparkSession, folder: str) -> DataFrame:
    df = _artists(spark, folder, "mbid", "artist_mb", "scrobbles_lastfm")
    played = df.where(F.col("scrobbles_lastfm").isNotNull())
    return top_k(played, [F.desc("scrobbles_lastfm"), F.asc("mbid")], 1)


def top_tag_for_country(
    spark: SparkSession, folder: str, country: str = "United Kingdom"
) -> DataFrame:
    df = _artists(spark, folder, "country_lastfm", "tags_lastfm")
    return tg.top_tags(df.where(F.col("country_lastfm") == F.lit(country)), k=1)


def _country(col: str = "country_lastfm") -> F.Column:
    return F.coalesce(F.col(col), F.lit("")).alias(col)


def top_countries_by_listeners(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    df = _artists(spark, folder, "country_lastfm", "listeners_lastfm")
    totals = df.groupBy(_country()).agg(
        F.sum(F.col("listeners_lastfm").cast("bigint")).alias("total_listeners")
    )
    return top_k(totals, [F.desc_nulls_last("total_listeners"), F.asc("country_lastfm")], k)


def artist_tag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    df = _artists(spark, folder, "mbid", "artist_lastfm", "tags_lastfm", "scrobbles_lastfm")
    exploded = tg.explode_tags(
        df, "tags_lastfm", keep=["mbid", "artist_lastfm", "scrobbles_lastfm"], pos_name="pos"
    )
    return exploded.select("mbid", "pos", "tag", "artist_lastfm", "scrobbles_lastfm")


def top_tag_artist_pairs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    df = _artists(spark, folder, "mbid", "artist_lastfm", "tags_lastfm", "scrobbles_lastfm")
    pairs = tg.distinct_item_tags(df, "mbid", "tags_lastfm", keep=["artist_lastfm", "scrobbles_lastfm"])
    kept = tg.restrict_to_tags(pairs, tg.top_tags(df, k=k))
    return kept.select("mbid", "tag", "artist_lastfm", "scrobbles_lastfm")


def tag_max_scrobbles(spark: SparkSession, folder: str) -> DataFrame:
    df = _artists(spark, folder, "tags_lastfm", "scrobbles_lastfm")
    tags = tg.explode_tags(df, "tags_lastfm", keep=["scrobbles_lastfm"])
    return tags.groupBy("tag").agg(F.max("scrobbles_lastfm").alias("max_scrobbles"))


def leaders_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    df = _artists(spark, folder, "mbid", "artist_lastfm", "tags_lastfm", "scrobbles_lastfm")
    return tg.leaders_per_tag(df)


def artists_by_scrobbles(spark: SparkSession, folder: str) -> DataFrame:
    df = _artists(spark, folder, "mbid", "artist_lastfm", "scrobbles_lastfm")
    ranked = with_ordinal(df, [F.desc_nulls_last("scrobbles_lastfm"), F.asc("mbid")])
    return ranked.select("pos", "mbid", "artist_lastfm", "scrobbles_lastfm")


def top_tag_per_country(spark: SparkSession, folder: str) -> DataFrame:
    df = _artists(spark, folder, "country_lastfm", "tags_lastfm").select(_country(), "tags_lastfm")
    return tg.top_tag_per_group(df, "country_lastfm")


def tag_cooccurrence(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    df = _artists(spark, folder, "tags_lastfm")
    return tg.tag_pair_counts(df, tg.top_tags(df, k=k))


def listener_moments_by_country(spark: SparkSession, folder: str) -> DataFrame:
    df = _artists(spark, folder, "country_lastfm", "listeners_lastfm").select(
        _country(), F.col("listeners_lastfm").cast("double").alias("x")
    )
    return moments(df, "x", by=["country_lastfm"])


def approx_top_tags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    tags = tg.explode_tags(_artists(spark, folder, "tags_lastfm"), "tags_lastfm")
    return approx_top_items(tags, "tag", k)


def approx_distinct_tags(spark: SparkSession, folder: str) -> DataFrame:
    tags = tg.explode_tags(_artists(spark, folder, "tags_lastfm"), "tags_lastfm")
    return approx_distinct(tags, "tag", rsd=0.01, name="distinct_tags")


def save_top_tags_table(
    spark: SparkSession, folder: str, table: str = "top_tags", k: int = 10
) -> DataFrame:
    """Store the top tags as a named table (replacing it) and read it back by name."""
    return replace_table(top_tags(spark, folder, k), table)


def load_artists(spark: SparkSession, folder: str, table: str = "artists_loaded") -> DataFrame:
    """Load artist records under the declared schema into a managed table.

    Blank text fields of the delimited source read as empty strings, so NULL strings
    become ``""``; integer and boolean NULLs stay NULL. Overwriting makes loading twice
    leave the same table.
    """
    df = _artists(spark, folder)
    typed = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ARTIST_SCHEMA.fields])
    strings = [f.name for f in ARTIST_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    return replace_table(typed.fillna("", subset=strings), table)


def artist_catalogue_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One catalogue entry per artist name, so that rankings count no artist twice.

    Names compare exactly; an entry without a name stays alone. The merged entry has the
    ``mbid`` of the most played one (ties to the smallest), the highest listener and play
    counts, and all distinct tags in order. Entries are first combined per name and tag,
    so a name with very many entries never gathers more than its distinct tags.
    """
    unnamed = F.coalesce(F.col("artist_lastfm"), F.lit("")) == ""
    order = F.struct(F.col("scrobbles_lastfm").isNull(), -F.col("scrobbles_lastfm").cast("long"), "mbid")
    tags = F.array_distinct(F.coalesce(tg.tag_array("tags_lastfm"), F.array().cast("array<string>")))
    entries = _artists(spark, folder).select(
        "artist_lastfm", F.when(unnamed, F.col("mbid")).alias("alone"), order.alias("best"), "listeners_lastfm",
        "scrobbles_lastfm", F.posexplode_outer(tags).alias("pos", "tag"))
    first = F.when(F.coalesce("pos", F.lit(0)) == 0, 1)  # one of an entry's rows counts it
    highest = [F.max("listeners_lastfm").alias("listeners_lastfm"), F.max("scrobbles_lastfm").alias("scrobbles_lastfm")]
    per_tag = entries.groupBy("artist_lastfm", "alone", "tag").agg(
        F.count(first).alias("n"), F.min("best").alias("best"), *highest)
    merged = per_tag.groupBy("artist_lastfm", "alone").agg(
        F.min("best").alias("best"), F.sum("n").alias("n_entries"), F.array_sort(F.collect_list("tag")).alias("tags"), *highest)
    return merged.select("best.mbid", "artist_lastfm", "n_entries", "tags", "listeners_lastfm", "scrobbles_lastfm")


def similar_artists(spark: SparkSession, folder: str, similarity: Fraction = Fraction(3, 5), least: int = 5) -> DataFrame:
    """Pairs of artists whose tag sets largely agree, for recommendations and to spot artists
    entered twice. Artists with fewer than ``least`` different tags say too little."""
    tagged = _artists(spark, folder, "mbid", "tags_lastfm").select(
        "mbid", F.array_distinct(tg.tag_array("tags_lastfm")).alias("tags"))
    pairs = similar_sets(tagged, "mbid", "tags", similarity, least)
    return pairs.select(F.col("id_a").alias("mbid_a"), F.col("id_b").alias("mbid_b"), "n_shared", "similarity")


def artist_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every artist name with the usual spelling of its group, so that rankings can count
    misspelt names as one artist."""
    names = _artists(spark, folder, "artist_lastfm").where("artist_lastfm != ''").groupBy("artist_lastfm").agg(
        F.count(F.lit(1)).alias("n_entries"))
    return name_groups(names, "artist_lastfm", "n_entries")


def store_tag_sketches(spark: SparkSession, folder: str, path: str) -> None:
    """Store one summary per country: its listeners and a sketch of its artists' tags."""
    country = F.coalesce("country_lastfm", F.lit("")).alias("country_lastfm")
    artists = _artists(spark, folder, "country_lastfm", "tags_lastfm", "listeners_lastfm")
    listeners = artists.groupBy(country).agg(F.coalesce(F.sum("listeners_lastfm"), F.lit(0)).alias("listeners"))
    tags = tg.explode_tags(artists.withColumn("country_lastfm", country), "tags_lastfm", keep=["country_lastfm"])
    sketches = distinct_sketches(tags, "country_lastfm", "tag")
    listeners.join(sketches, "country_lastfm", "left").write.parquet(path)


def tags_of_countries(spark: SparkSession, path: str, countries: list[str]) -> int:
    """About how many different tags some countries have together, from stored summaries."""
    stored = spark.read.parquet(path).where(F.col("country_lastfm").isin(countries))
    return stored.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("n")).first().n


def tag_coverage_by_country(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """How many different tags the countries with the most listeners cover together."""
    out = path or run_path(spark, "artists", "tag_sketches")
    store_tag_sketches(spark, folder, out)
    order = [F.desc("listeners"), F.asc("country_lastfm")]
    ranked = running_distinct(spark.read.parquet(out), order, "covered").withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "country_lastfm", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("own_tags"),
                         F.coalesce("covered", F.lit(0)).alias("covered_tags"))
