"""Streaming jobs: running counts and moments, tag leaders, and row-wise scoring."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.ml.linreg import LinearRegressionGDModel
from tessera.ml.lsh import HyperplaneLSHModel
from tessera.ml.solvers import gram_of, gram_sums, least_squares
from tessera.operators import tags as tg
from tessera.operators.listings import price_of
from tessera.operators.ordering import top_k
from tessera.operators.tfidf import text_document_frequency
from tessera.streaming.sinks import BATCH, BatchPartitionSink, latest, read_batches


def _update(agg: DataFrame, name: str, checkpoint: str, sink: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(BatchPartitionSink(sink))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _append(rows: DataFrame, name: str, checkpoint: str, sink: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        rows.writeStream.outputMode("append")
        .queryName(name)
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Running tag counts; the top ten are read from the latest totals.

def start_tag_counts(artists: DataFrame, checkpoint: str, sink: str, trigger: dict | None = None) -> StreamingQuery:
    counts = tg.tag_counts(tg.explode_tags(artists, "tags_lastfm"))
    return _update(counts, "tag_counts", checkpoint, sink, trigger)


def read_top_tags(spark: SparkSession, sink: str, k: int = 10) -> DataFrame:
    totals = latest(spark, sink, ["tag"], ["count_tag"])
    if totals is None:
        return spark.createDataFrame([], "tag string, count_tag bigint")
    return top_k(totals, [F.desc("count_tag"), F.asc("tag")], k)


# Tag leaders: each micro-batch stores its tag counts and its own per-tag best rows. The
# global maximum of a tag is the maximum over batches, and every row holding it was a
# best row of its batch, so the partials are enough.

class _LeaderPartials:
    def __init__(self, sink: str):
        self.counts = BatchPartitionSink(f"{sink}/counts")
        self.best = BatchPartitionSink(f"{sink}/best")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts = tg.tag_counts(tg.explode_tags(batch, "tags_lastfm"))
        pairs = tg.distinct_item_tags(batch, "mbid", "tags_lastfm", keep=["artist_lastfm", "scrobbles_lastfm"])
        best = tg.leaders(pairs, "scrobbles_lastfm").select("tag", "mbid", "artist_lastfm", "scrobbles_lastfm")
        self.counts(counts, batch_id)
        self.best(best, batch_id)


def start_tag_leaders(artists: DataFrame, checkpoint: str, sink: str, trigger: dict | None = None) -> StreamingQuery:
    writer = (
        artists.writeStream.queryName("tag_leaders")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_LeaderPartials(sink))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_tag_leaders(spark: SparkSession, sink: str, k: int = 10) -> DataFrame:
    counts = read_batches(spark, f"{sink}/counts")
    best = read_batches(spark, f"{sink}/best")
    empty = "tag string, mbid string, artist_lastfm string, scrobbles_lastfm int"
    if counts is None or best is None:
        return spark.createDataFrame([], empty)
    totals = counts.groupBy("tag").agg(F.sum("count_tag").alias("count_tag"))
    top = top_k(totals, [F.desc("count_tag"), F.asc("tag")], k)
    cands = tg.restrict_to_tags(best.drop("batch_id").dropDuplicates(["tag", "mbid"]), top)
    return tg.leaders(cands, "scrobbles_lastfm", small_tags=True).select("tag", "mbid", "artist_lastfm", "scrobbles_lastfm")


# Running price moments over export lines.

def start_price_moments(lines: DataFrame, checkpoint: str, sink: str, trigger: dict | None = None) -> StreamingQuery:
    p = price_of("value").cast("double")
    agg = lines.agg(F.count(p).alias("n"), F.avg(p).alias("mean"), F.var_pop(p).alias("var_pop"))
    return _update(agg, "price_moments", checkpoint, sink, trigger)


def read_price_moments(spark: SparkSession, sink: str) -> DataFrame:
    result = latest(spark, sink, [], ["n", "mean", "var_pop"])
    if result is None:
        return spark.createDataFrame([(0, None, None)], "n bigint, mean double, var_pop double")
    return result


# Running document frequency of review tokens.

def start_document_frequency(reviews: DataFrame, checkpoint: str, sink: str, trigger: dict | None = None) -> StreamingQuery:
    return _update(text_document_frequency(reviews, "review"), "document_frequency", checkpoint, sink, trigger)


def read_document_frequency(spark: SparkSession, sink: str) -> DataFrame:
    result = latest(spark, sink, ["token"], ["df"])
    return result if result is not None else spark.createDataFrame([], "token string, df bigint")


# Reviews per hotel and UTC posting day. Without a watermark every day stays open, so a
# review counts in its own day however late it arrives.

def start_hotel_day_counts(
    reviews: DataFrame, checkpoint: str, sink: str, trigger: dict | None = None, lateness: str | None = None
) -> StreamingQuery:
    dated = reviews.where(F.col("posted_at").isNotNull())
    if lateness:
        dated = dated.withWatermark("posted_at", lateness)
        day = F.window("posted_at", "1 day")
        counts = dated.groupBy("hotel_id", day.alias("w")).agg(F.count(F.lit(1)).alias("n_reviews"))
        counts = counts.select("hotel_id", utc_date(F.col("w.start")).alias("posted_date"), "n_reviews")
    else:
        counts = dated.groupBy("hotel_id", utc_date("posted_at").alias("posted_date")).agg(
            F.count(F.lit(1)).alias("n_reviews")
        )
    return _update(counts, "hotel_day_counts", checkpoint, sink, trigger)


def utc_date(c) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def read_hotel_day_counts(spark: SparkSession, sink: str) -> DataFrame:
    result = latest(spark, sink, ["hotel_id", "posted_date"], ["n_reviews"])
    return result if result is not None else spark.createDataFrame([], "hotel_id bigint, posted_date date, n_reviews bigint")


# A linear model kept current: the stream holds sums of products of the labelled rows, and
# the weights are solved from the newest sums whenever they are read.

def start_linreg_fit(
    rows: DataFrame, checkpoint: str, sink: str, trigger: dict | None = None, dim: int = 3
) -> StreamingQuery:
    labelled = rows.where(F.col("label").isNotNull())
    sums = labelled.agg(*gram_sums(F.col("features"), F.col("label").cast("double"), dim))
    return _update(sums, "linreg_fit", checkpoint, sink, trigger)


def read_linreg_weights(spark: SparkSession, sink: str, dim: int = 3) -> DataFrame:
    """Least-squares weights over all labelled rows so far: one row per feature, then the
    intercept. No rows before the first label; weights that are not finite raise."""
    schema = "position int, weight double"
    batches = read_batches(spark, sink)
    if batches is None:
        return spark.createDataFrame([], schema)
    stats = gram_of(latest(spark, sink, [], [c for c in batches.columns if c != BATCH]).first(), dim)
    if stats.n == 0:
        return spark.createDataFrame([], schema)
    weights = least_squares(stats)
    if not np.isfinite(weights).all():
        raise ValueError("the weights are not finite")
    return spark.createDataFrame([(i + 1, float(w)) for i, w in enumerate(weights)], schema)


# Row-wise scoring into an append-only Parquet sink (exactly-once through its log).

def start_linreg_scoring(
    rows: DataFrame, model: LinearRegressionGDModel, checkpoint: str, sink: str, trigger: dict | None = None
) -> StreamingQuery:
    scored = model.transform(rows).select("row_id", "prediction")
    return _append(scored, "linreg_scoring", checkpoint, sink, trigger)


def start_lsh_signatures(
    rows: DataFrame, model: HyperplaneLSHModel, checkpoint: str, sink: str, trigger: dict | None = None
) -> StreamingQuery:
    hashed = model.transform(rows).select("vec_id", "signature")
    return _append(hashed, "lsh_signatures", checkpoint, sink, trigger)


def read_appended(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    df = read_batches(spark, sink)
    return df if df is not None else spark.createDataFrame([], schema)
