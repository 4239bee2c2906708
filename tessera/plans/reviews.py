"""Jobs over ``hotel_reviews``: cleaning, tokens, term statistics, TF-IDF in long, array
and wide form, per-hotel terms, rating moments, near-duplicate detection and a rating
model."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.functions.strings import unsigned_int
from tessera.functions.text import text_tokens
from tessera.functions.vectors import euclidean_distance
from tessera.ml.linreg import LinearRegressionGDModel
from tessera.ml.solvers import gram, gram_by, least_squares, ridge_errors
from tessera.operators import tfidf as TF
from tessera.operators.frequent import exact_top_items
from tessera.operators.moments import moments
from tessera.operators.search_index import search_index, write_index
from tessera.operators.sketches import approx_top_items
from tessera.session import freeze, run_path, work_path
from tessera.sources.sinks import read_csv, write_csv
from tessera.sources.tables import read_table

REVIEWS = "hotel_reviews"
ID = "review_id"
TOP_N = 100


def _reviews(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, REVIEWS, list(cols) or None)


def _docs(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return TF.documents(_reviews(spark, folder, ID, "review", *keep), ID, "review", keep)


def output_path(spark: SparkSession, folder: str, job: str) -> str:
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "reviews", tag, job)


def review_clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return TF.cleaned(_reviews(spark, folder, ID, "review"), ID, "review")


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return TF.token_occurrences(_docs(spark, folder), ID)


def review_corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    reviews = _reviews(spark, folder, "review")
    return reviews.agg(F.count("review").alias("n_docs"))


def review_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return TF.term_frequency(_docs(spark, folder), ID)


def review_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return TF.document_frequency(_docs(spark, folder))


def review_vocabulary(spark: SparkSession, folder: str, top_n: int = TOP_N) -> DataFrame:
    return TF.vocabulary(_docs(spark, folder), top_n).select("token", "df", "idf")


def review_tfidf(spark: SparkSession, folder: str, top_n: int = TOP_N) -> DataFrame:
    docs = _docs(spark, folder)
    return TF.tfidf(docs, TF.vocabulary(docs, top_n), ID)


def review_tfidf_rows(spark: SparkSession, folder: str, top_n: int = TOP_N) -> DataFrame:
    docs = _docs(spark, folder)
    return TF.tfidf_arrays(docs, TF.stored_vocabulary(docs, top_n), ID, decimals=3)


def review_tfidf_pivot(spark: SparkSession, folder: str, top_n: int = TOP_N) -> DataFrame:
    """Document by vocabulary matrix, one column per token, rounded to three places."""
    docs = _docs(spark, folder)
    return TF.tfidf_pivot(docs, TF.stored_vocabulary(docs, top_n), ID, decimals=3)


def hotel_top_terms(spark: SparkSession, folder: str, top_n: int = TOP_N, k: int = 10) -> DataFrame:
    """Per hotel, the ``k`` vocabulary tokens with the largest summed TF-IDF.

    Scores are aggregated per (hotel, token) before ranking, so each hotel ranks at most
    ``top_n`` rows however many reviews it has.
    """
    docs = _docs(spark, folder, keep=("hotel_id",))
    vocab = TF.vocabulary(docs, top_n)
    occ = docs.select("hotel_id", F.explode("tokens").alias("token"))
    kept = occ.join(F.broadcast(vocab.select("token", "idf")), "token")
    scores = kept.groupBy("hotel_id", "token").agg(
        (F.count(F.lit(1)) * F.first("idf")).alias("score")
    ).where(F.col("score") > 0)
    rank = F.row_number().over(Window.partitionBy("hotel_id").orderBy(F.desc("score"), F.asc("token")))
    ranked = scores.select("hotel_id", "token", rank.cast("int").alias("rank"), "score")
    return ranked.where(F.col("rank") <= k)


def hotel_rating_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Moments of valid star ratings per hotel; every hotel appears, ``n`` may be 0."""
    df = _reviews(spark, folder, "hotel_id", "rating").select(
        "hotel_id", unsigned_int("rating").alias("stars")
    )
    return moments(df, "stars", by=["hotel_id"])


def hotel_rating_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Moments of valid star ratings per hotel and UTC month of posting. A late review
    counts in the month it was posted; reviews without a posting time are left out."""
    posted = F.to_utc_timestamp("posted_at", F.current_timezone())
    df = _reviews(spark, folder, "hotel_id", "rating", "posted_at").where("posted_at IS NOT NULL").select(
        "hotel_id", F.trunc(posted, "month").alias("month"), unsigned_int("rating").alias("stars")
    )
    return moments(df, "stars", by=["hotel_id", "month"])


def review_csv_round_trip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write reviews as header CSV and read them back with every column as text."""
    out = output or output_path(spark, folder, "csv")
    df = _reviews(spark, folder, ID, "review", "rating").select(
        F.col(ID).cast("string").alias(ID), "review", "rating"
    )
    write_csv(df, out)
    return read_csv(spark, out).select(ID, "review", "rating")


def assign_row_ids(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Give documents without an id a new one and append them to the id table.

    Ids already stored never change; new ids start above the stored maximum, so they stay
    distinct. ``monotonically_increasing_id`` needs no shuffle or single task.
    """
    try:
        existing = spark.read.parquet(path)
    except AnalysisException:
        existing = None
    if existing is None:
        fresh = docs.select(ID, F.monotonically_increasing_id().alias("row_id"))
    else:
        base = existing.agg(F.coalesce(F.max("row_id") + 1, F.lit(0))).scalar()
        new = docs.select(ID).join(existing.select(ID), ID, "left_anti")
        fresh = new.select(ID, (base + F.monotonically_increasing_id()).alias("row_id"))
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def review_row_ids(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    docs = _reviews(spark, folder, ID, "review").where(F.col("review").isNotNull())
    return assign_row_ids(spark, docs, path or output_path(spark, folder, "row_ids"))


def approx_top_review_tokens(spark: SparkSession, folder: str, top_n: int = TOP_N) -> DataFrame:
    """Tokens with the highest document frequency from a frequent-items sketch."""
    occ = _docs(spark, folder).select(F.explode(F.array_distinct("tokens")).alias("token"))
    return approx_top_items(occ, "token", top_n, max_tracked=1_000_000, count_name="approx_df")


def review_near_duplicates(
    spark: SparkSession, folder: str, threshold: float = 0.1, min_tokens: int = 20, top_n: int = TOP_N
) -> DataFrame:
    """Pairs of long reviews whose TF-IDF vectors lie closer than ``threshold``.

    The vocabulary comes from all documents; only documents with ``min_tokens`` kept
    tokens take part. One count more of a token puts two reviews at least its idf apart, so
    a pair agrees on the counts of every token whose idf reaches the threshold. An
    equi-join on those counts finds all pairs; the few other tokens give the distance.
    """
    docs = _docs(spark, folder)
    vocab = TF.stored_vocabulary(docs, top_n)
    idfs = [idf for _, idf in TF.vocabulary_rows(vocab)]
    counts = TF.term_counts(docs.where(F.size("tokens") >= min_tokens), vocab, ID, len(idfs))
    # An idf rounded in the last digits must not shut a pair out.
    common = [i for i, idf in enumerate(idfs) if idf < threshold * (1 + 1e-9)]
    fixed = [F.col("counts").getItem(i).cast("string") for i in range(len(idfs)) if i not in common]
    rest = [F.col("counts").getItem(i) * F.lit(idfs[i]) for i in common]
    keyed = freeze(counts.select(ID, F.concat_ws(",", *fixed).alias("key"),
                                 F.array(*rest).cast("array<double>").alias("rest")))
    a = keyed.select(F.col(ID).alias("review_id_a"), "key", F.col("rest").alias("rest_a"))
    b = keyed.select(F.col(ID).alias("review_id_b"), "key", F.col("rest").alias("rest_b"))
    pairs = a.join(b, "key").where("review_id_a < review_id_b")
    near = pairs.select("review_id_a", "review_id_b", euclidean_distance("rest_a", "rest_b").alias("distance"))
    return near.where(F.col("distance") < threshold)


def _rating_rows(spark: SparkSession, folder: str, top_n: int) -> tuple[DataFrame, int]:
    """Stored rows with a valid star rating and their TF-IDF vector ``vec``, and its length."""
    docs = _docs(spark, folder, keep=("rating",))
    vocab = TF.stored_vocabulary(docs, top_n)
    stars = unsigned_int("rating")
    rated = docs.where(stars.between(1, 5)).withColumn("rating", stars.cast("double"))
    vectors = TF.tfidf_arrays(rated, vocab, ID, decimals=None, fill=0.0, keep_empty=True, keep=("rating",))
    return freeze(vectors.withColumnRenamed("weights", "vec")), len(TF.vocabulary_rows(vocab))


def review_rating_model(spark: SparkSession, folder: str, top_n: int = TOP_N) -> DataFrame:
    """Least-squares fit of star rating on TF-IDF features; fitted value per training row.

    The Gram statistics come from one distributed aggregate over the sparse feature
    products (``(top_n + 1)²`` numbers whatever the row count) and are solved on the
    driver for the minimum-norm solution, so collinear tokens still give the unique
    least-squares fitted values.
    """
    data, dim = _rating_rows(spark, folder, top_n)
    stats = gram(data, "vec", "rating", dim)
    if stats.n == 0:
        return spark.createDataFrame([], f"{ID} bigint, rating double, prediction double")
    theta = least_squares(stats)
    model = LinearRegressionGDModel(weights=[float(v) for v in theta], featuresCol="vec")
    return model.transform(data).select(ID, "rating", "prediction")


def review_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose text occurs more than once, with the smallest id of their copy group.

    Only a 64-bit hash of each text is shuffled to find repeated texts; the full texts
    of the rare repeated hashes are compared afterwards, so hash collisions never merge
    different texts. The join to the repeated hashes is left to adaptive execution, which
    broadcasts it only when its measured size allows.
    """
    docs = _reviews(spark, folder, ID, "review").where(F.col("review").isNotNull())
    hashed = docs.select(ID, "review", F.xxhash64("review").alias("_h"))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    cands = hashed.join(repeated, "_h", "left_semi")
    groups = cands.groupBy("_h", "review").agg(
        F.min(ID).alias("canonical_id"), F.count(F.lit(1)).alias("n_copies")
    ).where(F.col("n_copies") > 1)
    return cands.join(groups, ["_h", "review"]).select(ID, "canonical_id", "n_copies")


PHRASES = ("quiet room with a view", "dirty bathroom and rude staff", "parking near the airport")


def review_search(
    spark: SparkSession, folder: str, phrases: tuple[str, ...] = PHRASES, k: int = 10
) -> DataFrame:
    """The ``k`` reviews most like each search phrase, by cosine of TF-IDF over all tokens.

    ``score`` is rounded to six places; reviews that score 0 are left out and ties go to the
    smaller review id. Scores of all phrases come from one aggregate per review.
    """
    docs = _docs(spark, folder)
    asked = spark.createDataFrame([(p,) for p in phrases], "phrase string").select(
        "phrase", F.explode(text_tokens("phrase")).alias("token"))
    wanted = asked.groupBy("phrase", "token").agg(F.count(F.lit(1)).alias("n"))
    vectors = {p: {} for p in phrases}
    for r in TF.inverse_frequency(docs).join(F.broadcast(wanted), "token").collect():  # at most a row per word
        vectors[r.phrase][r.token] = r.n * r.idf
    weighted = TF.weighted_terms(docs, ID)

    def dot(vector: dict[str, float]):
        factor = F.lit(0.0)
        for token, weight in vector.items():
            factor = F.when(F.col("token") == token, F.lit(weight)).otherwise(factor)
        return F.sum(F.col("weight") * factor)

    norms = [math.sqrt(sum(w * w for w in vectors[p].values())) for p in phrases]
    scored = weighted.groupBy(ID).agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
        F.array(*[F.struct(F.lit(p).alias("phrase"), dot(vectors[p]).alias("dot"), F.lit(norm).alias("phrase_norm"))
                  for p, norm in zip(phrases, norms)]).alias("found"))
    rows = scored.select(ID, "norm", F.inline("found")).where("dot > 0").select(
        "phrase", ID, F.round(F.col("dot") / (F.col("norm") * F.col("phrase_norm")), 6).alias("score")).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("score"), F.asc(ID)))
    return rows.select("phrase", rank.alias("rank"), ID, "score").where(F.col("rank") <= k)


def review_search_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Index all reviews by token for ``search_reviews``: one row per token and block of up to
    128 reviews, with the largest weight in the block. The stored table also has each block's
    review ids and weights."""
    index = write_index(_docs(spark, folder), ID, path or run_path(spark, "reviews", "index"))
    return index.select("token", "block", F.col("n_docs").alias("n_reviews"), F.col("first_id").alias("first_review_id"),
                        F.col("last_id").alias("last_review_id"), "max_weight")


def search_reviews(spark: SparkSession, path: str, phrases: tuple[str, ...] = PHRASES, k: int = 10) -> DataFrame:
    """The rows of ``review_search``, answered from the index stored in ``path``."""
    return search_index(spark.read.parquet(path), phrases, k).withColumnRenamed("id", ID)


def review_top_phrases(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` three-word phrases that occur in the most reviews, counted exactly."""
    # Stored, as the phrases would otherwise split the whole text anew for every word.
    tokens = freeze(_docs(spark, folder).select("tokens"))
    # The first word of a phrase is any but the last two.
    firsts = F.slice(F.sequence(F.lit(1), F.size("tokens") + 1), F.lit(1), F.greatest(F.size("tokens") - 2, F.lit(0)))
    phrases = F.transform(firsts, lambda i: F.array_join(F.slice("tokens", i, 3), " "))
    top = exact_top_items(tokens.select(F.array_distinct(phrases).alias("phrases")), "phrases", k, item="phrase", count="df")
    rank = F.row_number().over(Window.orderBy(F.desc("df"), F.asc("phrase")))  # k rows
    return top.select(rank.alias("rank"), "phrase", "df")


STRENGTHS = (0.01, 0.1, 1.0, 10.0, 100.0)


def rating_ridge_cv(
    spark: SparkSession, folder: str, strengths: tuple[float, ...] = STRENGTHS, folds: int = 5, top_n: int = TOP_N
) -> DataFrame:
    """Cross-validated error of the rating model for several ridge strengths; the lowest is
    chosen. Folds go by review id. The reviews are read once per fold for sums of products,
    from which every strength is fitted and scored."""
    data, dim = _rating_rows(spark, folder, top_n)
    data = data.withColumn("fold", F.pmod(ID, F.lit(folds)))
    stats = list(gram_by(data, "vec", "rating", dim, "fold").values()) if dim else []
    schema = "strength double, cv_mse double, chosen boolean"
    if len(stats) < 2:
        return spark.createDataFrame([], schema)
    errors = ridge_errors(stats, strengths)
    best = min(zip(errors, strengths))[1]
    return spark.createDataFrame([(s, e, s == best) for s, e in zip(strengths, errors)], schema)
