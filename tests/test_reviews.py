"""Text cleaning, term statistics, TF-IDF forms and the review jobs built on them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.text import clean_text, text_tokens
from tessera.operators import tfidf as TF
from tessera.plans import reviews as R

from .oracle import assert_same_rows

def _dense_vectors(docs, vocab):
    arrays = TF.tfidf_arrays(docs, vocab, "review_id", decimals=None, fill=0.0, keep_empty=True)
    return arrays.withColumnRenamed("weights", "vec")


KEYS = {
    "review_search": ["phrase", "rank"],
    "review_clean_text": ["review_id"],
    "review_tokens": ["review_id", "pos"],
    "review_corpus_size": None,
    "review_term_frequency": ["review_id", "token"],
    "review_document_frequency": ["token"],
    "review_vocabulary": ["token"],
    "review_tfidf": ["review_id", "token"],
    "review_tfidf_rows": ["review_id"],
    "hotel_top_terms": ["hotel_id", "token"],
    "hotel_rating_moments": ["hotel_id"],
    "review_csv_round_trip": ["review_id"],
    "review_exact_duplicates": ["review_id"],
}


SMALL = [(0, "Nice hotel, NICE staff! 5 stars"), (1, "a nice room"), (2, None), (3, "café 5"), (4, "!")]


@pytest.fixture
def small_docs(spark):
    df = spark.createDataFrame(SMALL, "review_id long, review string")
    return TF.documents(df, "review_id", "review")


def test_clean_and_tokens(spark):
    df = spark.createDataFrame([("  Café—ÉCOLE\tx 7 ab  ",), ("Kelvin",)], "t string")
    rows = df.select(clean_text("t").alias("c"), text_tokens("t").alias("k")).collect()
    assert rows[0].c == "caf cole x 7 ab"
    assert rows[0].k == ["caf", "cole", "7", "ab"]
    # The Kelvin sign is not an ASCII letter, so it separates rather than becoming 'k'.
    assert rows[1].c == " elvin"


def test_small_vocabulary_and_pivot(small_docs):
    vocab = TF.vocabulary(small_docs, top_n=2)
    got = sorted((r.token, r.df, round(r.idf, 12)) for r in vocab.collect())
    assert got == [("5", 2, round(math.log(5 / 3), 12)), ("nice", 2, round(math.log(5 / 3), 12))]
    wide = TF.tfidf_pivot(small_docs, vocab, "review_id").collect()
    assert [(r.review_id, r["5"], r["nice"]) for r in wide] == [
        (0, 0.511, 1.022), (1, None, 0.511), (3, 0.511, None),
    ]
    rows = TF.tfidf_arrays(small_docs, vocab, "review_id").orderBy("review_id").collect()
    assert [(r.review_id, r.weights) for r in rows] == [
        (0, [0.511, 1.022]), (1, [None, 0.511]), (3, [0.511, None]),
    ]


def test_pivot_agrees_with_long_form(spark, sf001):
    wide = R.review_tfidf_pivot(spark, sf001)
    tokens = [c for c in wide.columns if c != "review_id"]
    assert len(tokens) == 100
    stacked = wide.select(
        "review_id",
        F.explode(F.arrays_zip(F.array(*[F.lit(t) for t in tokens]).alias("token"), F.array(*[F.col(f"`{t}`") for t in tokens]).alias("w"))).alias("z"),
    ).where(F.col("z.w").isNotNull())
    long = R.review_tfidf(spark, sf001).select("review_id", "token", F.round("tf_idf", 3).alias("w"))
    a = sorted((r.review_id, r.z.token, r.z.w) for r in stacked.collect())
    b = sorted((r.review_id, r.token, r.w) for r in long.collect())
    assert a == b


def test_row_ids_are_stable_and_distinct(spark, sf001, tmp_path):
    path = str(tmp_path / "ids")
    first = {r.review_id: r.row_id for r in R.review_row_ids(spark, sf001, path=path).collect()}
    again = {r.review_id: r.row_id for r in R.review_row_ids(spark, sf001, path=path).collect()}
    assert first == again
    assert len(set(first.values())) == len(first)
    assert all(v >= 0 for v in first.values())


def test_csv_round_trip_keeps_hard_values(spark, tmp_path):
    # Made-up review text with quotes, commas, newlines and padding.
    rows = [("1", 'a,"b"\nc  ', None), ("2", "", ""), ("3", None, " 4"), ("4", 'x\\"y', "5 ")]
    df = spark.createDataFrame(rows, "review_id string, review string, rating string")
    from tessera.sources.sinks import read_csv, write_csv

    out = str(tmp_path / "csv")
    write_csv(df, out)
    back = sorted(tuple(r) for r in read_csv(spark, out).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def _dense(spark, folder):
    docs = R._docs(spark, folder)
    vocab = TF.vocabulary(docs, 100)
    vec = _dense_vectors(docs, vocab)
    toks = docs.select("review_id", F.size("tokens").alias("n"))
    return vec.join(toks, "review_id").toPandas()


def test_near_duplicates_match_brute_force(spark, sf001):
    pdf = _dense(spark, sf001)
    pdf = pdf[pdf.n >= 20].sort_values("review_id")
    ids = pdf.review_id.to_numpy()
    X = np.array(pdf.vec.tolist())
    sq = (X**2).sum(1)
    d = np.sqrt(np.maximum(sq[:, None] + sq[None, :] - 2 * X @ X.T, 0))
    want = {(ids[i], ids[j]) for i, j in zip(*np.nonzero(d < 0.1)) if ids[i] < ids[j]}
    got = {(r.review_id_a, r.review_id_b) for r in R.review_near_duplicates(spark, sf001).collect()}
    # Pairs right at the threshold may differ by rounding in the Gram form above.
    assert len(got ^ want) <= max(1, len(want) // 1000)
    assert len(want) > 0


def test_rating_model_matches_least_squares(spark, sf001):
    docs = R._docs(spark, sf001, keep=("rating",))
    vocab = TF.vocabulary(docs, 100)
    train = docs.where(F.col("rating").rlike(r"\A[0-9]+\z") & F.col("rating").try_cast("int").between(1, 5))
    pdf = _dense_vectors(train, vocab).join(train.select("review_id", F.col("rating").cast("double").alias("y")), "review_id").toPandas()
    X = np.hstack([np.array(pdf.vec.tolist()), np.ones((len(pdf), 1))])
    w, *_ = np.linalg.lstsq(X, pdf.y.to_numpy(), rcond=None)
    want = dict(zip(pdf.review_id, X @ w))
    got = {r.review_id: (r.rating, r.prediction) for r in R.review_rating_model(spark, sf001).collect()}
    assert set(got) == set(want)
    for rid, (rating, pred) in got.items():
        assert pred == pytest.approx(want[rid], rel=1e-4, abs=1e-6)


def test_approx_top_tokens_within_bound(spark, sf001):
    exact = {r.token: r.df for r in R.review_document_frequency(spark, sf001).collect()}
    n = R.review_corpus_size(spark, sf001).first().n_docs
    d100 = sorted(exact.values(), reverse=True)[99]
    approx = {r.token: r.approx_df for r in R.approx_top_review_tokens(spark, sf001).collect()}
    assert len(approx) <= 100
    for t, c in approx.items():
        assert abs(c - exact[t]) <= 0.001 * n
    for t, c in exact.items():
        if c > d100 + 0.002 * n:
            assert t in approx
