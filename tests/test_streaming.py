"""Streaming jobs over small files: restarts neither lose nor repeat rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.ml.linreg import LinearRegressionGDModel
from tessera.operators.tfidf import document_frequency, documents
from tessera.streaming import jobs as S


def _drain(start, stream_of, checkpoint, sink):
    q = start(stream_of(), checkpoint, sink)
    q.awaitTermination()
    assert q.exception() is None


def test_tag_counts_survive_restart(spark, tmp_path):
    inbox, ck, sink = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    schema = "mbid string, tags_lastfm string, artist_lastfm string, scrobbles_lastfm int"
    first = [("a", "rock; pop", "A", 5), ("b", "pop", "B", 7)]
    second = [("c", "rock; rock; jazz", "C", 7), ("d", None, "D", 1)]
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    spark.createDataFrame(first, schema).repartition(2).write.mode("append").parquet(inbox)
    _drain(S.start_tag_counts, stream, ck, sink)
    spark.createDataFrame(second, schema).write.mode("append").parquet(inbox)
    _drain(S.start_tag_counts, stream, ck, sink)
    _drain(S.start_tag_counts, stream, ck, sink)
    got = {r.tag: r.count_tag for r in S.read_top_tags(spark, sink).collect()}
    assert got == {"rock": 3, "pop": 2, "jazz": 1}
    leaders_ck, leaders_sink = str(tmp_path / "ck2"), str(tmp_path / "out2")
    _drain(S.start_tag_leaders, stream, leaders_ck, leaders_sink)
    got = sorted((r.tag, r.mbid) for r in S.read_tag_leaders(spark, leaders_sink).collect())
    assert got == [("jazz", "c"), ("pop", "b"), ("rock", "c")]


def test_price_moments_stream(spark, tmp_path):
    inbox, ck, sink = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    schema = "line_id long, value string"
    lines = ["1,100,a,b,c,d,e,f", "2,-5,a,b,c,d,e,f", "3,300,a,b,c,d,e,f", "short"]
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    for i, v in enumerate(lines):
        spark.createDataFrame([(i, v)], schema).write.mode("append").parquet(inbox)
        if i % 2:
            _drain(S.start_price_moments, stream, ck, sink)
    _drain(S.start_price_moments, stream, ck, sink)
    r = S.read_price_moments(spark, sink).first()
    assert (r.n, r.mean, r.var_pop) == (2, 200.0, 10000.0)


def test_document_frequency_stream_adds_up_counted_texts(spark, tmp_path):
    inbox, ck, sink = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    schema = "review_id long, review string"
    # Made-up texts: copies, empty and missing ones, lone letters and digits, other scripts, the Kelvin sign.
    texts = ["Good, good ROOM 7", "Good, good ROOM 7", None, "", " a b\tc\n", "café отель 12-7 x9", "\u212aelvin İstanbul z", "don't"]
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    for part in (texts[:3], texts[3:]):
        spark.createDataFrame([(i, t) for i, t in enumerate(part)], schema).repartition(2).write.mode("append").parquet(inbox)
        q = S.start_document_frequency(stream(), ck, sink)
        q.awaitTermination()
        assert q.exception() is None
        # Texts are counted before Spark sees their tokens: no row for each token of each text.
        assert "explode" not in q._jsq.explainInternal(False)
    got = {r.token: r.df for r in S.read_document_frequency(spark, sink).collect()}
    assert got == {"good": 2, "room": 2, "7": 3, "caf": 1, "12": 1, "x9": 1, "elvin": 1, "stanbul": 1, "don": 1}
    docs = documents(spark.createDataFrame(list(enumerate(texts)), schema), "review_id", "review")
    assert got == {r.token: r.df for r in document_frequency(docs).collect()}


def test_scoring_stream_has_no_duplicates(spark, tmp_path):
    inbox, ck, sink = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    schema = "row_id long, features array<double>, label double"
    model = LinearRegressionGDModel(weights=[0.5, 1.0, 2.0, 0.25])
    stream = lambda: spark.readStream.schema(schema).parquet(inbox)
    start = lambda s, c, o: S.start_linreg_scoring(s, model, c, o)
    spark.createDataFrame([(1, [1.0, 0.0, 0.0], None)], schema).write.mode("append").parquet(inbox)
    _drain(start, stream, ck, sink)
    spark.createDataFrame([(2, [0.0, 1.0, 1.0], 3.0)], schema).write.mode("append").parquet(inbox)
    _drain(start, stream, ck, sink)
    _drain(start, stream, ck, sink)
    got = sorted((r.row_id, r.prediction) for r in S.read_appended(spark, sink, "row_id bigint, prediction double").collect())
    assert got == [(1, 0.75), (2, 3.25)]


def test_late_reviews_update_their_day(spark, tmp_path):
    inbox, ck, sink = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    schema = "review_id long, hotel_id long, posted_at timestamp"
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    rows = [(1, 7, "2026-03-01 10:00:00"), (2, 7, "2026-03-02 23:59:59"), (3, 7, "2025-10-01 00:00:00"), (4, 7, "2026-03-01 00:00:01"), (5, 8, None)]
    for rid, hid, ts in rows:
        df = spark.createDataFrame([(rid, hid, ts)], "review_id long, hotel_id long, posted_at string")
        df.select("review_id", "hotel_id", F.to_timestamp("posted_at").alias("posted_at")).write.mode("append").parquet(inbox)
    _drain(S.start_hotel_day_counts, stream, ck, sink)
    got = sorted((r.hotel_id, str(r.posted_date), r.n_reviews) for r in S.read_hotel_day_counts(spark, sink).collect())
    assert got == [(7, "2025-10-01", 1), (7, "2026-03-01", 2), (7, "2026-03-02", 1)]


def test_day_counts_with_bounded_lateness(spark, tmp_path):
    inbox, ck, sink = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    schema = "review_id long, hotel_id long, posted_at timestamp"
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    start = lambda s, c, o: S.start_hotel_day_counts(s, c, o, lateness="400 days")
    rows = [(1, 7, "2026-03-01 10:00:00"), (2, 7, "2025-10-01 00:00:00"), (3, 7, "2026-03-01 23:00:00")]
    for rid, hid, ts in rows:
        df = spark.createDataFrame([(rid, hid, ts)], "review_id long, hotel_id long, posted_at string")
        df.select("review_id", "hotel_id", F.to_timestamp("posted_at").alias("posted_at")).write.mode("append").parquet(inbox)
    _drain(start, stream, ck, sink)
    got = sorted((r.hotel_id, str(r.posted_date), r.n_reviews) for r in S.read_hotel_day_counts(spark, sink).collect())
    assert got == [(7, "2025-10-01", 1), (7, "2026-03-01", 2)]


def test_linear_model_stays_current_over_restarts(spark, tmp_path):
    inbox, ck, sink = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    schema = "row_id long, features array<double>, label double"
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    rng = np.random.default_rng(1)
    x = rng.random((120, 3))
    y = x @ [2.0, -1.0, 0.5] + 3 + 0.1 * rng.normal(size=120)
    rows = [(i, x[i].tolist(), None if i % 9 == 0 else float(y[i])) for i in range(120)]

    def weights():
        return [r.weight for r in S.read_linreg_weights(spark, sink).orderBy("position").collect()]

    def expected(n):
        known = [i for i in range(n) if i % 9]
        return np.linalg.lstsq(np.column_stack([x[known], np.ones(len(known))]), y[known], rcond=None)[0]

    assert weights() == []
    for end in (50, 120):
        part = spark.createDataFrame(rows[end - (50 if end == 50 else 70) : end], schema)
        part.repartition(3).write.mode("append").parquet(inbox)
        _drain(S.start_linreg_fit, stream, ck, sink)
        assert weights() == pytest.approx(expected(end), rel=1e-9)
    _drain(S.start_linreg_fit, stream, ck, sink)
    assert weights() == pytest.approx(expected(120), rel=1e-9)
