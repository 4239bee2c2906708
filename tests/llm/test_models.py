"""Quality, personal data and vector search: held-out accuracy and brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.multi_index import nearest_vectors
from tessera.llm.pii import (
    KINDS,
    Span,
    apart,
    find_spans,
    fit_tagger,
    mask_personal_data,
    pattern_spans,
    personal_data,
    reconcile,
    train_tagger,
    training_passages,
)
from tessera.llm.quality import fit_quality, signals

WORDS = "the of river house light and green with over small table under bright stone walks slowly".split()


def _prose(rng, n=60):
    return " ".join(rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n)).capitalize()


def test_quality_separates_junk_from_prose(spark, empty):
    rng = random.Random(1)
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "$$$ "), lambda t: "buy now " * 30,
            lambda t: t.replace(" ", " | ")]
    rows = [(i, _prose(rng) if i % 4 else junk[i // 4 % 4](_prose(rng)), i % 4 > 0) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    model = fit_quality(table.where("doc_id < 200"))
    held_out = table.where("doc_id >= 200").withColumn("accepted", model.score(F.col("text")) >= 0.5).collect()
    assert all(r.accepted for r in held_out if r.good)
    assert np.mean([r.accepted for r in held_out if not r.good]) < 0.3
    assert empty.select(fit_quality(empty).score(F.col("text"))).count() == 0


def test_word_variety_covers_the_whole_text():
    varied, phrase = [f"word{i}" for i in range(900)], ["buy", "now"] * 450
    assert signals(" ".join(varied[:100] + phrase))[3] < 0.3
    assert signals(" ".join(phrase[:100] + varied))[3] > 0.5
    assert signals(" ".join(phrase[:100] + varied[:1]))[3] < 0.3
    assert signals("")[3] == 0


def test_personal_data_patterns():
    text = "a@b.co x@y 1.2.3.4 300.1.1.1 4111 1111 1111 1111 4111111111111112 +1 (202) 555-0147 +12"
    assert [(s.kind, text[s.start : s.end]) for s in pattern_spans(text)] == [
        ("email", "a@b.co"), ("ip", "1.2.3.4"), ("phone", "+1 (202) 555-0147")]
    assert [s.kind for s in pattern_spans("card 4111 1111 1111 1111.")] == ["card"]


def test_tagger_finds_numbers_written_another_way():
    rng = random.Random(2)  # invented phone numbers

    def number():
        return rng.randint(200, 999), rng.randint(200, 999), rng.randint(1000, 9999)

    texts = [f"{_prose(rng, 8)} +1 ({a}) {b}-{c} {_prose(rng, 8)}" for a, b, c in (number() for _ in range(150))]
    tagger = train_tagger(texts, epochs=10)
    hits = 0
    for a, b, c in (number() for _ in range(40)):
        text = f"{_prose(rng, 12)} ({a}) {b}-{c} {_prose(rng, 12)}"
        hits += [text[s.start : s.end] for s in find_spans([text], tagger)[0]] == [f"({a}) {b}-{c}"]
    assert hits >= 32


def test_personal_data_over_odd_rows(docs, empty):
    tagger = fit_tagger(docs)
    rows = docs.select("text", personal_data(F.col("text"), tagger).alias("spans"),
                       mask_personal_data(F.col("text"), tagger).alias("masked")).collect()
    for r in rows:
        exact = [(s.kind, s.start, s.end) for s in r.spans if s.pattern]
        assert exact == [(s.kind, s.start, s.end) for s in pattern_spans(r.text or "")]
        assert r.spans or r.masked == r.text
    assert fit_tagger(empty) is None


def test_tagger_learns_from_the_whole_table(spark):
    # Invented numbers: a long list without personal data comes before the labelled rows.
    rows = [(" ".join(f"item {i} costs" for i in range(30_000)),)]
    rows += [(f"call +1 (202) 555-{i:04} or write to user{i}@mail.example.org",) for i in range(60)]
    table = spark.createDataFrame(rows, "text string").coalesce(1)
    chosen = training_passages(table, examples=40)
    assert len(set(chosen)) == len(chosen) == 40
    assert sum(bool(pattern_spans(p)) for p in chosen) >= 30
    assert chosen == training_passages(table.repartition(5), examples=40)
    assert fit_tagger(table, examples=40) is not None


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 600)] + 0.3 * rng.normal(size=(600, 16))
    vectors[::40] = vectors[0]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(600, None), (601, [0.0] * 16), (602, [None] * 16), (603, [float("nan")] * 16), (604, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), centroids=8, block=100).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = (unit @ unit.T).round(12)
    hits = 0
    for q in range(0, 600, 20):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        best = [i for i in np.lexsort((np.arange(600), -scores[q])) if i != q][:5]
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[q, r.vec_id]) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 5 * 30
    assert nearest_vectors(table.where("false"), table).count() == 0


def test_nearest_vectors_of_small_tables_are_complete(spark):
    rng = np.random.default_rng(4)
    for n in (2, 6, 12):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(n, 8)))],
                                      "vec_id long, embedding array<double>")
        counts = nearest_vectors(table, table).groupBy("query_id").count().collect()
        assert [r["count"] for r in counts] == [min(5, n - 1)] * n


def test_spans_are_reconciled_like_in_pairs():
    rng = random.Random(3)

    def span():
        start = rng.randrange(300)
        return Span(start, start + rng.randint(1, 12), rng.choice(KINDS))

    for _ in range(50):
        scored, taken = [(rng.randrange(5), span()) for _ in range(60)], sorted(span() for _ in range(10))
        kept = []
        for _, s in sorted(scored, key=lambda x: (-x[0], x[1])):
            if all(s.end <= k.start or k.end <= s.start for k in kept):
                kept.append(s)
        assert reconcile(scored) == sorted(kept)
        assert apart(kept, taken) == [s for s in kept if all(s.end <= t.start or t.end <= s.start for t in taken)]


def test_a_hundred_thousand_spans_in_one_text():
    scored = [(i % 7, Span(8 * i, 8 * i + 7 + i % 3, "phone", False)) for i in range(100_000)]
    kept = reconcile(scored)
    assert len(kept) > 60_000 and len(apart(kept, kept[::2])) == len(kept) // 2
