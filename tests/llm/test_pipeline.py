"""The whole pipeline over small made-up documents, stage by stage."""

import random

import corpus_pipeline
from tests.llm.test_models import _prose


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    rng = random.Random(6)
    texts = [_prose(rng, 80) + " " + str(i) for i in range(60)]
    texts += [texts[0], _prose(rng, 60).replace(" ", "$$$ "), texts[1] + "\nmail me at jo@site.example.org", None]
    rows = [(i, t and f"{t}\nShared footer line", "en", "made-up", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(60)) - {1} <= set(kept) and not {60, 61} & set(kept)
    assert not any("Shared footer" in t or "@" in t for t in kept.values() if t)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept)
