"""The toxicity classifier on held-out texts, invented insults included."""

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.jobs import document_toxicity
from tessera.llm.toxicity import FUNCTION_WORDS, best_thresholds, fit_toxicity, letter_groups, word_runs
from tessera.sources.tables import read_table

# Made-up stems that stand for insults; endings vary, as in inflected languages.
STEMS, ENDINGS = ["grobul", "snarfi", "plokka"], ["", "en", "er", "os", "ante", "ing", "ust"]


def _texts(rng, n):
    syllables = ["ta", "ren", "mi", "sol", "ku", "ver", "lan", "po", "dis", "che"]
    rows = []
    for i in range(n):
        common = FUNCTION_WORDS[("en", "de")[i % 2]]
        words = [rng.choice(common) if rng.random() < 0.3 else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
                 for _ in range(rng.randint(20, 120))]
        toxic = rng.random() < 0.3
        for _ in range(rng.randint(1, 3) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(STEMS) + rng.choice(ENDINGS))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_finds_inflected_insults_in_held_out_texts(spark, docs, empty):
    rows = _texts(random.Random(4), 1500)
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, toxic int, key string")
    model = fit_toxicity(table.where("doc_id < 1000").drop("toxic"), table)
    scored = table.where("doc_id >= 1000").withColumn("score", model.score(F.col("text"))).collect()
    flagged = {toxic: np.mean([r.score >= 0.7 for r in scored if r.toxic == toxic]) for toxic in (0, 1)}
    assert flagged[1] > 0.9 and flagged[0] < 0.03

    scores = [r.score for r in docs.select(model.score(F.col("text")).alias("score")).collect()]
    assert len(scores) == 44 and all(0 <= s <= 1 for s in scores)
    # An insult at the end of a very long text, behind several runs of words.
    clean = "ta ren the mi " * 200_000
    long = spark.createDataFrame([(clean,), (clean + " grobulen snarfi",)], "text string")
    calm, rude = [r[0] for r in long.select(model.score(F.col("text"))).collect()]
    assert calm < 0.7 <= rude
    assert empty.select(model.score(F.col("text"))).count() == 0
    unlabelled = fit_toxicity(docs, table.where("false"))
    assert all(r[0] < 0.7 for r in docs.select(unlabelled.score(F.col("text"))).collect())


def test_learns_from_every_text_over_several_shards(spark):
    # All toxic texts are long, so nothing is learnt unless long texts take part.
    filler = " ta ren mi sol the ku" * 1000
    rows = [(i, text + filler * toxic, toxic) for i, text, toxic in _texts(random.Random(5), 1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.where("doc_id < 1000"), table, shard_chars=3_000_000)
    short = F.substring_index("text", filler, 1)
    scored = table.where("doc_id >= 1000").withColumn("score", model.score(short)).collect()
    flagged = {toxic: np.mean([r.score >= 0.7 for r in scored if r.toxic == toxic]) for toxic in (0, 1)}
    assert flagged[1] > 0.8 and flagged[0] < 0.05


def test_job_scores_every_document(spark, sf001):
    labels = {r.doc_id: r.toxic for r in read_table(spark, sf001, "labels").collect()}
    found = document_toxicity(spark, sf001).collect()
    assert len(found) == read_table(spark, sf001, "documents").count()
    assert all((r.score >= 0.7) == bool(r.predicted) for r in found)
    clean = [r.predicted for r in found if r.held_out and labels.get(r.doc_id) == 0]
    assert len(clean) > 50 and np.mean(clean) < 0.1


def test_words_share_their_letter_groups():
    hashes, starts = letter_groups(["snarfing", "snarfer", "po", ""], 1 << 30)
    groups = [set(own) for own in np.split(hashes, starts[1:])]
    assert len(groups[0] & groups[1]) >= 9 and not groups[0] & groups[2]
    assert all(groups)


def test_runs_of_words_overlap():
    text = "Eins zwei drei " * 100_000
    runs = list(word_runs(text))
    assert len(runs) == 2 and runs[0][-2:] == runs[1][:2]
    assert [w for i, run in enumerate(runs) for w in (run[2:] if i else run)] == text.lower().split()


def test_thresholds_by_language():
    margins = np.concatenate([np.r_[np.full(20, -3.0), np.full(20, -1.0)], np.r_[np.full(20, 1.0), np.full(20, 3.0)]])
    labels, languages = np.tile(np.repeat([0, 1], 20), 2), np.repeat([0, 1], 40)
    found = best_thresholds(margins, labels, languages)
    assert found[0] == -2 and found[1] == 2
