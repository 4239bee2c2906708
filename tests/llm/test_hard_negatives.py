"""Hard negatives against a search through all rows."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.hard_negatives import hard_negatives, hilbert_keys, score_bounds
from tessera.llm.jobs import embedding_hard_negatives
from tessera.sources.tables import read_table


def _brute(rows, is_anchor):
    """``rows`` are (id, label, vector); None values and odd vectors take no part."""
    rows = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows
            if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    usual = Counter(len(v) for _, _, v in rows).most_common(1)[0][0]
    rows = [r for r in rows if len(r[2]) == usual]
    out = []
    for n, (anchor, label, v) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(v @ w), i, other) for m, (i, other, w) in enumerate(rows) if m != n)
        for score, positive in [(-s, i) for s, i, other in scored if other == label][:5]:
            fit = [(-s, i) for s, i, other in scored if other != label and 80 * score <= -100 * s <= 100 * score]
            out += [(anchor, positive, rank + 1, i, score, s) for rank, (s, i) in enumerate(fit[:5])]
    return Counter(out)


def test_equals_search_through_all_rows(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 12))
    vectors = centres[rng.integers(0, 20, 900)] + 0.15 * rng.normal(size=(900, 12))
    vectors[::9] = vectors[3]  # one vector many times: ties and a crowded block
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None, [1.0] * 12), (None, 1, [1.0] * 12), (1000, 1, None), (1100, 1, [float("nan")] * 12), (1200, 1, [1.0]),
             (20, 1, [0.5] * 12), (1300, 9, [0.0] * 12), (1400, 1, [None] * 12), (1500, 2, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, block string")
    found = hard_negatives(table, F.col("vec_id") % 20 == 0, block_rows=64).collect()
    assert Counter(map(tuple, found)) == _brute(rows, lambda i: i % 20 == 0)
    assert hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert hard_negatives(table.where("vec_id = 5"), F.lit(True)).count() == 0


def test_job_on_odd_tables(spark, odd):
    rows = [(r.vec_id, (r.label + 1) % 10 if r.label is not None and r.vec_id % 7 == 0 else r.label, r.embedding)
            for r in read_table(spark, odd, "embeddings").collect()]
    assert Counter(map(tuple, embedding_hard_negatives(spark, odd).collect())) == _brute(rows, lambda i: i % 100 == 0)


def test_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_bounds_hold_for_every_point_of_a_box():
    rng = np.random.default_rng(6)
    points, anchors = rng.integers(-50, 50, (30, 6)), rng.integers(-50, 50, (10, 6))
    least, most = score_bounds(anchors.astype(float), points.min(0)[None].astype(float), points.max(0)[None].astype(float))
    scores = anchors @ points.T
    assert (least <= scores.min(1, keepdims=True)).all() and (scores.max(1, keepdims=True) <= most).all()
