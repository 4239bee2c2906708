"""Batch search against the distances to all stored vectors."""

import numpy as np
from tessera.plans.vectors import vector_batch_search
from tessera.sources.tables import read_table


def _check(found, queries, stored, k):
    vectors = np.array([v for _, v in stored])
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == {i for i, _ in queries}
    place = {i: n for n, (i, _) in enumerate(stored)}
    for i, q in queries:
        rows = sorted(by_query[i], key=lambda r: r["rank"])
        away = np.sqrt(((np.array(q) - vectors) ** 2).sum(1))
        assert [r["rank"] for r in rows] == list(range(1, min(k, len(stored)) + 1))
        assert np.allclose([r.distance for r in rows], np.sort(away)[:k], rtol=1e-12, atol=1e-12)
        assert np.allclose([away[place[r.vec_id]] for r in rows], [r.distance for r in rows], rtol=1e-12, atol=1e-12)
        assert [(r.distance, r.vec_id) for r in rows] == sorted((r.distance, r.vec_id) for r in rows)
        assert len({r.vec_id for r in rows}) == len(rows)


def test_job_over_tables(spark, sf001):
    queries, stored = ([(r[0], r[1]) for r in read_table(spark, sf001, name).select(key, "features").collect()]
                       for name, key in (("query_vectors", "query_id"), ("feature_vectors", "vec_id")))
    _check(vector_batch_search(spark, sf001).collect(), queries, stored, 10)
