"""Hyperplane hashing, distances, nearest neighbours and similarity joins."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import reference_sql
from tessera.plans import vectors as V

from .oracle import assert_same_rows, duckdb_frame

KEYS = {
    "lsh_signatures": ["vec_id"],
    "lsh_model_round_trip": ["vec_id"],
    "vector_distance_to_key": ["vec_id"],
    "exact_nearest_neighbors": ["vec_id"],
    "lsh_hash_agreement": ["vec_id"],
    "lsh_nearest_neighbors": ["vec_id"],
    "exact_similarity_join": ["vec_id_a", "vec_id_b"],
    "lsh_similarity_join": ["vec_id_a", "vec_id_b"],
    "lsh_join_recall": None,
}


PLANES = [[1, 1, -1, -1], [-1, 1, -1, 1], [1, -1, 1, -1], [-1, -1, 1, -1]]


def test_counted_pairs_of_many_copies(spark, tmp_path):
    """Two close vectors with 100,000 copies each have far too many pairs to list."""
    n, planes = 100_000, [(0, [1.0, 0.0]), (1, [-1.0, 0.0])]
    vector = F.when(F.col("vec_id") % 2 == 0, F.array(F.lit(0.1), F.lit(1.0))).otherwise(F.array(F.lit(-0.1), F.lit(1.0)))
    spark.range(2 * n).toDF("vec_id").withColumn("features", vector).write.parquet(f"{tmp_path}/feature_vectors.parquet")
    spark.createDataFrame(planes, "plane_id int, normal array<double>").write.parquet(f"{tmp_path}/hyperplanes.parquet")
    assert tuple(V.lsh_join_recall(spark, str(tmp_path)).first())[:2] == (2 * n * (2 * n - 1), 2 * n * (n - 1))


def test_approx_join_recall(spark, sf001):
    exact = {(r.vec_id_a, r.vec_id_b) for r in V.exact_similarity_join(spark, sf001).collect() if r.vec_id_a < r.vec_id_b}
    approx = V.approx_similarity_join(spark, sf001).collect()
    got = {(r.vec_id_a, r.vec_id_b) for r in approx}
    assert len(got) == len(approx) and got <= exact
    assert len(got) >= 0.9 * len(exact)


def test_approx_nearest_neighbors(spark, sf001):
    exact = [r.vec_id for r in V.exact_nearest_neighbors(spark, sf001).collect()]
    dist = {r.vec_id: r.distance for r in V.vector_distance_to_key(spark, sf001).collect()}
    approx = V.approx_nearest_neighbors(spark, sf001).collect()
    assert len({r.vec_id for r in approx}) == len(approx) <= 10
    assert len(set(exact) & {r.vec_id for r in approx}) >= 9
    for r in approx:
        assert r.distance == pytest.approx(dist[r.vec_id], rel=1e-12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_vectors_meet_their_close_vectors(spark, request, which):
    folder = request.getfixturevalue(which)
    want = duckdb_frame(folder, reference_sql("two_table_similarity_join"))
    want = {(a, b): d for a, b, d in want.itertuples(index=False)}
    rows = V.two_table_similarity_join(spark, folder).collect()
    got = {(r.query_id, r.vec_id): r.distance for r in rows}
    assert len(got) == len(rows) and got.keys() <= want.keys() and len(got) >= 0.9 * len(want)
    assert all(abs(d - want[p]) < 1e-9 for p, d in got.items())
    assert {p for p, d in want.items() if d == 0} <= got.keys()


def test_fitted_planes_have_signs_and_depend_on_the_seed(spark, sf0001):
    def planes(**options):
        return [(r.plane_id, list(r.normal)) for r in V.lsh_fit_planes(spark, sf0001, **options).orderBy("plane_id").collect()]

    found = planes()
    assert [i for i, _ in found] == [0, 1, 2, 3]
    assert all(len(n) == 16 and set(n) == {-1.0, 1.0} for _, n in found)
    assert len({tuple(n) for _, n in found}) == 4
    assert found == planes() != planes(seed=7)
