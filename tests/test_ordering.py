"""Positions, splits and folds stay exact when Spark samples only some rows for its range
bounds, as it does on large tables."""

import pytest
from pyspark.sql import functions as F

from tessera.ml.validation import assign_folds, holdout_split
from tessera.operators.ordering import with_ordinal


@pytest.fixture()
def sampled(spark):
    name = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(name, "2")
    yield spark.range(5000, numPartitions=7).select(
        F.xxhash64("id").alias("key"), "id", F.concat(F.lit("row "), "id").alias("extra"))
    spark.conf.unset(name)


def test_positions_are_complete_and_in_order(sampled):
    rows = with_ordinal(sampled, [F.col("key")], partitions=16).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 5001))
    assert [r.key for r in rows] == sorted(r.key for r in rows)


def test_holdout_is_exact_over_two_actions(sampled):
    split = holdout_split(sampled, [F.col("key")], 0.7)
    train = {r.id for r in split.where("split = 'train'").collect()}
    test = {r.id for r in split.where("split = 'test'").collect()}
    assert len(train) == 3500 and train.isdisjoint(test) and len(train | test) == 5000


def test_folds_are_even_and_repeatable(sampled):
    first, second = ({r.id: r.fold for r in assign_folds(sampled, "id", 3).collect()} for _ in range(2))
    sizes = [list(first.values()).count(f) for f in range(3)]
    assert first == second and max(sizes) - min(sizes) <= 1
