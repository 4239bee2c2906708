"""Price extraction, moments, validation, parsing and the listing snapshot."""

import pytest
from tessera.operators.moments import merge_moments, moments

from .oracle import assert_same_rows


# Export lines made up for the test: a quoted comma, a negative, a decimal, a blank,
# a short line and a tab-wrapped line.
LINES = [
    "id,value,a,b,c,d,e,f",
    "1,100,a,b,c,d,e,f",
    '2,"x, y",200,a,b,c,d,e,f',
    "3,0,a,b,c,d,e,f",
    "4,-5,a,b,c,d,e,f",
    "5,12.5,a,b,c,d,e,f",
    "6,,a,b,c,d,e,f",
    "broken line",
    "\t7,300,a,b,c,d,e,f\t",
]


@pytest.fixture
def lines(spark):
    rows = [(i, "f.csv", v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id long, source_file string, value string")


def test_merge_of_partials(spark):
    parts = spark.createDataFrame([(2, 50.0, 2500.0), (2, 250.0, 2500.0), (0, None, None)], "n long, mean double, var_pop double")
    r = merge_moments(parts).first()
    assert (r.n, r.mean, r.var_pop) == (4, 150.0, 12500.0)


def test_moments_of_nothing(spark):
    empty = spark.createDataFrame([], "price long")
    r = moments(empty, "price").first()
    assert (r.n, r.mean, r.var_pop) == (0, None, None)
    parts = spark.createDataFrame([(0, None, None)], "n long, mean double, var_pop double")
    r = merge_moments(parts).first()
    assert (r.n, r.mean, r.var_pop) == (0, None, None)
