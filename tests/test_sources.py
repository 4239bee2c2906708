"""Readers for raw lines, unquoted delimited text and numeric CSV."""

from pyspark.sql import types as T
from tessera.sources.delimited import read_delimited, read_numeric_csv


def test_unquoted_delimited_table(spark, tmp_path):
    p = tmp_path / "t.csv"
    p.write_text('name,country,listeners,flag\nA,"UK, US",5,true\nB,,x,\n')
    schema = T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("listeners", T.IntegerType()),
        T.StructField("flag", T.BooleanType()),
    ])
    rows = read_delimited(spark, str(p), schema).orderBy("name").collect()
    # Quotes mean nothing, so the comma inside shifts the later fields.
    assert (rows[0].name, rows[0].country, rows[0].listeners) == ("A", '"UK', None)
    assert (rows[1].name, rows[1].country, rows[1].listeners, rows[1].flag) == ("B", "", None, None)


def test_numeric_csv(spark, tmp_path):
    p = tmp_path / "n.csv"
    p.write_text(",x1,x2,y\n0,1.0,2.0,3.0\n1,-1,0,2.5\n")
    rows = read_numeric_csv(spark, str(p), ["x1", "x2"], "y").orderBy("row").collect()
    assert [(r.row, r.x, r.y) for r in rows] == [(0, [1.0, 2.0], 3.0), (1, [-1.0, 0.0], 2.5)]
