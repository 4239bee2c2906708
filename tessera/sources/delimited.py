"""Reading raw text exports: physical lines, unquoted delimited tables and numeric CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per physical line (``value``), with the file it came from."""
    return spark.read.text(path).select(F.input_file_name().alias("source_file"), "value")


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = True
) -> DataFrame:
    """Typed scan of delimited text with no quoting, like a plain delimited table.

    A separator inside a field shifts the later fields. Blank text fields read as empty
    strings rather than NULL, and fields that do not parse as their type are NULL.
    """
    raw = (
        spark.read.option("sep", sep)
        .option("header", str(header).lower())
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .option("nullValue", "\u0001")
        .option("emptyValue", "")
        .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit("")).alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            lowered = F.lower(F.trim(c))
            cols.append(F.when(lowered == "true", True).when(lowered == "false", False).alias(f.name))
        else:
            cols.append(F.trim(c).try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_numeric_csv(
    spark: SparkSession, path: str, features: list[str], label: str, order_col: str = "row"
) -> DataFrame:
    """All-numeric CSV with a header whose first column is an unnamed row index.

    Returns ``order_col`` (the index, for file-order splits), the feature columns, their
    array ``x`` and the label. Malformed numbers fail the read rather than pass silently.
    """
    names = [order_col, *features, label]
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in names])
    df = spark.read.option("header", "true").option("mode", "FAILFAST").schema(schema).csv(path)
    return df.select(
        F.col(order_col).cast("long").alias(order_col), *features, F.array(*features).alias("x"), label
    )
