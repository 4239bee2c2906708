"""Reading the named Parquet tables of a dataset folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; selecting columns here prunes the scan."""
    df = spark.read.parquet(table_path(folder, name))
    if columns:
        df = df.select(*columns)
    return df
