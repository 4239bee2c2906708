"""Writing results: named tables, one-line text results and CSV round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_path


DATABASE = "tessera"


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the managed table ``tessera.<name>``, replacing earlier contents,
    and return the table.

    The database gets a folder of its own below the checkpoint root when it is created,
    so a catalog that starts empty never meets files of an earlier session. Replacing a
    table removes the files of the old version.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION '{run_path(spark, 'tables')}'")
    df.write.mode("overwrite").saveAsTable(f"{DATABASE}.{name}")
    return spark.table(f"{DATABASE}.{name}")


def write_text_line(line: DataFrame, output: str) -> None:
    """Write a one-column, one-row DataFrame as a single text file in ``output``.

    ``output`` is replaced. The row is already aggregated, so one task writes it.
    """
    line.coalesce(1).write.mode("overwrite").text(output)


def read_text_lines(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.text(output)


# Quote-aware CSV options that keep every value exactly: RFC 4180 quote doubling, no
# trimming on write, multi-line records on read; NULL is written as an empty field and
# the empty string as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    # Unquoted empty fields come back as this marker and turn into NULL; a quoted empty
    # field ("") stays the empty string. The marker holds a NUL character, which the
    # writer never leaves unquoted-empty.
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
}


def write_csv(df: DataFrame, output: str) -> None:
    """Write header CSV files to ``output``, replacing it; NULL is an empty field and the
    empty string is ``""``, so both survive a read."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(output)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV with every column as a string."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)
