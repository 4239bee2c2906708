"""Shared column expressions and table staging for the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import run_path

# Space, tab, newline, vertical tab, form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure-ASCII texts take the faster built-in ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Later passes then reread the written rows: the work before is not repeated, and a
    lost executor or a retried task cannot change what they see.
    """
    path = run_path(df.sparkSession, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = batch.column(text).fill_null("").cast(pa.large_string())
        offsets = pa.compute.binary_length(sizes).to_numpy(zero_copy_only=False)
        start = used = 0
        for row, size in enumerate(offsets.tolist()):
            if row > start and used + size > limit:
                yield batch.slice(start, row - start)
                start, used = row, 0
            used += size
        if batch.num_rows > start:
            yield batch.slice(start)
