"""Token counts of whole texts, computed in Arrow batches that return lengths only.

Batches are cut by bytes of text rather than by rows, and a long text is encoded in
parts split where no token can run across, so memory does not depend on the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import slices
from tessera.llm.encoding import TextEncoder


def token_counts(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512
) -> DataFrame:
    """Count the tokens of every text under a byte-level BPE file of ``tokenizers``.

    Returns one row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). No special tokens are added; special
    strings inside a text count as the library reads them. NULL and empty texts have 0
    tokens. The file is read where the job is started and travels with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary.value)
        for batch in slices(batches, "text"):
            found = [sum(len(ids) // 4 for ids in encoder.encode_long(t or ""))
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(found, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    schema = T.StructType([*texts.schema.fields[:2], T.StructField("n_tokens", T.LongType())])
    return texts.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
