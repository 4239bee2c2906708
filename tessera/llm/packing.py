"""Packing documents into fixed token windows: concatenate and cut.

The token ids of all documents form one long sequence, cut every ``length`` ids. Where a
document begins in it follows from two passes: each task numbers its own ids from 0, then
the prefix sum of the task totals shifts every task to its place. Only one row per task
is summed in one place. A document that crosses a cut gives one row for each side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import slices, stage
from tessera.llm.encoding import TextEncoder


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Pack every document, closed by ``end_id``, into sequences of ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens`` (with the
    closing id), ``sequence_id`` and ``offset`` inside the sequence. All sequences are
    full but the last. NULL and empty texts give the closing id alone; repeated rows are
    packed once each. An empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    closing = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary.value)
        task, used = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids = [b"".join([*encoder.encode_long(t or ""), closing]) for t in batch.column("text").to_pylist()]
            sizes = np.array([len(b) // 4 for b in ids], np.int64)
            ends = used + np.cumsum(sizes)
            used = int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(ids), task, np.int32)),
                    pa.array(ends - sizes),
                    pa.array(sizes),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "task", "before", "doc_tokens", "ids"],
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType(
        [
            texts.schema["doc_id"],
            T.StructField("task", T.IntegerType()),
            T.StructField("before", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    # Written once, so that the totals and the cuts see the same numbering.
    encoded = stage(texts.mapInArrow(encode, schema), "token_ids")

    totals = encoded.groupBy("task").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift"))

    begin, end = F.col("begin"), F.col("begin") + F.col("doc_tokens")

    def piece(sequence):
        first = F.greatest(sequence * length, begin)
        size = F.least((sequence + 1) * length, end) - first
        start = first - begin
        return F.struct(
            start.alias("start"),
            size.alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (first - sequence * length).alias("offset"),
        )

    sequences = F.sequence(F.floor(begin / length), F.floor((end - 1) / length))
    # One row per task of the encoding pass: small whatever the size of the corpus.
    return (
        encoded.join(F.broadcast(places), "task")
        .withColumn("begin", F.col("before") + F.col("shift"))
        .select("doc_id", "doc_tokens", F.explode(F.transform(sequences, piece)).alias("piece"))
        .select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens",
                "piece.sequence_id", "piece.offset")
    )
