"""Near duplicates by SimHash fingerprints, compared as bit planes.

Fingerprints within ``radius`` bits of each other must agree exactly on at least two of
``radius + 2`` bit ranges. Every pair of ranges therefore gives one bucket key, and all
links are found inside buckets. There the fingerprints are stored vertically, one bit
plane of 64-bit words per fingerprint bit: one XOR compares a bit of 64 pairs, carry-save
counters add up the differing bits of all pairs at once, and a block is abandoned as soon
as every pair in it is beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import slices, stage
from tessera.llm.components import connected_components

BITS = 64
SEED = 42
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the word shingles of a text; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    lows, highs = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED)
                  for a, b in zip(lows[at : at + (1 << 16)], highs[at : at + (1 << 16)])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(t or "", shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"],
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([texts.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return texts.mapInArrow(compute, schema)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Store fingerprints vertically: row ``b`` holds bit ``b`` of 64 values per word."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    padded = np.zeros((BITS, -(-len(values) // 64) * 64 + 64), np.uint8)
    padded[:, : len(values)] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def beyond(differing: np.ndarray, radius: int) -> np.ndarray | None:
    """Bits set where more than ``radius`` of the stacked planes are set; None if all are.

    The counters are bit planes too: counter ``k`` holds bit ``k`` of every pair's count.
    Two planes at a time enter through a full adder, whose carry moves up.
    """
    size = radius.bit_length()
    counters = [np.zeros_like(differing[0]) for _ in range(size)]
    over = np.zeros_like(differing[0])
    for plane in range(0, len(differing), 2):
        a, b = differing[plane], differing[plane + 1]
        half = counters[0] ^ a
        carry = (counters[0] & a) | (half & b)
        counters[0] = half ^ b
        for k in range(1, size):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if plane % 8 == 6:
            more, equal = over.copy(), ~over
            for k in reversed(range(size)):
                if radius >> k & 1:
                    equal &= counters[k]
                else:
                    more |= equal & counters[k]
                    equal &= ~counters[k]
            if (more == FULL).all():
                return None
    return more


def bucket_links(runs: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the values of equal ``runs`` within the radius.

    ``runs`` is sorted. Row ``i`` is compared with row ``i + lag`` for every lag that some
    run is long enough for. Of the pairs found, only those that join two groups are kept,
    so a run of n rows gives fewer than n links, however many pairs are close.
    """
    group = np.arange(len(values))
    firsts, seconds = [], []
    rows = np.arange(len(values))
    _, place, size = np.unique(runs, return_index=True, return_counts=True)
    length = np.repeat(size, size)
    first = np.repeat(place, size)
    planes, packed = None, 0
    for lag in range(1, int(size.max(initial=0))):
        longer = length[rows] > lag
        if planes is None or longer.sum() * 2 < packed:  # leave out the runs that are done
            rows = rows[longer]
            planes, packed = bit_planes(values[rows]), len(rows)
        skip, shift = divmod(lag, 64)
        width = planes.shape[1] - 1 - skip
        ahead = planes[:, skip : skip + width]
        if shift:
            ahead = (ahead >> np.uint64(shift)) | (planes[:, skip + 1 : skip + 1 + width] << np.uint64(64 - shift))
        same = np.zeros(width * 64, np.uint8)
        pairs = len(rows) - lag
        same[:pairs] = runs[rows[:pairs]] == runs[rows[lag:]]
        apart = ~np.packbits(same, bitorder="little").view("<u8")
        far = beyond((planes[:, :width] ^ ahead) | apart, radius)
        if far is None:
            continue
        near = np.flatnonzero(np.unpackbits((~(far | apart)).view(np.uint8), bitorder="little"))
        for i, j in zip(rows[near].tolist(), rows[near + lag].tolist()):
            if group[i] != group[j]:
                own = group[first[i] : first[i] + length[i]]
                own[own == group[j]] = group[i]
                firsts.append(i)
                seconds.append(j)
    return values[firsts], values[seconds]


def near_links(distinct: DataFrame, radius: int, block: int = 8192) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits.

    A bucket of more than ``block`` fingerprints is dealt into parts of about that size,
    and each two parts meet in a group of their own, so no task holds a whole large bucket.
    """
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    ranges = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = np.array([a | b for a, b in combinations(ranges, 2)], np.uint64).view(np.int64).tolist()
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(masks)])
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    crowded = (
        distinct.select("fingerprint", F.explode(keys).alias("at"))
        .select("fingerprint", "at.mask", "at.key")
        .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("mask", "key")))
        .where("size > 1")
        .withColumn("parts", F.ceil(F.col("size") / block))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("mask", "key", F.least(part, "other").alias("low"), F.greatest(part, "other").alias("high"),
                "fingerprint")
        .repartition("mask", "key", "low", "high")
        .sortWithinPartitions("mask", "key", "low", "high")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(held):
            change = np.any(held[1:, :4] != held[:-1, :4], axis=1)
            runs = np.concatenate([[0], np.cumsum(change)])
            a, b = bucket_links(runs, np.ascontiguousarray(held[:, 4]).view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held = np.empty((0, 5), np.int64)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            held = np.concatenate([held, rows])
            # The last bucket may go on in the next batch.
            open_at = int(np.argmax(np.all(held[:, :4] == held[-1, :4], axis=1))) if len(held) else 0
            if open_at:
                yield links(held[:open_at])
                held = held[open_at:]
        if len(held):
            yield links(held)

    return crowded.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked within ``radius`` differing bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest id reachable over links. Texts without words have
    fingerprint 0 and link like any other; rows without an id get the smallest id of
    their group, NULL if it has none. Copies share a fingerprint and are compared once.
    """
    marked = stage(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    found = connected_components(near_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    components = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
