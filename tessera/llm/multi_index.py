"""Nearest vectors by cosine with an inverted multi-index.

The two halves of the unit vectors are quantised separately, so ``centroids`` codes per
half give ``centroids ** 2`` cells. A query walks the cells in order of the summed distance
to both half centroids, kept in a heap, until they hold ``reach`` of all entries, and
enough for a full answer; the entries of those cells are ranked by their exact cosine. Equal
vectors are one entry.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps tiny and huge values in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(1)


def quantise(rows: np.ndarray, size: int, steps: int = 15, seed: int = 0) -> np.ndarray:
    """Centroids of ``rows`` by Lloyd's steps from random rows."""
    found = rows[np.random.default_rng(seed).choice(len(rows), min(size, len(rows)), replace=False)].copy()
    for _ in range(steps):
        nearest = distances(rows, found).argmin(1)
        sums, counts = np.zeros_like(found), np.bincount(nearest, minlength=len(found))
        np.add.at(sums, nearest, rows)
        found[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return found


def walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Cells in order of ``first[i] + second[j]`` until they hold ``wanted`` entries, as a
    boolean table over ``(i, j)``."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    visited, held = np.zeros(sizes.shape, bool), 0
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        visited[a[i], b[j]] = True
        held += sizes[a[i], b[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return visited


def nearest_vectors(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    centroids: int = 64,
    reach: float = 0.5,
    sample_rows: int = 20_000,
    block: int = 4096,
) -> DataFrame:
    """The ``k`` rows of ``index`` nearest to each row of ``queries``, itself left out.

    Both tables have ``id_col`` and ``vector_col``; a row of the same id is the query
    itself. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in
    double precision; ties go to the smaller id. Rows without an id, and vectors that are
    NULL, zero, hold a NULL or non-finite number or have another length than most, take no
    part. An empty table gives no rows.

    The centroids are fitted on about ``sample_rows`` random entries, and every entry is
    indexed. Groups of one first-half code are dealt into blocks of about ``block``
    entries, which meet the queries in blocks of the same size.
    """

    def prepared(df: DataFrame) -> DataFrame:
        vector = F.transform(vector_col, lambda x: x.cast("double"))
        return df.select(F.col(id_col).alias("id"), vector.alias("vector")).where(
            F.col("id").isNotNull() & usable(F.col("vector")))

    rows, asked = prepared(index), prepared(queries)
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if common is None:
        return empty
    rows, asked = (df.where(F.size("vector") == common["size"]) for df in (rows, asked))

    # Of equal vectors, only the k + 1 smallest ids can be among the nearest k of a query.
    order = Window.partitionBy("vector").orderBy("id")
    entries = (
        rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    total, n_queries = entries.count(), asked.count()
    sample = entries.select("vector").sample(fraction=min(1.0, sample_rows / total), seed=1).toPandas()
    if sample.empty:
        sample = entries.select("vector").limit(sample_rows).toPandas()
    half = max(1, common["size"] // 2)
    fitted = unit_rows(sample["vector"])
    codes = [quantise(fitted[:, :half], centroids), quantise(fitted[:, half:], centroids)]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = unit_rows(batch["vector"])
                yield pd.DataFrame({
                    "i": distances(unit[:, :half], codes[0]).argmin(1), "j": distances(unit[:, half:], codes[1]).argmin(1),
                    "ids": batch["ids"], "unit": [u.tobytes() for u in unit]})

    cells = entries.mapInPandas(assign, "i int, j int, ids array<long>, unit binary")
    sizes = np.zeros((len(codes[0]), len(codes[1])), np.int64)
    for row in cells.groupBy("i", "j").count().collect():  # at most one row per cell
        sizes[row["i"], row["j"]] = row["count"]
    parts = np.maximum(1, -(-sizes.sum(1) // block)).tolist()
    query_parts = max(1, -(-n_queries // block))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                own = batch.iloc[start : start + 256]
                unit = unit_rows(own["vector"])
                near = distances(unit[:, :half], codes[0]), distances(unit[:, half:], codes[1])
                found = []
                for query, u, a, b in zip(own["id"], unit, *near):
                    visited = walk(a, b, sizes, max(reach * total, k + 1))  # k and the query itself
                    for i in np.flatnonzero(visited.any(1)).tolist():
                        bits = np.packbits(visited[i]).tobytes()
                        found += [(i, part, query, u.tobytes(), bits) for part in range(parts[i])]
                yield pd.DataFrame(found, columns=["i", "part", "query_id", "unit", "visited"])

    visits = asked.mapInPandas(route, "i int, part int, query_id long, unit binary, visited binary").withColumn(
        "query_part", F.pmod(F.xxhash64("query_id"), F.lit(query_parts)))
    parts_of = F.element_at(F.array(*map(F.lit, parts)), F.col("i") + 1)
    dealt = cells.withColumn("part", F.pmod(F.xxhash64("unit"), parts_of).cast("int")).withColumn(
        "query_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long"))))

    def rank(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "ids": [], "score": []}
        if len(held) and len(asking):
            held = held.sort_values("j")
            unit = np.frombuffer(b"".join(held["unit"]), np.float64).reshape(len(held), -1)
            ask = np.frombuffer(b"".join(asking["unit"]), np.float64).reshape(len(asking), -1)
            visited = np.unpackbits(np.frombuffer(b"".join(asking["visited"]), np.uint8).reshape(len(asking), -1), axis=1)
            scores = np.full((len(asking), len(held)), -np.inf)
            codes_held, starts = np.unique(held["j"].to_numpy(), return_index=True)
            for j, a, b in zip(codes_held, starts, [*starts[1:], len(held)]):
                who = np.flatnonzero(visited[:, j])
                scores[who, a:b] = ask[who] @ unit[a:b].T
            # One more than k, for the query itself; ties with the last one stay in.
            last = min(k + 1, len(held))
            bound = np.partition(scores, len(held) - last, axis=1)[:, len(held) - last]
            query, entry = np.nonzero((scores >= bound[:, None]) & (scores > -np.inf))
            out = {"query_id": asking["query_id"].to_numpy()[query], "ids": held["ids"].to_numpy()[entry],
                   "score": np.clip(scores[query, entry], -1.0, 1.0)}
        return pd.DataFrame(out)

    keys = ["i", "part", "query_part"]
    near = dealt.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(
        rank, "query_id long, ids array<long>, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        near.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
