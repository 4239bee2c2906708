"""Hard negatives: rows of another label that score just below an anchor's positives.

Candidates are ordered along a Hilbert curve and cut into blocks, each one row of a Parquet
table with the smallest and largest value of every dimension (its zone map). Interval
arithmetic on these gives the lowest and highest inner product a block can hold with an
anchor, and only blocks that can hold a wanted score are read. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stage

# Sums of products below this are exact in double precision, which multiplies much faster.
_EXACT = 2.0**53


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (numbers below ``2**bits``, one column per dimension)
    along a Hilbert curve. Neighbours on the curve are neighbours in space."""
    x = cells.astype(np.int64).T.copy()
    # From the coarsest bit on, every cell is turned so that the curve enters and leaves it
    # next to its neighbours.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            inside = (x[i] >> bit & 1).astype(bool)
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> bit & 1)
    return keys


def score_bounds(vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product of each vector with any point of each box."""
    up, down = np.maximum(vectors, 0.0), np.minimum(vectors, 0.0)
    slack = 1e-12 * (np.abs(vectors) @ np.maximum(np.abs(lows), np.abs(highs)).T)
    return up @ lows.T + down @ highs.T - slack, up @ highs.T + down @ lows.T + slack


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if a.size and b.size and np.abs(a).max().astype(float) * np.abs(b).max() * a.shape[1] < _EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _matrix(packed: pd.Series, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1)


def candidate_blocks(rows: DataFrame, total: int, block_rows: int, sample_rows: int, curve_dims: int = 8, bits: int = 6) -> DataFrame:
    """Cut the ``total`` rows of ``rows(id, label, vector, is_anchor)`` along a Hilbert curve
    into blocks with zone maps.

    The curve runs over the ``curve_dims`` dimensions that vary most in about ``sample_rows``
    random rows, each cut into equally filled steps. The sample only affects how well
    blocks can be skipped, never what is found.
    """
    sample = rows.select("vector").sample(min(1.0, sample_rows / total), seed=1).toPandas()
    if sample.empty:
        sample = rows.select("vector").limit(1).toPandas()
    known = np.stack(sample["vector"]).astype(float)
    dims = np.argsort(-known.var(0), kind="stable")[:curve_dims]
    steps = np.quantile(known[:, dims], np.arange(1, 1 << bits) / (1 << bits), axis=0)

    @F.pandas_udf("long")
    def place(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype="int64")
        values = np.stack(vectors)[:, dims]
        cells = [np.searchsorted(steps[:, i], values[:, i], side="right") for i in range(len(dims))]
        return pd.Series(hilbert_keys(np.stack(cells, axis=1), bits))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 40
        for own in _refilled(batches, block_rows):
            vectors = np.stack(own["vector"]).astype(np.int64)
            yield pd.DataFrame({
                "block": [block], "ids": [own["id"].to_numpy(np.int64).tobytes()],
                "labels": [own["label"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
                "anchors": [np.flatnonzero(own["is_anchor"]).tobytes()],
                "low": [vectors.min(0).tobytes()], "high": [vectors.max(0).tobytes()],
                "low_label": [own["label"].min()], "high_label": [own["label"].max()]})
            block += block_rows  # the rows of a block are numbered from its own number on

    # The id tells copies of one vector apart, so that they can fill several partitions.
    ordered = rows.withColumn("key", place("vector")).repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return stage(ordered.drop("key").mapInPandas(cut, (
        "block long, ids binary, labels binary, vectors binary, anchors binary, low binary, high binary, "
        "low_label long, high_label long")), "blocks")


def _refilled(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The same rows in batches of ``size``, the last one possibly shorter."""
    held = []
    for batch in batches:
        while len(batch):
            room = size - sum(map(len, held))
            held.append(batch.iloc[:room])
            batch = batch.iloc[room:]
            if sum(map(len, held)) == size:
                yield pd.concat(held)
                held = []
    if held:
        yield pd.concat(held)


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block in batch.itertuples():
            ids, labels = np.frombuffer(block.ids, np.int64), np.frombuffer(block.labels, np.int64)
            vectors, own = np.frombuffer(block.vectors, np.int64).reshape(len(ids), -1), np.frombuffer(block.anchors, np.int64)
            yield pd.DataFrame({"anchor": block.block + own, "anchor_id": ids[own], "label": labels[own],
                                "home": block.block, "vector": [v.tobytes() for v in vectors[own]]})


_FOUND = {"anchor": "long", "slot": "int", "id": "long", "score": "long"}


def _search(own: pd.DataFrame, held: pd.DataFrame, same: bool, k: int) -> pd.DataFrame:
    """The first ``k`` rows of one block within each window of the anchors ``own``."""
    found = []
    if len(own) and len(held):
        block = held.iloc[0]
        ids, labels = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64)
        scores = inner_products(_matrix(own["vector"]), np.frombuffer(block["vectors"], np.int64).reshape(len(ids), -1))
        fits = (labels == own["label"].to_numpy()[:, None]) == same
        fits &= block["block"] + np.arange(len(ids)) != own["anchor"].to_numpy()[:, None]
        for i, (anchor, lows, highs) in enumerate(zip(own["anchor"], own["lows"], own["highs"])):
            for slot, (low, high) in enumerate(zip(lows, highs)):
                inside = np.flatnonzero(fits[i] & (scores[i] >= low) & (scores[i] <= high))
                best = inside[np.lexsort((ids[inside], -scores[i, inside]))][:k]
                found += zip([anchor] * len(best), [slot] * len(best), ids[best].tolist(), scores[i, best].tolist())
    return pd.DataFrame(found, columns=list(_FOUND))


def _choose(own: pd.DataFrame, zones: pd.DataFrame, same: bool) -> pd.DataFrame:
    """The blocks that can hold a row within a window, by their zone maps."""
    if own.empty or zones.empty:
        return pd.DataFrame({"block": [], "part": [], "anchor": []})
    least, most = score_bounds(*(_matrix(c).astype(float) for c in (own["vector"], zones["low"], zones["high"])))
    label = own["label"].to_numpy()[:, None]
    low_label, high_label = zones["low_label"].to_numpy(), zones["high_label"].to_numpy()
    useful = (low_label <= label) & (label <= high_label) if same else (low_label != label) | (high_label != label)
    meets = np.zeros_like(useful)
    for i, (lows, highs) in enumerate(zip(own["lows"], own["highs"])):
        for low, high in zip(lows, highs):
            meets[i] |= (most[i] >= low) & (least[i] <= high) & (low <= high)
    who, which = np.nonzero(useful & meets)
    return pd.DataFrame({"block": zones["block"].to_numpy()[which], "part": own["part"].to_numpy()[who],
                         "anchor": own["anchor"].to_numpy()[who]})


def best_in_windows(windows: DataFrame, blocks: DataFrame, same: bool, k: int, group: int = 512) -> DataFrame:
    """The ``k`` best rows in every score window of every anchor, read from few blocks.

    ``windows`` has ``anchor``, ``label``, ``vector``, ``home`` (the anchor's own block) and
    the arrays ``lows`` and ``highs``, one entry per window. ``same`` asks for the anchor's
    label, else any other counts. The home block is searched first: where it fills a
    window, only scores as good are wanted from elsewhere. Anchors meet zone maps and
    blocks in groups of about ``group``. Returns ``anchor``, ``slot``, ``id``, ``score`` and ``rank``.
    """
    n_parts, n_zones = (max(1, -(-df.count() // group)) for df in (windows, blocks))
    asked = windows.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(n_parts)))
    content = blocks.select("block", "ids", "labels", "vectors")

    def search(asking: DataFrame) -> DataFrame:
        readers = asking.select(F.col("near").alias("block"), F.col("part").alias("reader")).distinct()
        return asking.groupBy("near", "part").cogroup(
            content.join(readers, "block").groupBy("block", "reader")
        ).applyInPandas(lambda own, held: _search(own, held, same, k), ", ".join(f"{c} {t}" for c, t in _FOUND.items()))

    filled = search(asked.withColumn("near", F.col("home"))).groupBy("anchor", "slot").agg(
        F.count("id").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
    raised = filled.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("slot", "least"))).alias("filled"))
    better = F.transform("lows", lambda low, slot: F.coalesce(F.try_element_at("filled", slot), low))
    asked = stage(asked.join(raised, "anchor", "left").withColumn("lows", better).drop("filled"), "windows")

    def dealt(df: DataFrame, column: str, n: int) -> DataFrame:
        return df.withColumn(column, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))

    zones = blocks.select("block", "low", "high", "low_label", "high_label").withColumn(
        "zone", F.pmod(F.xxhash64("block"), F.lit(n_zones)))
    chosen = dealt(asked, "zone", n_zones).groupBy("part", "zone").cogroup(
        dealt(zones, "part", n_parts).groupBy("part", "zone")
    ).applyInPandas(lambda own, held: _choose(own, held, same), "block long, part long, anchor long")
    chosen = stage(chosen.withColumnRenamed("block", "near"), "chosen")

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return search(chosen.join(asked.drop("part"), "anchor")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    k: int = 5,
    window: tuple[int, int] = (80, 100),
    block_rows: int = 2048,
    sample_rows: int = 10_000,
) -> DataFrame:
    """For each anchor and each of its ``k`` best positives, the ``k`` best hard negatives.

    ``anchors`` is a condition on the rows of ``vectors``. Components count as
    ``floor(scale * x)`` and scores are their integer inner products, which have to fit 64
    bits. Positives are other rows of the anchor's label. Negatives have another label and a
    score of ``window[0]`` to ``window[1]`` per cent of the positive's. Higher scores come
    first, ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without an id or label, and vectors that
    are NULL, empty, hold a NULL or non-finite number or have another length than most, take
    no part. Rows that repeat an id are rows of their own. An empty table gives no rows.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    usual = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(
        F.desc("count"), "size").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.where(F.size("vector") == usual["size"])
    blocks = candidate_blocks(rows, usual["count"], block_rows, sample_rows)

    own = stage(blocks.select("block", "ids", "labels", "vectors", "anchors").mapInPandas(
        _anchors, "anchor long, anchor_id long, label long, home long, vector binary"), "anchors")
    anywhere = own.withColumn("lows", F.array(F.lit(-(2**63)))).withColumn("highs", F.array(F.lit(2**63 - 1)))
    positives = stage(best_in_windows(anywhere, blocks, True, k).select(
        "anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives")

    # At most k windows an anchor, in the order of its positives.
    scores = positives.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("slot", "positive_score"))).alias("found"))
    low, high = window
    windows = own.join(scores, "anchor").withColumn("scores", F.col("found.positive_score")).select(
        *own.columns,
        F.expr(f"transform(scores, s -> ({low} * s + pmod(-{low} * s, 100)) div 100)").alias("lows"),
        F.expr(f"transform(scores, s -> ({high} * s - pmod({high} * s, 100)) div 100)").alias("highs"))
    negatives = best_in_windows(windows, blocks, False, k)
    return negatives.join(positives, ["anchor", "slot"]).join(own.select("anchor", "anchor_id"), "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
