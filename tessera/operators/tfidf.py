"""Term statistics and TF-IDF over a document table.

Documents are rows with non-NULL text, copies included. Tokens come from
``tessera.functions.text``. ``N`` counts every document, those without tokens too.

Plan shape: tokens are computed inside each row, so term frequency is a ``groupBy(doc,
token)`` whose partial aggregation already collapses a document's repeats before the
shuffle. Document frequency explodes each document's distinct tokens, so a token common
to every document costs one partial row per task. The vocabulary is a top-k result
(``top_n`` rows) and is the only table broadcast; ``N`` is a scalar subquery.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import LETTERS, WORD_BYTES, clean_text, text_tokens
from tessera.operators.ordering import top_k
from tessera.session import freeze


def documents(df: DataFrame, id_col: str, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows with text, plus their token array ``tokens``."""
    return df.where(F.col(text_col).isNotNull()).select(
        id_col, *keep, text_tokens(text_col).alias("tokens")
    )


def cleaned(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.where(F.col(text_col).isNotNull()).select(id_col, clean_text(text_col).alias("clean_text"))


def corpus_size(docs: DataFrame) -> Column:
    """``N`` as a scalar subquery column."""
    return docs.agg(F.count(F.lit(1))).scalar()


def token_occurrences(docs: DataFrame, id_col: str) -> DataFrame:
    """``(id, pos, token)`` with ``pos`` 1-based among the document's kept tokens."""
    return docs.select(id_col, F.posexplode("tokens").alias("_p", "token")).select(
        id_col, (F.col("_p") + 1).cast("int").alias("pos"), "token"
    )


def term_frequency(docs: DataFrame, id_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Raw count of each token in each document."""
    occ = docs.select(id_col, *keep, F.explode("tokens").alias("token"))
    return occ.groupBy(id_col, *keep, "token").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(docs: DataFrame) -> DataFrame:
    """Number of documents containing each token."""
    occ = docs.select(F.explode(F.array_distinct("tokens")).alias("token"))
    return occ.groupBy("token").agg(F.count(F.lit(1)).alias("df"))


def text_document_frequency(df: DataFrame, text_col: str) -> DataFrame:
    """``document_frequency`` straight from a text column, also of a stream.

    Texts are split and counted by the Arrow batch, so that Spark adds up one row for each
    different token of a batch instead of one for each token of every document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                found.update(set(text.translate(WORD_BYTES).split()) - LETTERS)
            names = pa.array(list(found), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([names, pa.array(found.values(), pa.int64())], ["token", "df"])

    texts = df.where(F.col(text_col).isNotNull()).select(text_col)
    return texts.mapInArrow(count, "token string, df long").groupBy("token").agg(F.sum("df").alias("df"))


def inverse_frequency(docs: DataFrame) -> DataFrame:
    """``(token, df, idf)`` of every token."""
    return document_frequency(docs).select(
        "token", "df", F.log((corpus_size(docs) + F.lit(1.0)) / (F.col("df") + F.lit(1.0))).alias("idf"))


def weighted_terms(docs: DataFrame, id_col: str, keep: Sequence[str] = (), frequent: int = 10_000) -> DataFrame:
    """``(id, token, idf, weight)`` for all tokens, ``weight`` being raw count times idf.

    The ``frequent`` most common tokens take their idf from a broadcast of that many rows,
    so that none of them is a hot key of the join with the other tokens.
    """
    idf = freeze(inverse_frequency(docs))
    common = F.broadcast(top_k(idf, [F.desc("df"), F.asc("token")], frequent).select("token", "idf"))
    terms = term_frequency(docs, id_col, keep).join(common, "token", "left")
    rare = terms.where("idf IS NULL").drop("idf").join(idf.select("token", "idf"), "token")
    return terms.where("idf IS NOT NULL").unionByName(rare).select(
        id_col, *keep, "token", "idf", (F.col("tf") * F.col("idf")).alias("weight"))


def vocabulary(docs: DataFrame, top_n: int = 100) -> DataFrame:
    """The ``top_n`` tokens by document frequency (ties by token) with
    ``idf = ln((N + 1) / (df + 1))`` and their 0-based vocabulary ``index``."""
    best = top_k(document_frequency(docs), [F.desc("df"), F.asc("token")], top_n)
    n = corpus_size(docs)
    idx = F.row_number().over(Window.orderBy(F.desc("df"), F.asc("token"))) - 1
    return best.select(
        "token",
        "df",
        F.log((n + F.lit(1.0)) / (F.col("df") + F.lit(1.0))).alias("idf"),
        idx.cast("int").alias("index"),
    )


def stored_vocabulary(docs: DataFrame, top_n: int = 100) -> DataFrame:
    """The vocabulary as a local table of at most ``top_n`` rows, computed once however
    many later steps read it."""
    found = vocabulary(docs, top_n)
    return found.sparkSession.createDataFrame([tuple(r) for r in found.collect()], found.schema)


def vocabulary_terms(docs: DataFrame, vocab: DataFrame, id_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Term frequencies of vocabulary tokens only, with ``idf`` and ``index`` attached."""
    occ = docs.select(id_col, *keep, F.explode("tokens").alias("token"))
    small = F.broadcast(vocab.select("token", "idf", "index"))
    kept = occ.join(small, "token", "inner")
    return kept.groupBy(id_col, *keep, "token", "idf", "index").agg(F.count(F.lit(1)).alias("tf"))


def tfidf(docs: DataFrame, vocab: DataFrame, id_col: str) -> DataFrame:
    """``(id, token, tf_idf)`` for vocabulary tokens present in each document."""
    terms = vocabulary_terms(docs, vocab, id_col)
    return terms.select(id_col, "token", (F.col("tf") * F.col("idf")).alias("tf_idf"))


def vocabulary_rows(vocab: DataFrame) -> list[tuple[str, float]]:
    """``(token, idf)`` in vocabulary order; at most ``top_n`` rows by construction."""
    return [(r.token, float(r.idf)) for r in vocab.orderBy("index").select("token", "idf").collect()]


def term_counts(docs: DataFrame, vocab: DataFrame, id_col: str, size: int, keep: Sequence[str] = ()) -> DataFrame:
    """Per document, ``counts``: raw counts of each vocabulary token in vocabulary order.

    Tokens are exploded (outer, so token-less documents keep a row), matched to their
    vocabulary index through a broadcast of the ``top_n``-row vocabulary, and counted with
    one conditional count per index in a single grouped aggregate, which combines each
    document's tokens before the shuffle.
    """
    occ = docs.select(id_col, *keep, F.explode_outer("tokens").alias("token"))
    indexed = occ.join(F.broadcast(vocab.select("token", "index")), "token", "left")
    counts = [F.count(F.when(F.col("index") == F.lit(i), F.lit(1))) for i in range(size)]
    return indexed.groupBy(id_col, *keep).agg(F.array(*counts).alias("counts"))


def _weights(rows: list[tuple[str, float]], decimals: int | None, absent: float | None) -> list[Column]:
    out = []
    for i, (_, idf) in enumerate(rows):
        c = F.col("counts").getItem(i)
        w = c.cast("double") * F.lit(idf)
        if decimals is not None:
            w = F.round(w, decimals)
        out.append(F.when(c > 0, w).otherwise(F.lit(absent).cast("double")))
    return out


def tfidf_arrays(
    docs: DataFrame, vocab: DataFrame, id_col: str, decimals: int | None = 3, fill: float | None = None,
    keep_empty: bool = False, keep: Sequence[str] = (),
) -> DataFrame:
    """Per document, ``weights``: raw count times idf for each vocabulary token, in
    vocabulary order, optionally rounded; ``fill`` (NULL by default) where absent.

    Documents without a vocabulary token are dropped unless ``keep_empty``; ``keep`` columns
    are carried along.
    """
    rows = vocabulary_rows(vocab)
    counts = term_counts(docs, vocab, id_col, len(rows), keep)
    if not keep_empty:
        counts = counts.where(F.exists("counts", lambda c: c > 0))
    return counts.select(id_col, *keep, F.array(*_weights(rows, decimals, fill)).alias("weights"))


def tfidf_pivot(
    docs: DataFrame, vocab: DataFrame, id_col: str, decimals: int = 3
) -> DataFrame:
    """Wide matrix: one column per vocabulary token, rounded, ordered by document id.

    The column set depends on the data, so the (bounded) vocabulary is collected to name
    the columns; the values come from the per-document count vectors. Absent tokens are
    NULL and documents without a vocabulary token have no row.
    """
    rows = vocabulary_rows(vocab)
    counts = term_counts(docs, vocab, id_col, len(rows)).where(F.exists("counts", lambda c: c > 0))
    cols = [w.alias(token) for w, (token, _) in zip(_weights(rows, decimals, None), rows)]
    return counts.select(id_col, *cols).orderBy(id_col)
