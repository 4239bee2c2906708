"""Corpus jobs over a folder of Parquet tables: ``job(spark, folder) -> DataFrame``.

Each job applies one operator of this package to a whole table and returns a digest of
its output: counts and checksums where the operator itself returns texts or token ids.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.alignment import align_tokenizers
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.hard_negatives import hard_negatives
from tessera.llm.line_dedup import drop_shared_lines
from tessera.llm.multi_index import nearest_vectors
from tessera.llm.nbest import encode_nbest
from tessera.llm.packing import pack_documents
from tessera.llm.pii import KINDS, fit_tagger, personal_data
from tessera.llm.quality import fit_quality
from tessera.llm.simhash import near_duplicates
from tessera.llm.suffix_dedup import remove_repeats
from tessera.llm.token_counts import token_counts
from tessera.llm.toxicity import fit_toxicity
from tessera.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The four best segmentations of every document into vocabulary pieces: score, number
    of pieces, a checksum of their ids, and whether decoding them gives the text back."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    model = tokenizer_file("piece_bpe_32k.model")
    with_text = docs.select(F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash")).alias("doc_id"), "text")
    decoded = encode_nbest(with_text, model, decode=True)
    same = F.xxhash64("text") == F.col("doc_id.hash")
    return decoded.select(
        "doc_id.doc_id", "rank", "score", F.size("ids").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"),
        same.alias("round_trip"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good text, and whether it is accepted."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    model = fit_quality(docs)
    return docs.select("doc_id", model.score(F.col("text")).alias("quality")).withColumn(
        "accepted", F.col("quality") >= 0.5)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: matches per kind, a checksum of where the patterns
    match, and all spans as ``kind:start:end``."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", personal_data(F.col("text"), fit_tagger(docs)).alias("found"))
    exact = F.filter("found", lambda s: s["pattern"])

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(exact), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest by cosine to every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays (largest id) and the size of its group."""
    return exact_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))


def document_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them ten or more documents share, and a
    checksum of the text without those."""
    cleaned = drop_shared_lines(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-copy group."""
    found = near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat 50 or more bytes of an earlier one, and a
    checksum of what remains without them."""
    cut = remove_repeats(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return token_counts(docs, tokenizer_file("byte_bpe_50k.json"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 1024 tokens."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    packed = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up on every document, and how common
    the linked ids are in the corpus."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector: rows of another label that score 80 to 100
    per cent of one of its five best positives. The label of every seventh vector is moved to
    the next class, so that classes overlap as they do with noisy labels."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"])
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 100 == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a classifier that learns from two thirds of the labelled
    ones. ``held_out`` marks the third it never saw, on which its accuracy can be measured."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_toxicity(docs.where(~held_out), labels)
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
