"""A corpus made ready for training in five stages.

Junk documents go, lines that many documents share are dropped, one document of each
near-copy group stays, personal data is masked, and the rest is packed into sequences of
1024 tokens. Every stage reads the documents that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stage
from tessera.llm.jobs import tokenizer_file
from tessera.llm.line_dedup import drop_shared_lines
from tessera.llm.packing import pack_documents
from tessera.llm.pii import fit_tagger, mask_personal_data
from tessera.llm.quality import fit_quality
from tessera.llm.simhash import near_duplicates
from tessera.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier takes for junk."""
    return docs.where(fit_quality(docs).score(F.col("text")) >= 0.5)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share; ``n_chars`` follows the text.

    A document with ten or more copies loses all its lines in every copy, so its text is gone
    from the result. Remove exact copies first where such texts have to stay.
    """
    cleaned = drop_shared_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies. Rows without
    an id stay."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    masked = docs.withColumn("text", mask_personal_data(F.col("text"), fit_tagger(docs)))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_common_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), "pipeline")
    return docs
