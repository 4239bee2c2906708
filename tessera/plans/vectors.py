"""Jobs over ``feature_vectors`` and ``hyperplanes``: hashing, distances, nearest
neighbours and similarity joins, exact and hashed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import euclidean_distance
from tessera.ml.lsh import HyperplaneLSH, HyperplaneLSHModel, draw_planes
from tessera.operators.neighbours import nearest_rows
from tessera.operators.ordering import top_k
from tessera.operators.similarity import close_pairs, count_close_pairs, key_vector
from tessera.session import run_path
from tessera.sources.tables import read_table

VECTORS = "feature_vectors"
PLANES = "hyperplanes"
SEED = 42
THRESHOLD = 0.5
K = 10


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VECTORS, ["vec_id", "features"])


def _tag(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def given_model(spark: SparkSession, folder: str) -> HyperplaneLSHModel:
    """The model stored in ``hyperplanes``: one one-bit table per plane, in plane order.

    The table holds model parameters (a handful of rows), so it is read to the driver.
    """
    rows = read_table(spark, folder, PLANES, ["plane_id", "normal"]).orderBy("plane_id").collect()
    return HyperplaneLSHModel(planes=[list(r.normal) for r in rows])


def _dim(df: DataFrame) -> int | None:
    """Vector length from one row, or None for an empty table."""
    first = df.select(F.size("features").alias("d")).first()
    return None if first is None else int(first.d)


PAIRS = "vec_id_a bigint, vec_id_b bigint, distance double"
NEIGHBOURS = "vec_id bigint, distance double"


def _with_key(df: DataFrame) -> DataFrame:
    return df.select("vec_id", "features", key_vector(df, "vec_id", "features").alias("_key"))


def lsh_fit_planes(spark: SparkSession, folder: str, tables: int = 4, seed: int = SEED) -> DataFrame:
    model = HyperplaneLSH(numHashTables=tables, seed=seed).fit(_vectors(spark, folder))
    rows = [(i, p) for i, p in enumerate(model.getPlanes())]
    return spark.createDataFrame(rows, "plane_id int, normal array<double>")


def lsh_hash_vectors(spark: SparkSession, folder: str, tables: int = 4, seed: int = SEED,
                     path: str | None = None) -> DataFrame:
    """Fit a four-table model, save it with its planes, and hash every vector."""
    df = _vectors(spark, folder)
    model = HyperplaneLSH(numHashTables=tables, seed=seed).fit(df)
    model.write().overwrite().save(path or run_path(spark, "vectors", _tag(folder), "lsh_model"))
    return model.transform(df).select("vec_id", "signature")


def lsh_signatures(spark: SparkSession, folder: str) -> DataFrame:
    return given_model(spark, folder).transform(_vectors(spark, folder)).select("vec_id", "signature")


def vector_distance_to_key(spark: SparkSession, folder: str) -> DataFrame:
    df = _with_key(_vectors(spark, folder))
    return df.select("vec_id", euclidean_distance("features", "_key").alias("distance"))


def lsh_hash_agreement(spark: SparkSession, folder: str) -> DataFrame:
    model = given_model(spark, folder)
    df = _with_key(_vectors(spark, folder))
    df = model.with_signature(model.with_signature(df, F.col("features"), "_sa"), F.col("_key"), "_sb")
    agree = model.hash_agreement(F.col("_sa"), F.col("_sb"))
    return df.select("vec_id", agree.alias("agreement"))


def lsh_nearest_neighbors(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    df = _vectors(spark, folder)
    return given_model(spark, folder).approx_nearest_neighbors(df, key_vector(df, "vec_id", "features"), k, "vec_id")


def exact_nearest_neighbors(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    df = vector_distance_to_key(spark, folder)
    return top_k(df, [F.asc("distance"), F.asc("vec_id")], k)


def approx_nearest_neighbors(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Nearest neighbours among vectors sharing one of 8 three-bit buckets with the key."""
    df = _vectors(spark, folder)
    if _dim(df) is None:
        return spark.createDataFrame([], NEIGHBOURS)
    model = HyperplaneLSH(numHashTables=8, bitsPerTable=3, seed=seed).fit(df)
    return model.approx_nearest_neighbors(df, key_vector(df, "vec_id", "features"), k, "vec_id")


def lsh_similarity_join(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    model = given_model(spark, folder)
    return model.approx_similarity_join(_vectors(spark, folder), threshold, "vec_id")


def exact_similarity_join(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    df = _vectors(spark, folder)
    dim = _dim(df)
    if dim is None:
        return spark.createDataFrame([], PAIRS)
    pairs = close_pairs(df, "vec_id", "features", dim, threshold)
    return pairs.select(F.col("id_a").alias("vec_id_a"), F.col("id_b").alias("vec_id_b"), "distance")


def lsh_join_recall(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Share of true close pairs (``a ≠ b``) that also share a bucket."""
    model = given_model(spark, folder)
    df = model.with_bucket_keys(_vectors(spark, folder), F.col("features"), "keys")
    counts = count_close_pairs(df, "vec_id", "features", "keys", threshold).toDF("true_pairs", "found_pairs")
    return counts.select(
        "true_pairs", "found_pairs",
        F.when(F.col("true_pairs") > 0, F.col("found_pairs") / F.col("true_pairs")).alias("recall"),
    )


def approx_similarity_join(spark: SparkSession, folder: str, threshold: float = THRESHOLD,
                           seed: int = SEED, tables: int = 16, bits: int = 16) -> DataFrame:
    """Close pairs ``a < b`` from a bucket join on a fitted many-bit model."""
    df = _vectors(spark, folder)
    if _dim(df) is None:
        return spark.createDataFrame([], PAIRS)
    model = HyperplaneLSH(numHashTables=tables, bitsPerTable=bits, seed=seed).fit(df)
    pairs = model.approx_similarity_join(df, threshold, "vec_id", strategy="buckets")
    return pairs.where(F.col("vec_id_a") < F.col("vec_id_b"))


def two_table_similarity_join(spark: SparkSession, folder: str, threshold: float = THRESHOLD,
                              seed: int = SEED, tables: int = 16, bits: int = 16) -> DataFrame:
    """Incoming query vectors matched with stored vectors closer than ``threshold``, from a
    bucket join on a model fitted on the stored ones. Equal vectors always meet."""
    stored = _vectors(spark, folder)
    queries = read_table(spark, folder, "query_vectors", ["query_id", "features"])
    if _dim(stored) is None:
        return spark.createDataFrame([], "query_id bigint, vec_id bigint, distance double")
    model = HyperplaneLSH(numHashTables=tables, bitsPerTable=bits, seed=seed).fit(stored)
    return model.approx_similarity_join(queries, threshold, "query_id", strategy="buckets", other=stored,
                                        other_id_col="vec_id")


def vector_batch_search(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """The ``k`` nearest stored vectors of every query vector, found in two rounds."""
    return nearest_rows(read_table(spark, folder, "query_vectors", ["query_id", "features"]), _vectors(spark, folder), k)


def lsh_model_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save the given model, load it, copy it, and hash with the copy."""
    base = path or run_path(spark, "vectors", _tag(folder), "round_trip")
    model = given_model(spark, folder)
    model.write().overwrite().save(f"{base}/model")
    HyperplaneLSH(numHashTables=model.getNumHashTables()).write().overwrite().save(f"{base}/estimator")
    HyperplaneLSH.load(f"{base}/estimator")
    loaded = HyperplaneLSHModel.load(f"{base}/model").copy()
    if loaded.getPlanes() != model.getPlanes():
        raise RuntimeError("the reloaded planes differ from the saved ones")
    return loaded.transform(_vectors(spark, folder)).select("vec_id", "signature")
