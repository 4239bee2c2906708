"""Linear-model jobs over ``training_rows`` (three features) and ``observations`` (two
features in file order)."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml import validation as V
from tessera.ml.linreg import LinearRegressionGD, LinearRegressionGDModel
from tessera.ml.solvers import gradient_descent, gram, least_squares
from tessera.session import run_path, work_path
from tessera.sources.sinks import write_text_line
from tessera.sources.tables import read_table

TRAINING = "training_rows"
OBSERVATIONS = "observations"

# The given model scored by the fixed-weight jobs: three coefficients, then the intercept.
GIVEN_WEIGHTS = [0.5, 1.0, 2.0, 0.25]


def _training(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRAINING, ["row_id", "features", "label"])


def _tag(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def given_model() -> LinearRegressionGDModel:
    return LinearRegressionGDModel(weights=GIVEN_WEIGHTS)


def linreg_fit_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights fitted by descent with learning rate 0.1 and tolerance 1e-5."""
    model = LinearRegressionGD().fit(_training(spark, folder))
    rows = [(i + 1, float(w)) for i, w in enumerate(model.getWeights())]
    return spark.createDataFrame(rows, "position int, weight double")


def linreg_predict(spark: SparkSession, folder: str) -> DataFrame:
    return given_model().transform(_training(spark, folder)).select("row_id", "prediction")


def linreg_sql_function(spark: SparkSession, folder: str, name: str = "linreg_score") -> DataFrame:
    """Register the given model as a SQL function and score every row through SQL."""
    given_model().register_sql_function(spark, name)
    _training(spark, folder).createOrReplaceTempView("linreg_training_rows")
    return spark.sql(f"SELECT row_id, {name}(features) AS prediction FROM linreg_training_rows")


def prediction_mse(spark: SparkSession, folder: str) -> DataFrame:
    df = _training(spark, folder)
    return V.mse(df, "label", given_model().prediction(F.col("features")))


def linreg_gradient(spark: SparkSession, folder: str, theta=(1.0, 1.0, 1.0, 1.0)) -> DataFrame:
    """Mean of ``2·x̃·(x̃·θ - y)`` per component, one aggregate over labelled rows."""
    df = _training(spark, folder).where(F.col("label").isNotNull())
    d = len(theta) - 1
    x = [F.col("features").getItem(i) for i in range(d)] + [F.lit(1.0)]
    resid = sum((x[i] * F.lit(float(theta[i])) for i in range(d + 1)), F.lit(0.0)) - F.col("label")
    g = df.agg(*[F.avg(F.lit(2.0) * x[i] * resid).alias(f"g{i}") for i in range(d + 1)])
    return g.select(
        F.explode(F.array(*[F.struct(F.lit(i + 1).alias("position"), F.col(f"g{i}").alias("value")) for i in range(d + 1)])).alias("s")
    ).select("s.position", "s.value")


def linreg_train_score_save(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit the estimator as a pipeline stage, score every row, save and reload both the
    unfitted pipeline and the fitted one, and score with the reloaded model."""
    base = path or run_path(spark, "regression", _tag(folder), "pipeline")
    df = _training(spark, folder)
    pipeline = Pipeline(stages=[LinearRegressionGD()])
    fitted = pipeline.fit(df.where(F.col("label").isNotNull()))
    pipeline.write().overwrite().save(f"{base}/pipeline")
    fitted.write().overwrite().save(f"{base}/model")
    reloaded = PipelineModel.load(f"{base}/model")
    refit = Pipeline.load(f"{base}/pipeline").fit(df.where(F.col("label").isNotNull()))
    # Partial sums may arrive in another order, which changes the last digits.
    if not np.allclose(refit.stages[0].getWeights(), fitted.stages[0].getWeights(), rtol=1e-6, atol=1e-9):
        raise RuntimeError("refitting the reloaded pipeline changed the weights")
    return reloaded.transform(df).select("row_id", "label", "prediction")


def linreg_model_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    base = path or run_path(spark, "regression", _tag(folder), "model")
    df = _training(spark, folder)
    estimator = LinearRegressionGD()
    model = estimator.fit(df)
    estimator.write().overwrite().save(f"{base}/estimator")
    model.write().overwrite().save(f"{base}/model")
    loaded_est = LinearRegressionGD.load(f"{base}/estimator")
    if loaded_est.extractParamMap() != {loaded_est.getParam(p.name): v for p, v in estimator.extractParamMap().items()}:
        raise RuntimeError("the loaded estimator lost its parameters")
    loaded = LinearRegressionGDModel.load(f"{base}/model")
    return loaded.transform(df).select("row_id", "prediction")


# Observations: complete rows, file-order holdout and cross-validation.

def _finite(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))


def complete_observations(df: DataFrame) -> DataFrame:
    return df.where(_finite("x1") & _finite("x2") & _finite("y"))


def incomplete_observations(df: DataFrame) -> DataFrame:
    return df.where(~(_finite("x1") & _finite("x2") & _finite("y")))


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OBSERVATIONS, ["obs_id", "x1", "x2", "y"])


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    df = complete_observations(_observations(spark, folder))
    return df.withColumn("x", F.array("x1", "x2"))


def load_observations(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Complete rows; rows with a NULL or non-finite value go to a quarantine table."""
    out = quarantine or work_path(spark, "regression", _tag(folder), "quarantine")
    raw = _observations(spark, folder)
    incomplete_observations(raw).write.mode("overwrite").parquet(out)
    return complete_observations(raw)


def holdout_split(spark: SparkSession, folder: str, fraction: float = 0.7) -> DataFrame:
    df = complete_observations(_observations(spark, folder)).select("obs_id")
    return V.holdout_split(df, [F.col("obs_id")], fraction)


def observation_least_squares(spark: SparkSession, folder: str) -> DataFrame:
    theta = least_squares(gram(_complete(spark, folder), "x", "y", 2))
    return _terms(spark, theta)


def observation_gd_weights(spark: SparkSession, folder: str, lr: float = 1e-5, tol: float = 1e-7) -> DataFrame:
    theta = gradient_descent(gram(_complete(spark, folder), "x", "y", 2), lr, tol).theta
    return _terms(spark, theta)


def _terms(spark: SparkSession, theta) -> DataFrame:
    rows = list(zip(["x1", "x2", "intercept"], [float(v) for v in theta]))
    return spark.createDataFrame(rows, "term string, weight double")


def kfold_cv_mse(spark: SparkSession, folder: str, k: int = 5, seed: int = 0) -> DataFrame:
    folded = V.assign_folds(_complete(spark, folder), "obs_id", k, seed)
    cv, _ = V.cross_validated_mse(folded, "x", "y", 2, "fold", least_squares)
    return spark.createDataFrame([(k, cv)], "k int, cv_mse double")


def regression_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cv_lr: float = 1e-6,
    holdout_lr: float = 1e-5,
    tol: float = 1e-7,
    folds: int = 2,
) -> DataFrame:
    """Cross-validated and holdout MSE of descent fits, written as one text line."""
    out = output or work_path(spark, "regression", _tag(folder), "report")
    data = _complete(spark, folder)
    folded = V.assign_folds(data, "obs_id", folds)
    cv, _ = V.cross_validated_mse(folded, "x", "y", 2, "fold", lambda s: gradient_descent(s, cv_lr, tol).theta)
    split = V.holdout_split(data, [F.col("obs_id")], 0.7)
    train = split.where(F.col("split") == "train")
    theta = gradient_descent(gram(train, "x", "y", 2), holdout_lr, tol).theta
    test = split.where(F.col("split") == "test")
    holdout = V.mse(test, "y", V.prediction_column("x", list(theta))).first().mse
    result = spark.createDataFrame([(cv, holdout)], "cv_mse double, holdout_mse double")
    line = result.select(
        F.concat(F.lit("CV MSE: "), F.col("cv_mse").cast("string"), F.lit(", validation set MSE: "), F.col("holdout_mse").cast("string"))
    )
    write_text_line(line, out)
    return result
