"""Linear regression: solvers, the estimator and model, persistence and validation."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tessera.ml import validation as V
from tessera.ml.linreg import LinearRegressionGD, LinearRegressionGDModel
from tessera.ml.solvers import gradient_descent, gram, iterate_descent, least_squares
from tessera.plans import regression as G
from tessera.sources.tables import read_table

from .oracle import assert_same_rows

KEYS = {
    "linreg_predict": ["row_id"],
    "linreg_sql_function": ["row_id"],
    "prediction_mse": None,
    "linreg_gradient": ["position"],
    "load_observations": ["obs_id"],
    "holdout_split": ["obs_id"],
}


@pytest.fixture
def exact_linear(spark):
    rng = np.random.default_rng(3)
    x1 = np.sort(rng.integers(-200, 200, 997)).astype(float)
    x2 = rng.integers(-200, 200, 997).astype(float)
    y = 11 * x1 - 5 * x2 + 17
    rows = [(i, [float(a), float(b)], float(c)) for i, (a, b, c) in enumerate(zip(x1, x2, y))]
    return spark.createDataFrame(rows, "id long, x array<double>, y double")


@pytest.fixture
def noisy_linear(spark):
    rng = np.random.default_rng(5)
    X = rng.random((100, 3))
    y = X @ np.array([1.5, 0.3, -0.7]) + 0.001 * rng.random(100)
    rows = [([float(v) for v in x], float(t)) for x, t in zip(X, y)]
    return spark.createDataFrame(rows, "x array<double>, y double").select(array_to_vector("x").alias("features"), F.col("y").alias("label"))


def test_normal_solver_recovers_exact_weights(exact_linear):
    m = LinearRegressionGD(featuresCol="x", labelCol="y", solver="normal").fit(exact_linear)
    assert m.getWeights() == pytest.approx([11.0, -5.0, 17.0], abs=1e-8)


def test_default_rate_diverges_on_unscaled_features(exact_linear):
    with pytest.raises(ValueError, match="diverges"):
        LinearRegressionGD(featuresCol="x", labelCol="y").fit(exact_linear)


def test_estimator_on_noisy_data(noisy_linear):
    model = LinearRegressionGD().fit(noisy_linear)
    assert model.coefficients == pytest.approx([1.5, 0.3, -0.7], abs=1e-3)
    err = V.mse(model.transform(noisy_linear), "label", F.col("prediction")).first().mse
    assert err <= 1e-6


def test_pipeline_and_model_round_trip(spark, noisy_linear, tmp_path):
    pipe = Pipeline(stages=[LinearRegressionGD()])
    pipe.write().overwrite().save(str(tmp_path / "p"))
    fitted = Pipeline.load(str(tmp_path / "p")).fit(noisy_linear)
    fitted.write().overwrite().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    a = [r.prediction for r in fitted.transform(noisy_linear).collect()]
    b = [r.prediction for r in again.transform(noisy_linear).collect()]
    assert a == b
    m = fitted.stages[0]
    m.write().overwrite().save(str(tmp_path / "single"))
    loaded = LinearRegressionGDModel.load(str(tmp_path / "single"))
    assert loaded.getWeights() == m.getWeights() and loaded.uid == m.uid
    assert loaded.copy().getWeights() == m.getWeights()
    est = LinearRegressionGD(learningRate=0.05, tol=1e-6)
    est.write().overwrite().save(str(tmp_path / "e"))
    back = LinearRegressionGD.load(str(tmp_path / "e"))
    assert back.getLearningRate() == 0.05 and back.getTol() == 1e-6


def test_scoring_needs_no_label(noisy_linear):
    model = LinearRegressionGD().fit(noisy_linear)
    assert model.transform(noisy_linear.drop("label")).count() == 100


def test_closed_form_descent_equals_iteration(spark, sf001):
    stats = gram(G._complete(spark, sf001), "x", "y", 2)
    fast = gradient_descent(stats, 1e-5, 1e-7)
    slow = iterate_descent(stats, 1e-5, 1e-7, max_iter=5_000_000)
    assert slow.converged and fast.steps == slow.steps
    assert fast.theta == pytest.approx(slow.theta, rel=1e-9)


def _training_numpy(spark, folder):
    pdf = spark.read.parquet(f"{folder}/training_rows.parquet").toPandas()
    pdf = pdf[pdf.label.notna()]
    X = np.hstack([np.array(pdf.features.tolist()), np.ones((len(pdf), 1))])
    return X, pdf.label.to_numpy()


def test_fit_weights_close_to_least_squares(spark, sf001):
    X, y = _training_numpy(spark, sf001)
    w, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = [r.weight for r in G.linreg_fit_weights(spark, sf001).orderBy("position").collect()]
    assert got == pytest.approx(list(w), rel=5e-3)


def test_observation_least_squares_matches_numpy(spark, sf001):
    pdf = G.load_observations(spark, sf001).toPandas()
    X = np.column_stack([pdf.x1, pdf.x2, np.ones(len(pdf))])
    w, *_ = np.linalg.lstsq(X, pdf.y.to_numpy(), rcond=None)
    got = {r.term: r.weight for r in G.observation_least_squares(spark, sf001).collect()}
    assert [got["x1"], got["x2"], got["intercept"]] == pytest.approx(list(w), rel=1e-9)


def test_folds_are_balanced_and_repeatable(spark, sf001):
    df = G._complete(spark, sf001)
    folded = V.assign_folds(df, "obs_id", 5)
    sizes = [r["count"] for r in folded.groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == df.count()
    a = {r.obs_id: r.fold for r in folded.collect()}
    b = {r.obs_id: r.fold for r in V.assign_folds(df, "obs_id", 5).collect()}
    assert a == b


def test_kfold_matches_brute_force(spark, sf001):
    folded = V.assign_folds(G._complete(spark, sf001), "obs_id", 5).toPandas()
    errs = []
    for f in range(5):
        tr, te = folded[folded.fold != f], folded[folded.fold == f]
        X = np.column_stack([tr.x1, tr.x2, np.ones(len(tr))])
        w, *_ = np.linalg.lstsq(X, tr.y.to_numpy(), rcond=None)
        p = np.column_stack([te.x1, te.x2, np.ones(len(te))]) @ w
        errs.append(np.mean((te.y.to_numpy() - p) ** 2))
    got = G.kfold_cv_mse(spark, sf001).first()
    assert got.k == 5 and got.cv_mse == pytest.approx(np.mean(errs), rel=1e-8)


def test_holdout_split_counts(spark, sf001):
    split = G.holdout_split(spark, sf001).toPandas()
    n = len(split)
    train = split[split.split == "train"]
    assert len(train) == math.floor(0.7 * n)
    assert train.obs_id.max() < split[split.split == "test"].obs_id.min()


def _descended(x, y, lr, tol=1e-7):
    """Plain gradient descent, one step at a time."""
    x = np.column_stack([x, np.ones(len(x))])
    a, b, theta = 2 * lr * x.T @ x / len(x), 2 * lr * x.T @ y / len(x), np.zeros(x.shape[1])
    while True:
        step = b - a @ theta
        theta = theta + step
        if step @ step <= tol * tol:
            return theta


def _observed(spark, folder):
    rows = G.complete_observations(read_table(spark, folder, "observations")).toPandas().sort_values("obs_id")
    return rows, rows[["x1", "x2"]].to_numpy(), rows["y"].to_numpy()


def _mse(theta, x, y):
    return np.mean((x @ theta[:-1] + theta[-1] - y) ** 2)


def test_regression_report_equals_plain_descent(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    r = G.regression_report(spark, sf001, output=out, cv_lr=1e-5).first()
    assert spark.read.text(out).first().value == f"CV MSE: {r.cv_mse}, validation set MSE: {r.holdout_mse}"
    rows, x, y = _observed(spark, sf001)
    cut = int(0.7 * len(y))
    assert r.holdout_mse == pytest.approx(_mse(_descended(x[:cut], y[:cut], 1e-5), x[cut:], y[cut:]), rel=1e-6)
    folds = V.assign_folds(spark.createDataFrame(rows[["obs_id"]]), "obs_id", 2).toPandas().set_index("obs_id")["fold"]
    first = (folds[rows["obs_id"]] == folds.min()).to_numpy()
    errors = [_mse(_descended(x[~held], y[~held], 1e-5), x[held], y[held]) for held in (first, ~first)]
    assert r.cv_mse == pytest.approx(np.mean(errors), rel=1e-6)


def test_observation_weights_equal_plain_descent(spark, sf001):
    found = {r.term: r.weight for r in G.observation_gd_weights(spark, sf001).collect()}
    _, x, y = _observed(spark, sf001)
    assert [found[t] for t in ("x1", "x2", "intercept")] == pytest.approx(_descended(x, y, 1e-5), rel=1e-6)


def test_saved_models_score_like_least_squares(spark, sf001):
    rows = {r.row_id: r for r in read_table(spark, sf001, "training_rows").collect()}
    known = [r for r in rows.values() if r.label is not None]
    x = np.array([[*r.features, 1.0] for r in known])
    theta = np.linalg.lstsq(x, np.array([r.label for r in known]), rcond=None)[0]
    for job in (G.linreg_train_score_save, G.linreg_model_round_trip):
        found = job(spark, sf001).collect()
        assert len(found) == len(rows)
        for r in found:
            expected = np.dot([*rows[r.row_id].features, 1.0], theta)
            assert abs(r.prediction - expected) <= 0.005 * max(1.0, abs(expected))


def test_sql_function_equals_transform(spark, sf001):
    a = {r.row_id: r.prediction for r in G.linreg_sql_function(spark, sf001).collect()}
    b = {r.row_id: r.prediction for r in G.linreg_predict(spark, sf001).collect()}
    assert a == b


def test_unequal_vector_lengths_raise(spark):
    df = spark.createDataFrame([([1.0, 2.0], 1.0), ([1.0], 2.0)], "features array<double>, label double")
    with pytest.raises(Exception, match="length"):
        LinearRegressionGD().fit(df)


def test_sparse_gram_equals_dense(spark):
    rng = np.random.default_rng(2)
    X = rng.random((50, 30)) * (rng.random((50, 30)) > 0.5)
    y = rng.random(50)
    df = spark.createDataFrame([([float(v) for v in x], float(t)) for x, t in zip(X, y)], "x array<double>, y double")
    s = gram(df, "x", "y", 30)
    Xt = np.hstack([X, np.ones((50, 1))])
    assert s.A == pytest.approx(Xt.T @ Xt / 50, abs=1e-12)
    assert s.b == pytest.approx(Xt.T @ y / 50, abs=1e-12)
    assert least_squares(s) == pytest.approx(np.linalg.lstsq(Xt, y, rcond=None)[0], rel=1e-6, abs=1e-8)
