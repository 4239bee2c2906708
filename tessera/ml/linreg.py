"""Linear regression with an intercept as a ``pyspark.ml`` estimator and model.

``LinearRegressionGD.fit`` runs one aggregate over the labelled rows (see
``tessera.ml.solvers``) and then full-batch gradient descent with ``learningRate`` and the
step-size stopping rule ``tol``, or the exact normal-equation solve with
``solver="normal"``. The model scores with a native expression, so it also works on
streaming DataFrames, and can be registered as a SQL function.

Weights are ``d + 1`` doubles with the intercept last. Both classes save and load with
the standard ML persistence; the model keeps its weights as a parameter.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasTol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.vectors import checked_vector, dot_constant
from tessera.ml.solvers import gradient_descent, gram, least_squares


def features_array(df: DataFrame, col: str) -> Column:
    """The features column as ``array<double>``, accepting ML vectors and float arrays."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, VectorUDT):
        return vector_to_array(F.col(col))
    if isinstance(dtype, T.ArrayType):
        return F.col(col).cast("array<double>")
    raise TypeError(f"column {col} must be a vector or a numeric array, not {dtype.simpleString()}")


def _check_features(schema: T.StructType, col: str) -> None:
    if col not in schema.names:
        raise ValueError(f"features column {col} is missing")
    dtype = schema[col].dataType
    ok = isinstance(dtype, VectorUDT) or (
        isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.NumericType)
    )
    if not ok:
        raise TypeError(f"column {col} must be a vector or a numeric array, not {dtype.simpleString()}")


class _LinRegParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasTol, HasMaxIter):
    learningRate = Param(Params._dummy(), "learningRate", "gradient-descent step size", TypeConverters.toFloat)
    solver = Param(Params._dummy(), "solver", "'gd' (gradient descent) or 'normal' (exact)", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(
            featuresCol="features",
            labelCol="label",
            predictionCol="prediction",
            learningRate=0.1,
            tol=1e-5,
            maxIter=1 << 40,
            solver="gd",
        )

    def getLearningRate(self) -> float:
        return self.getOrDefault(self.learningRate)

    def getSolver(self) -> str:
        return self.getOrDefault(self.solver)


class LinearRegressionGD(Estimator, _LinRegParams, DefaultParamsReadable, DefaultParamsWritable):
    """Least squares with intercept by full-batch gradient descent (or exactly)."""

    @keyword_only
    def __init__(
        self,
        *,
        featuresCol: str = "features",
        labelCol: str = "label",
        predictionCol: str = "prediction",
        learningRate: float = 0.1,
        tol: float = 1e-5,
        maxIter: int = 1 << 40,
        solver: str = "gd",
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, **kwargs):
        return self._set(**kwargs)

    def setLearningRate(self, value: float):
        return self._set(learningRate=value)

    def setTol(self, value: float):
        return self._set(tol=value)

    def setSolver(self, value: str):
        return self._set(solver=value)

    def transformSchema(self, schema: T.StructType) -> T.StructType:
        _check_features(schema, self.getFeaturesCol())
        label = self.getLabelCol()
        if label not in schema.names or not isinstance(schema[label].dataType, T.NumericType):
            raise ValueError(f"label column {label} must exist and be numeric")
        return schema

    def _fit(self, dataset: DataFrame) -> "LinearRegressionGDModel":
        self.transformSchema(dataset.schema)
        fcol, lcol = self.getFeaturesCol(), self.getLabelCol()
        x = features_array(dataset, fcol)
        labelled = dataset.where(F.col(lcol).isNotNull()).select(x.alias("_x"), F.col(lcol).cast("double").alias("_y"))
        first = labelled.select(F.size("_x").alias("d")).first()
        if first is None:
            raise ValueError("no labelled rows to fit")
        dim = int(first.d)
        checked = labelled.select(checked_vector("_x", dim).alias("_x"), "_y")
        stats = gram(checked, "_x", "_y", dim)
        if self.getSolver() == "normal":
            theta, steps, converged = least_squares(stats), 0, True
        else:
            res = gradient_descent(stats, self.getLearningRate(), self.getTol(), self.getMaxIter())
            theta, steps, converged = res.theta, res.steps, res.converged
        if not np.all(np.isfinite(theta)):
            raise ValueError("fit produced non-finite weights")
        model = LinearRegressionGDModel(weights=[float(v) for v in theta])
        model.steps = steps
        model.converged = converged
        return self._copyValues(model)


class LinearRegressionGDModel(Model, _LinRegParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted weights ``(w₁…w_d, b)``; ``transform`` appends ``predictionCol``.

    Scoring needs no label column.
    """

    weights = Param(Params._dummy(), "weights", "coefficients, intercept last", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, weights: list[float] | None = None, featuresCol: str = "features", predictionCol: str = "prediction"):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)
        self.steps = 0
        self.converged = True

    def getWeights(self) -> list[float]:
        return self.getOrDefault(self.weights)

    @property
    def coefficients(self) -> list[float]:
        return self.getWeights()[:-1]

    @property
    def intercept(self) -> float:
        return self.getWeights()[-1]

    def setFeaturesCol(self, value: str):
        return self._set(featuresCol=value)

    def setPredictionCol(self, value: str):
        return self._set(predictionCol=value)

    def transformSchema(self, schema: T.StructType) -> T.StructType:
        _check_features(schema, self.getFeaturesCol())
        return T.StructType(schema.fields + [T.StructField(self.getPredictionCol(), T.DoubleType())])

    def prediction(self, features: Column) -> Column:
        """``x·w + b`` as a native expression over an ``array<double>`` column."""
        w = self.getWeights()
        return dot_constant(features, w[:-1]) + F.lit(float(w[-1]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self.transformSchema(dataset.schema)
        x = features_array(dataset, self.getFeaturesCol())
        return dataset.withColumn(self.getPredictionCol(), self.prediction(x))

    def sql_expression(self, arg: str = "x") -> str:
        w = self.getWeights()
        terms = [f"{arg}[{i}] * CAST('{v!r}' AS DOUBLE)" for i, v in enumerate(w[:-1])]
        return " + ".join(terms + [f"CAST('{w[-1]!r}' AS DOUBLE)"])

    def register_sql_function(self, spark: SparkSession, name: str) -> str:
        """Register ``name(features ARRAY<DOUBLE>)`` as a temporary SQL function.

        It is a SQL-bodied function, so it is inlined into the plan like any expression.
        """
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x ARRAY<DOUBLE>) "
            f"RETURNS DOUBLE RETURN {self.sql_expression('x')}"
        )
        return name

    def copy(self, extra=None):
        that = super().copy(extra)
        that.steps = self.steps
        that.converged = self.converged
        return that
