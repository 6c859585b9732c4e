"""Linear regression by full-batch gradient descent, as a saveable ``pyspark.ml`` stage.

The loss is half the mean squared error of ``w . x + bias`` against the label; each step is
``w <- w - stepSize * mean(x~ (x~ . w - y))`` with ``x~ = (x, 1)`` and the bias as the last
weight.  There is no penalty, scaling or early stop: exactly ``maxIter`` steps run from
zero.

For squared loss the mean gradient is ``G w - b`` with ``G = mean(x~ x~^T)`` and
``b = mean(x~ y)``.  Both come from one aggregate over the data (see
:mod:`kestrel.ml.gram`); the steps then touch only a (d + 1) x (d + 1) matrix, which gives
the same iterates as aggregating the gradient on every step at a fraction of the cost.

That matrix grows with the square of the number of features.  For wide or sparse vectors set
``gradient="steps"``: each step then sums the gradient over all tasks, in memory that grows with
the number of features alone.  It takes one Spark job a step, so choose ``maxIter`` to suit.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (HasFeaturesCol, HasLabelCol, HasMaxIter,
                                     HasPredictionCol, HasStepSize)
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
                             DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.ml.gram import mean_outer_product
from kestrel.ml.sparse import descend, fitted, vector_entries


class _DescentParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasStepSize):
    gradient = Param(Params._dummy(), "gradient", "'moments': from one matrix of feature products; "
                     "'steps': summed over the data in each step, for wide or sparse vectors",
                     typeConverter=TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(maxIter=10000, stepSize=0.1, gradient="moments")

    def getGradient(self) -> str:
        return self.getOrDefault(self.gradient)

    def _check_schema(self, schema: T.StructType) -> None:
        col = self.getFeaturesCol()
        if col not in schema.fieldNames() or not isinstance(schema[col].dataType, VectorUDT):
            raise ValueError(f"features column {col!r} must be a numeric vector column")
        if self.getPredictionCol() in schema.fieldNames():
            raise ValueError(f"output column {self.getPredictionCol()!r} already exists")

    def transformSchema(self, schema: T.StructType) -> T.StructType:
        self._check_schema(schema)
        return T.StructType(schema.fields + [T.StructField(self.getPredictionCol(), T.DoubleType())])


class GradientDescentRegression(Estimator, _DescentParams, DefaultParamsReadable,
                                DefaultParamsWritable):
    """Estimator: full-batch gradient descent for a linear model with bias."""

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label",
                 predictionCol: str = "prediction", maxIter: int = 10000,
                 stepSize: float = 0.1, gradient: str = "moments") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, featuresCol: str = "features", labelCol: str = "label",
                  predictionCol: str = "prediction", maxIter: int = 10000,
                  stepSize: float = 0.1, gradient: str = "moments") -> "GradientDescentRegression":
        return self._set(**self._input_kwargs)

    def setMaxIter(self, value: int) -> "GradientDescentRegression":
        return self._set(maxIter=value)

    def setStepSize(self, value: float) -> "GradientDescentRegression":
        return self._set(stepSize=value)

    def _fit(self, dataset: DataFrame) -> "GradientDescentRegressionModel":
        self._check_schema(dataset.schema)
        features, label = F.col(self.getFeaturesCol()), F.col(self.getLabelCol()).cast("double")
        steps, eta = self.getMaxIter(), self.getStepSize()
        if self.getGradient() == "steps":
            w = _descend_wide(dataset.select(features.alias("x"), label.alias("y")), steps, eta)
        elif self.getGradient() == "moments":
            data = dataset.select(vector_to_array(features).alias("x"), label.alias("y"))
            width = data.select(F.max(F.size("x"))).first()[0] or 0
            w = _descend(data, width, steps, eta)
        else:
            raise ValueError(f"gradient must be 'moments' or 'steps', not {self.getGradient()!r}")
        model = GradientDescentRegressionModel(
            weights=[float(v) for v in w[:-1]], bias=float(w[-1]))
        return self._copyValues(model)


def _check_finite(w: np.ndarray, step: int) -> None:
    if not np.all(np.isfinite(w)):
        raise ArithmeticError(f"gradient descent diverged: non-finite weights after step {step}")


def _descend(data: DataFrame, width: int, steps: int, eta: float) -> np.ndarray:
    cols = [F.col("x")[i] for i in range(width)] + [F.lit(1.0), F.col("y")]
    n, m = mean_outer_product(data, cols)
    if n == 0:
        raise ValueError("no rows to fit")
    g, b = m[:-1, :-1], m[:-1, -1]
    w = np.zeros(width + 1)
    with np.errstate(over="ignore", invalid="ignore"):
        for step in range(1, steps + 1):
            w = w - eta * (g @ w - b)
            if step % 100 == 0 or step == steps:
                _check_finite(w, step)
    return w


def _descend_wide(data: DataFrame, steps: int, eta: float) -> np.ndarray:
    """The same descent without a matrix; rows that lack the vector or the label take no part."""
    data = data.dropna()
    parts = F.unwrap_udt("x")
    width = data.select(F.max(F.coalesce(parts["size"], F.size(parts["values"])))).first()[0] or 0
    indices, values = vector_entries(F.col("x"), width)
    return descend(data.select(indices.alias("indices"), values.alias("values"), F.col("y").alias("label")),
                   width + 1, steps, eta)


class GradientDescentRegressionModel(Model, _DescentParams, MLReadable, MLWritable):
    """Fitted linear model: appends ``w . features + bias`` as a double column."""

    weights = Param(Params._dummy(), "weights", "feature weights",
                    typeConverter=TypeConverters.toListFloat)
    bias = Param(Params._dummy(), "bias", "intercept", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, weights: list[float] | None = None, bias: float = 0.0,
                 featuresCol: str = "features", predictionCol: str = "prediction") -> None:
        super().__init__()
        self._setDefault(weights=[], bias=0.0)
        self._set(**self._input_kwargs)

    @property
    def coefficients(self) -> list[float]:
        return list(self.getOrDefault(self.weights))

    @property
    def intercept(self) -> float:
        return float(self.getOrDefault(self.bias))

    def predict_column(self, features):
        """``w . features + bias`` as a column expression (NULL for a NULL vector)."""
        if self.getGradient() == "steps":  # an expression with a term per weight would be too long
            weights = np.array([*self.coefficients, self.intercept])
            indices, values = vector_entries(features, len(weights) - 1)
            none = F.array().cast("array<int>"), F.array().cast("array<double>")
            return F.when(features.isNotNull(), fitted(F.coalesce(indices, none[0]), F.coalesce(values, none[1]), weights))
        arr = vector_to_array(features)
        terms = [arr[i] * F.lit(w) for i, w in enumerate(self.coefficients)]
        return F.when(features.isNotNull(), sum(terms, F.lit(0.0)) + F.lit(self.intercept))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self._check_schema(dataset.schema)
        pred = self.predict_column(F.col(self.getFeaturesCol()))
        return dataset.withColumn(self.getPredictionCol(), pred)

    def sql_expression(self, arg: str) -> str:
        """The model as a SQL expression of an ``ARRAY<DOUBLE>`` argument named ``arg``."""
        terms = [f"{arg}[{i}] * CAST('{w!r}' AS DOUBLE)" for i, w in enumerate(self.coefficients)]
        return " + ".join(terms + [f"CAST('{self.intercept!r}' AS DOUBLE)"])

    def register_sql_function(self, spark, name: str) -> None:
        """Make the model callable from SQL as ``name(ARRAY<DOUBLE>) -> DOUBLE``."""
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x ARRAY<DOUBLE>) "
                  f"RETURNS DOUBLE RETURN {self.sql_expression('x')}")

    def coefficient_table(self, spark) -> DataFrame:
        """The coefficients as a one-row table ``(weights array<double>, bias double)``."""
        return spark.createDataFrame([(self.coefficients, self.intercept)],
                                     "weights array<double>, bias double")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    """Saves the settings as metadata and the coefficients as a one-row Parquet table."""

    def __init__(self, instance: GradientDescentRegressionModel) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession.sparkContext,
                                         paramMap={k.name: v for k, v in
                                                   self.instance._paramMap.items()
                                                   if k.name not in ("weights", "bias")})
        self.instance.coefficient_table(self.sparkSession).write.parquet(f"{path}/data")


class _ModelReader(MLReader):
    def __init__(self, cls) -> None:
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> GradientDescentRegressionModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession.sparkContext)
        model = self.cls()
        DefaultParamsReader.getAndSetParams(model, metadata)
        row = self.sparkSession.read.parquet(f"{path}/data").first()
        model._set(weights=[float(v) for v in row["weights"]], bias=float(row["bias"]))
        return model
