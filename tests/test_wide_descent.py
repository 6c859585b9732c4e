import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.ml.descent import GradientDescentRegression, GradientDescentRegressionModel

SCHEMA = T.StructType([T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType())])


def test_steps_equal_the_moments_form(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 100))
    y = x @ rng.normal(size=100) + 2
    rows = spark.createDataFrame([(r.tolist(), float(t)) for r, t in zip(x, y)], "x array<double>, label double")
    rows = rows.select(array_to_vector("x").alias("features"), "label").repartition(3)
    by_moments = GradientDescentRegression(maxIter=12, stepSize=0.2).fit(rows)
    by_steps = GradientDescentRegression(maxIter=12, stepSize=0.2, gradient="steps").fit(rows)
    assert np.allclose(by_steps.coefficients, by_moments.coefficients, atol=1e-10)
    assert abs(by_steps.intercept - by_moments.intercept) < 1e-10
    gap = (by_steps.transform(rows).withColumnRenamed("prediction", "p").transform(
        by_moments.transform).agg(F.max(F.abs(F.col("p") - F.col("prediction")))).first()[0])
    assert gap < 1e-9


def test_wide_sparse_vectors(spark, tmp_path):
    width = 100_000
    rng = np.random.default_rng(4)
    rows = [(SparseVector(width, [i % 50, 1000 + i * 300], [1.0, 2.0]), float(rng.normal())) for i in range(200)]
    table = spark.createDataFrame([*rows, (None, 1.0), (rows[0][0], None)], SCHEMA)
    model = GradientDescentRegression(maxIter=5, stepSize=0.5, gradient="steps").fit(table)

    x = np.zeros((200, width + 1))
    for i, (vector, _) in enumerate(rows):
        x[i, vector.indices], x[i, -1] = vector.values, 1
    y, w = np.array([label for _, label in rows]), np.zeros(width + 1)
    for _ in range(5):
        w -= 0.5 * x.T @ (x @ w - y) / 200
    assert np.allclose([*model.coefficients, model.intercept], w, atol=1e-12)

    model.save(str(tmp_path / "model"))
    scored = GradientDescentRegressionModel.load(str(tmp_path / "model")).transform(table)
    predictions = [r.prediction for r in scored.collect()]
    assert np.allclose(predictions[:200], x @ w) and predictions[200] is None
