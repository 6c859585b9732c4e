"""Linear regression on labelled points: gradient descent, exact least squares, scoring.

Fits use the rows whose three features and label are all present; repeated rows count each
time.  Scoring covers every row, with a NULL prediction where a feature is NULL.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.ml.descent import GradientDescentRegression, GradientDescentRegressionModel
from kestrel.ml.features import ArrayAssembler
from kestrel.ml.gram import least_squares
from kestrel.session import new_work_dir
from kestrel.sources.schemas import REG_FEATURES, REG_POINTS_SCHEMA
from kestrel.sources.tables import read_table

#: Weights of the fixed scoring model (x1, x2, x3) with zero bias.
FIXED_WEIGHTS = [1.5, 0.3, -0.7]


def reg_points(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "reg_points", REG_POINTS_SCHEMA)


def _features_present() -> Column:
    return F.col("x1").isNotNull() & F.col("x2").isNotNull() & F.col("x3").isNotNull()


def feature_vector(name: str = "features") -> Column:
    """(x1, x2, x3) as an ML vector; NULL when any feature is NULL."""
    return F.when(_features_present(), array_to_vector(F.array(*REG_FEATURES))).alias(name)


def training_rows(df: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """Complete rows with the packed feature vector and the label."""
    complete = df.where(_features_present() & F.col("label").isNotNull())
    return complete.select(feature_vector(features), F.col("label").alias(label))


def fit_descent(df: DataFrame, max_iter: int = 10000, step: float = 0.1) -> GradientDescentRegressionModel:
    est = GradientDescentRegression(maxIter=max_iter, stepSize=step)
    return est.fit(training_rows(df))


def _weights_row(spark: SparkSession, model: GradientDescentRegressionModel,
                 with_settings: bool = False) -> DataFrame:
    w = model.coefficients
    if with_settings:
        return spark.createDataFrame(
            [(model.getMaxIter(), float(model.getStepSize()), *w, model.intercept)],
            "max_iter int, step_size double, w1 double, w2 double, w3 double, bias double")
    return spark.createDataFrame([(*w, model.intercept)],
                                 "w1 double, w2 double, w3 double, bias double")


def reg_gd_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weights after 10000 descent steps of 0.1 from zero (fails on non-finite weights)."""
    return _weights_row(spark, fit_descent(reg_points(spark, table_dir)))


def reg_gd_fit_named_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """The estimator on caller-named columns, 1000 steps of 1.0; settings carried over."""
    df = training_rows(reg_points(spark, table_dir), features="point_vec", label="target")
    est = GradientDescentRegression(featuresCol="point_vec", labelCol="target",
                                    predictionCol="fitted", maxIter=1000, stepSize=1.0)
    return _weights_row(spark, est.fit(df), with_settings=True)


def _score(df: DataFrame, model: GradientDescentRegressionModel) -> DataFrame:
    scored = model.transform(df.select("point_id", feature_vector()))
    return scored.select("point_id", F.col("prediction").cast("double"))


def reg_gd_predict(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every point scored with the descent-fitted model."""
    df = reg_points(spark, table_dir)
    return _score(df, fit_descent(df))


def gd_estimator_reload(spark: SparkSession, table_dir: str) -> DataFrame:
    """An unfitted pipeline (feature packing + descent) saved, loaded back and fitted."""
    df = reg_points(spark, table_dir).where(_features_present() & F.col("label").isNotNull())
    pipeline = Pipeline(stages=[
        ArrayAssembler(inputCols=REG_FEATURES, outputCol="features"),
        GradientDescentRegression(maxIter=1000, stepSize=1.0)])
    path = new_work_dir(spark, "descent-pipeline")
    pipeline.save(path)
    loaded = Pipeline.load(path)
    fitted = loaded.fit(df).stages[-1]
    return _weights_row(spark, fitted, with_settings=True)


def gd_model_reload(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fitted model saved (settings + coefficient table), loaded, and scored with."""
    df = reg_points(spark, table_dir)
    path = new_work_dir(spark, "descent-model")
    PipelineModel(stages=[fit_descent(df)]).save(path)
    loaded = PipelineModel.load(path).stages[0]
    return _score(df, loaded)


def gd_coefficients_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fitted coefficients as a one-row table written as Parquet and read back."""
    model = fit_descent(reg_points(spark, table_dir))
    path = new_work_dir(spark, "descent-coefficients")
    model.coefficient_table(spark).write.parquet(path)
    return spark.read.parquet(path)


def reg_sql_scorer(spark: SparkSession, table_dir: str, name: str = "score_point") -> DataFrame:
    """The fitted model registered as a SQL function and applied from SQL."""
    df = reg_points(spark, table_dir)
    fit_descent(df).register_sql_function(spark, name)
    df.createOrReplaceTempView("reg_points_for_scoring")
    return spark.sql(f"""
        SELECT point_id, {name}(array(x1, x2, x3)) AS prediction
        FROM reg_points_for_scoring
        WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL""")


def reg_fixed_weight_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every point scored with the fixed weights (1.5, 0.3, -0.7) and zero bias."""
    model = GradientDescentRegressionModel(weights=FIXED_WEIGHTS, bias=0.0)
    scored = model.transform(reg_points(spark, table_dir).select("point_id", feature_vector()))
    return scored.select("point_id", F.col("prediction").alias("score"))


def reg_vector_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count and element-wise mean of the feature vector over rows with all features."""
    df = reg_points(spark, table_dir).where(_features_present()).select(feature_vector())
    summary = df.select(Summarizer.metrics("count", "mean").summary(F.col("features")).alias("s"))
    arr = vector_to_array(F.col("s.mean"))
    return summary.select(F.col("s.count").cast("long").alias("n"),
                          *[arr[i].alias(f"mean_{c}") for i, c in enumerate(REG_FEATURES)])


def reg_assembled_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each complete-feature point's features packed as [x1, x2, x3, 1.0], with its label."""
    df = reg_points(spark, table_dir).where(_features_present())
    assembled = ArrayAssembler(inputCols=REG_FEATURES, outputCol="features",
                               appendConstant=True).transform(df)
    return assembled.select("point_id", vector_to_array("features").alias("features"), "label")


def reg_mean_gradient(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean squared-loss gradient at zero weights: minus the mean of (x, 1) * label."""
    df = reg_points(spark, table_dir).where(_features_present() & F.col("label").isNotNull())
    y = F.col("label")
    return df.agg(F.count(F.lit(1)).alias("n"),
                  *[(-F.avg(F.col(c) * y)).alias(f"g{i + 1}") for i, c in enumerate(REG_FEATURES)],
                  (-F.avg(y)).alias("g_bias"))


def reg_ols_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact least-squares weights and bias from the normal equations (one data pass)."""
    df = reg_points(spark, table_dir).where(_features_present() & F.col("label").isNotNull())
    n, w, bias = least_squares(df, [F.col(c) for c in REG_FEATURES], F.col("label"))
    return spark.createDataFrame([(n, *map(float, w), bias)],
                                 "n bigint, w1 double, w2 double, w3 double, bias double")


_COMPLETE = "x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND label IS NOT NULL"

REG_VECTOR_MEAN_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n, avg(x1) AS mean_x1, avg(x2) AS mean_x2, avg(x3) AS mean_x3
FROM reg_points WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL"""

REG_ASSEMBLED_FEATURES_SQL = """
SELECT point_id, [x1, x2, x3, 1.0::DOUBLE] AS features, label
FROM reg_points WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL"""

REG_FIXED_WEIGHT_SCORES_SQL = """
SELECT point_id, 1.5 * x1 + 0.3 * x2 - 0.7 * x3 + 0.0 AS score FROM reg_points"""

REG_MEAN_GRADIENT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n, -avg(x1 * label) AS g1, -avg(x2 * label) AS g2,
       -avg(x3 * label) AS g3, -avg(label) AS g_bias
FROM reg_points WHERE {_COMPLETE}"""


def _descent_sql(steps: int, eta: float, settings: bool = False) -> str:
    """The descent recurrence as a recursive query over the mean Gram matrix."""
    xs = ["x1", "x2", "x3", "1.0"]
    ws = ["w1", "w2", "w3", "w4"]
    gram = ", ".join(f"avg({a} * {b}) AS g{i}{j}" for i, a in enumerate(xs) for j, b in enumerate(xs))
    rhs = ", ".join(f"avg({a} * label) AS b{i}" for i, a in enumerate(xs))
    step = ", ".join(
        f"{ws[i]} - {eta} * (" + " + ".join(f"g{i}{j} * {ws[j]}" for j in range(4)) + f" - b{i})"
        for i in range(4))
    head = f"{steps}::INTEGER AS max_iter, {eta}::DOUBLE AS step_size, " if settings else ""
    return f"""
WITH RECURSIVE g AS (SELECT {gram}, {rhs} FROM reg_points WHERE {_COMPLETE}),
it(i, w1, w2, w3, w4) AS (
    SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
    UNION ALL
    SELECT i + 1, {step} FROM it, g WHERE i < {steps})
SELECT {head}w1, w2, w3, w4 AS bias FROM it WHERE i = {steps}"""


REG_GD_FIT_SQL = _descent_sql(10000, 0.1)
REG_GD_FIT_NAMED_COLUMNS_SQL = _descent_sql(1000, 1.0, settings=True)
GD_ESTIMATOR_RELOAD_SQL = REG_GD_FIT_NAMED_COLUMNS_SQL

_SCORE_SQL = """
SELECT point_id, CASE WHEN x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL
                      THEN w1 * x1 + w2 * x2 + w3 * x3 + bias END AS prediction
FROM reg_points, fit"""
REG_GD_PREDICT_SQL = "WITH fit AS (" + REG_GD_FIT_SQL + ")" + _SCORE_SQL
GD_MODEL_RELOAD_SQL = REG_GD_PREDICT_SQL
REG_SQL_SCORER_SQL = REG_GD_PREDICT_SQL + " WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL"
GD_COEFFICIENTS_TABLE_SQL = "WITH fit AS (" + REG_GD_FIT_SQL + ") SELECT [w1, w2, w3] AS weights, bias FROM fit"
