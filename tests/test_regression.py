import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from kestrel.ml.descent import GradientDescentRegression, GradientDescentRegressionModel
from kestrel.plans import regression, wine
from tests.oracle import assert_same, duck

ORACLES = [
    ("reg_vector_mean", regression.REG_VECTOR_MEAN_SQL),
    ("reg_assembled_features", regression.REG_ASSEMBLED_FEATURES_SQL),
    ("reg_fixed_weight_scores", regression.REG_FIXED_WEIGHT_SCORES_SQL),
    ("reg_mean_gradient", regression.REG_MEAN_GRADIENT_SQL),
    ("reg_gd_fit", regression.REG_GD_FIT_SQL),
    ("reg_gd_fit_named_columns", regression.REG_GD_FIT_NAMED_COLUMNS_SQL),
    ("gd_estimator_reload", regression.GD_ESTIMATOR_RELOAD_SQL),
    ("reg_gd_predict", regression.REG_GD_PREDICT_SQL),
    ("gd_model_reload", regression.GD_MODEL_RELOAD_SQL),
    ("reg_sql_scorer", regression.REG_SQL_SCORER_SQL),
    ("gd_coefficients_table", regression.GD_COEFFICIENTS_TABLE_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_duckdb(spark, odd_dir, name, sql):
    assert_same(getattr(regression, name)(spark, odd_dir), odd_dir, sql, rel=1e-6, abs_=1e-9)


WINE_ORACLES = [
    ("wine_feature_moments", wine.WINE_FEATURE_MOMENTS_SQL),
    ("wine_quality_feature_means", wine.WINE_QUALITY_FEATURE_MEANS_SQL),
    ("wine_scaled_features", wine.WINE_SCALED_FEATURES_SQL),
    ("wine_csv_roundtrip", wine.WINE_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,sql", WINE_ORACLES, ids=[n for n, _ in WINE_ORACLES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_wine_matches_duckdb(spark, sf_dir, odd_dir, name, sql, which):
    table_dir = sf_dir if which == "sf" else odd_dir
    assert_same(getattr(wine, name)(spark, table_dir), table_dir, sql, rel=1e-9)


def _wine_numpy(table_dir):
    cols = ", ".join(wine.ALL_COLUMNS)
    _, rows = duck(table_dir, f"SELECT {cols} FROM wine_samples")
    a = np.array([r for r in rows if None not in r], dtype=float)
    x, y = a[:, :-1], a[:, -1]
    design = np.column_stack([x, np.ones(len(x))])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    return x, y, beta


def test_wine_fit_matches_numpy_in_both_units(spark, sf_dir):
    x, y, beta = _wine_numpy(sf_dir)
    got = {r.term: r for r in wine.wine_ols_fit(spark, sf_dir).collect()}
    var = x.var(axis=0, ddof=1)
    for i, name in enumerate(wine.WINE_FEATURES):
        assert math.isclose(got[name].coef_original, beta[i], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[name].coef_scaled, beta[i] * var[i], rel_tol=1e-6, abs_tol=1e-12)
    assert math.isclose(got["intercept"].coef_original, beta[-1], rel_tol=1e-6)
    assert math.isclose(got["intercept"].coef_scaled, y.mean(), rel_tol=1e-9)


def test_wine_mae_and_residuals(spark, sf_dir):
    x, y, beta = _wine_numpy(sf_dir)
    pred = np.column_stack([x, np.ones(len(x))]) @ beta
    row = wine.wine_ols_mae(spark, sf_dir).first()
    assert row.n == len(y)
    assert math.isclose(row.mae, np.abs(y - pred).mean(), rel_tol=1e-8)
    assert math.isclose(row.rmse, np.sqrt(((y - pred) ** 2).mean()), rel_tol=1e-8)
    res = wine.wine_residuals(spark, sf_dir).agg(F.sum("residual")).first()[0]
    assert abs(res) < 1e-6


def test_wine_predictions_cover_every_row(spark, odd_dir):
    out = wine.wine_ols_predictions(spark, odd_dir)
    rows = out.collect()
    _, n = duck(odd_dir, "SELECT count(*) FROM wine_samples")
    assert len(rows) == n[0][0]
    for r in rows:
        assert (r.prediction is None) == any(r[c] is None for c in wine.WINE_FEATURES)


def test_constant_feature_gets_zero(spark):
    from kestrel.ml.ols import ScaledLeastSquares
    df = spark.createDataFrame([(float(i), 3.0, 2.0 * i + 1.0) for i in range(10)], "a double, c double, y double")
    model = ScaledLeastSquares(inputCols=["a", "c"], labelCol="y").fit(df)
    coefs = model.getOrDefault(model.coefficients)
    assert coefs[1] == 0.0
    pred = model.transform(df).select(F.max(F.abs(F.col("y") - F.col("prediction")))).first()[0]
    assert pred < 1e-9


def test_variance_scaling_small_case(spark):
    from kestrel.ml.ols import feature_moments, variance_scaled
    df = spark.createDataFrame([(2.0,), (4.0,), (6.0,)], "x double")
    (_, mean, var) = feature_moments(df, ["x"])["x"]
    got = [r[0] for r in df.select(variance_scaled("x", mean, var)).collect()]
    assert got == [-0.5, 0.0, 0.5]


def _toy(spark):
    return spark.createDataFrame([(1.0, 2.0), (2.0, 4.0)], "x double, y double").select(
        array_to_vector(F.array("x")).alias("features"), F.col("y").alias("label"))


def test_one_step_small_case(spark):
    # (x, y) = (1, 2) and (2, 4); gradient (-5, -3); one step of 0.1 gives 0.5 and 0.3.
    model = GradientDescentRegression(maxIter=1, stepSize=0.1).fit(_toy(spark))
    assert np.allclose(model.coefficients, [0.5]) and math.isclose(model.intercept, 0.3)


@pytest.mark.parametrize("width", [1, 3, 100])
def test_descent_follows_the_gradient_of_every_step(spark, width):
    rng = np.random.default_rng(width)
    x, y = rng.random((40, width)), rng.random(40)
    rows = spark.createDataFrame([(row.tolist(), float(v)) for row, v in zip(x, y)], "x array<double>, label double")
    model = GradientDescentRegression(maxIter=25, stepSize=0.01).fit(
        rows.select(array_to_vector("x").alias("features"), "label"))
    full, w = np.column_stack([x, np.ones(40)]), np.zeros(width + 1)
    for _ in range(25):
        w -= 0.01 * full.T @ (full @ w - y) / 40
    assert np.allclose(model.coefficients, w[:-1], rtol=1e-10)
    assert math.isclose(model.intercept, w[-1], rel_tol=1e-10)


def test_descent_fails_on_divergence(spark):
    with pytest.raises(ArithmeticError):
        GradientDescentRegression(maxIter=2000, stepSize=50.0).fit(_toy(spark))


def test_descent_rejects_bad_columns(spark):
    df = _toy(spark)
    with pytest.raises(ValueError):
        GradientDescentRegression(featuresCol="label").fit(df)
    model = GradientDescentRegression(maxIter=3).fit(df)
    with pytest.raises(ValueError):
        model.transform(df.withColumn("prediction", F.lit(0.0)))


def test_fixed_weight_model_points(spark):
    # Weights (1.5, 0.3, -0.7) give 0.17 and -1.42 on these two points; a bias shifts both.
    model = GradientDescentRegressionModel(weights=[1.5, 0.3, -0.7], bias=0.25)
    df = spark.createDataFrame([([0.5, -0.3, 0.7],), ([-0.9, 0.0, 0.1],)], "a array<double>") \
        .select(array_to_vector("a").alias("features"))
    got = [r.prediction for r in model.transform(df).collect()]
    assert np.allclose(got, [0.17 + 0.25, -1.42 + 0.25], atol=1e-12)


def test_descent_converges_to_least_squares(spark, sf_dir):
    gd = regression.reg_gd_fit(spark, sf_dir).first()
    ols = regression.reg_ols_fit(spark, sf_dir).first()
    for c in ("w1", "w2", "w3", "bias"):
        assert abs(gd[c] - ols[c]) < 1e-6


def test_model_reload_scores_with_loaded_copy(spark, tmp_path):
    model = GradientDescentRegression(maxIter=50).fit(_toy(spark))
    path = str(tmp_path / "m")
    PipelineModel(stages=[model]).save(path)
    loaded = PipelineModel.load(path).stages[0]
    assert loaded.coefficients == model.coefficients and loaded.intercept == model.intercept
    assert loaded.getMaxIter() == 50


def test_unfitted_estimator_reload_keeps_settings(spark, tmp_path):
    est = GradientDescentRegression(maxIter=7, stepSize=0.5, labelCol="label")
    path = str(tmp_path / "p")
    Pipeline(stages=[est]).save(path)
    again = Pipeline.load(path).getStages()[0]
    assert again.getMaxIter() == 7 and again.getStepSize() == 0.5
    a = again.fit(_toy(spark))
    b = est.fit(_toy(spark))
    assert a.coefficients == b.coefficients


def test_predictions_leave_the_declared_schema_alone(spark, odd_dir):
    from kestrel.sources.schemas import WINE_SCHEMA
    before = len(WINE_SCHEMA.fields)
    wine.wine_ols_predictions(spark, odd_dir)
    assert len(WINE_SCHEMA.fields) == before
    assert wine.wine_csv_roundtrip(spark, odd_dir).count() == wine.wine_samples(spark, odd_dir).count()


def test_holdout_mae_matches_numpy(spark, sf_dir):
    rows = {r.split: r for r in wine.wine_ols_holdout_mae(spark, sf_dir).collect()}
    df = wine.complete_rows(wine.wine_samples(spark, sf_dir)).withColumn("t", wine.holdout_split())
    data = df.collect()
    a = np.array([[r[c] for c in wine.ALL_COLUMNS] for r in data])
    test = np.array([r.t for r in data])
    x, y = a[:, :-1], a[:, -1]
    design = np.column_stack([x, np.ones(len(x))])
    beta = np.linalg.lstsq(design[~test], y[~test], rcond=None)[0]
    err = y - design @ beta
    assert rows["test"].n == test.sum() and rows["train"].n == (~test).sum()
    assert math.isclose(rows["test"].mae, np.abs(err[test]).mean(), rel_tol=1e-7)
    assert math.isclose(rows["train"].rmse, np.sqrt((err[~test] ** 2).mean()), rel_tol=1e-7)
    # Identical rows land on the same side of the split.
    sides = {}
    for r, t in zip(data, test):
        key = tuple(r[c] for c in wine.ALL_COLUMNS)
        assert sides.setdefault(key, t) == t
