"""Closed-form least-squares regression of wine quality on eleven measurements.

The quality grade is the label (last column); the eleven measurements are scaled by their
sample mean and variance over the complete rows and fitted with an intercept and no
penalty.  The fit is in-sample: it is scored on its own training rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.ml.ols import ScaledLeastSquares, ScaledLeastSquaresModel, feature_moments
from kestrel.session import new_work_dir
from kestrel.sources.csv_io import read_numeric_csv, write_numeric_csv
from kestrel.sources.schemas import WINE_FEATURES, WINE_LABEL, WINE_SCHEMA
from kestrel.sources.tables import read_table

ALL_COLUMNS = WINE_FEATURES + [WINE_LABEL]


def wine_samples(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "wine_samples", WINE_SCHEMA)


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any of the twelve columns (repeated rows kept)."""
    return df.na.drop(how="any", subset=ALL_COLUMNS)


def fit_quality_model(df: DataFrame) -> ScaledLeastSquaresModel:
    """The least-squares quality model on the complete rows of ``df``."""
    est = ScaledLeastSquares(inputCols=WINE_FEATURES, labelCol=WINE_LABEL)
    return est.fit(complete_rows(df))


def wine_ols_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Coefficients per term (eleven features and 'intercept'), scaled and original units."""
    model = fit_quality_model(wine_samples(spark, table_dir))
    scaled = model.getOrDefault(model.coefficients)
    original, intercept = model.original_units()
    rows = [(f, float(s), float(o)) for f, s, o in zip(WINE_FEATURES, scaled, original)]
    rows.append(("intercept", float(model.getOrDefault(model.intercept)), float(intercept)))
    return spark.createDataFrame(rows, "term string, coef_scaled double, coef_original double")


def wine_ols_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every sample with its predicted quality, written as CSV with a header and read back.

    The fitted scaling and coefficients are saved beside the CSV for reuse on other tables.
    """
    df = wine_samples(spark, table_dir)
    model = fit_quality_model(df)
    base = new_work_dir(spark, "wine-predictions")
    model.write().save(f"{base}/model")
    scored = model.transform(df).select(*ALL_COLUMNS, "prediction")
    scored.write.csv(f"{base}/predictions", header=True)
    schema = T.StructType(WINE_SCHEMA.fields + [T.StructField("prediction", T.DoubleType())])
    return spark.read.csv(f"{base}/predictions", header=True, schema=schema)


def _residuals(spark: SparkSession, table_dir: str) -> DataFrame:
    df = complete_rows(wine_samples(spark, table_dir))
    model = fit_quality_model(df)
    scored = model.transform(df)
    r = F.col(WINE_LABEL) - F.col("prediction")
    return scored.select(WINE_LABEL, "prediction", r.alias("residual"),
                         F.abs(r).alias("abs_residual"), (r * r).alias("sq_residual"))


def wine_ols_mae(spark: SparkSession, table_dir: str) -> DataFrame:
    """In-sample row count, mean absolute error and root mean squared error."""
    res = _residuals(spark, table_dir)
    return res.agg(F.count(F.lit(1)).alias("n"), F.avg("abs_residual").alias("mae"),
                   F.sqrt(F.avg("sq_residual")).alias("rmse"))


def wine_residuals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Signed, absolute and squared residuals on the training rows."""
    return _residuals(spark, table_dir)


def wine_scaled_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Complete rows with each feature as ``(x - mean) / variance``; quality copied."""
    df = complete_rows(wine_samples(spark, table_dir))
    model = fit_quality_model(df)
    return df.select(*model.scaled_columns(), WINE_LABEL)


def wine_feature_moments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean and sample variance of every column over its own non-NULL values."""
    stats = feature_moments(wine_samples(spark, table_dir), ALL_COLUMNS)
    rows = [(c, int(n), mean, var) for c, (n, mean, var) in stats.items()]
    return spark.createDataFrame(rows, "feature string, n bigint, mean double, var_samp double")


def wine_quality_feature_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and the mean of each measurement per quality grade."""
    df = wine_samples(spark, table_dir)
    return df.groupBy(WINE_LABEL).agg(F.count(F.lit(1)).alias("n_rows"),
                                      *[F.avg(c).alias(f"mean_{c}") for c in WINE_FEATURES])


def wine_csv_roundtrip(spark: SparkSession, table_dir: str) -> DataFrame:
    """The samples written as headerless all-number CSV and read back as twelve doubles."""
    path = new_work_dir(spark, "wine-csv")
    write_numeric_csv(wine_samples(spark, table_dir), path)
    return read_numeric_csv(spark, path, ALL_COLUMNS)


def holdout_split(test_share: int = 5) -> Column:
    """True for the held-out rows: one in ``test_share`` by a hash of all twelve values.

    Identical rows hash alike, so repeated samples never straddle the split.
    """
    return F.pmod(F.xxhash64(*ALL_COLUMNS), F.lit(test_share)) == 0


def wine_ols_holdout_mae(spark: SparkSession, table_dir: str) -> DataFrame:
    """Error of the least-squares fit on held-out rows next to its in-sample error.

    The complete rows are split by a hash of their values (a fifth held out); the model is
    fitted on the rest.  One row per split ('train', 'test'): n, mae and rmse.
    """
    df = complete_rows(wine_samples(spark, table_dir)).withColumn("_test", holdout_split())
    model = fit_quality_model(df.where(~F.col("_test")))
    scored = model.transform(df)
    r = F.col(WINE_LABEL) - F.col("prediction")
    split = F.when(F.col("_test"), "test").otherwise("train").alias("split")
    return scored.groupBy(split).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(r)).alias("mae"),
                                     F.sqrt(F.avg(r * r)).alias("rmse"))


_COLS = ", ".join(ALL_COLUMNS)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in ALL_COLUMNS)

WINE_FEATURE_MOMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, "
    f"var_samp({c}) AS var_samp FROM wine_samples" for c in ALL_COLUMNS)

WINE_QUALITY_FEATURE_MEANS_SQL = (
    "SELECT quality, CAST(count(*) AS BIGINT) AS n_rows, "
    + ", ".join(f"avg({c}) AS mean_{c}" for c in WINE_FEATURES)
    + " FROM wine_samples GROUP BY quality")

WINE_SCALED_FEATURES_SQL = (
    f"WITH kept AS (SELECT * FROM wine_samples WHERE {_COMPLETE}), "
    "s AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, var_samp({c}) AS v_{c}" for c in WINE_FEATURES)
    + " FROM kept) SELECT "
    + ", ".join(f"CASE WHEN coalesce(v_{c}, 0) = 0 THEN 0.0 ELSE ({c} - m_{c}) / v_{c} END AS {c}"
                for c in WINE_FEATURES)
    + ", quality FROM kept, s")

WINE_CSV_ROUNDTRIP_SQL = f"SELECT {_COLS} FROM wine_samples"
