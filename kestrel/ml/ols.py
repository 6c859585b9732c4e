"""Closed-form least squares on variance-scaled features, as a saveable model.

Each feature is scaled to ``(x - mean) / variance`` with the training rows' sample mean and
sample variance (a constant feature scales to 0 and gets coefficient 0), and the label is
fitted on an intercept plus the scaled features with no penalty.  Dividing by the variance
rather than the standard deviation changes the coefficients but not the predictions, so the
model also reports the same fit in original units.

The data is read twice: once for the feature moments and once for the Gram matrix of the
standardized features (solved on the driver; its size is the feature count squared).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.ml.gram import least_squares


def feature_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[int, float, float]]:
    """``{col: (n, mean, sample variance)}`` over each column's non-NULL values, one pass."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"mean_{c}"),
                 F.var_samp(c).alias(f"var_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"n_{c}"], row[f"mean_{c}"], row[f"var_{c}"]) for c in cols}


def variance_scaled(col: str, mean: float | None, var: float | None) -> Column:
    """``(x - mean) / var``, or 0 for a constant (zero or undefined variance) feature."""
    if not var:
        return F.when(F.col(col).isNotNull(), F.lit(0.0))
    return (F.col(col) - F.lit(mean)) / F.lit(var)


class _OlsParams(HasInputCols, HasLabelCol, HasPredictionCol):
    pass


class ScaledLeastSquares(Estimator, _OlsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator: unpenalized least squares with intercept on variance-scaled features.

    Fitting keeps the rows with no NULL among the features and the label.
    """

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, labelCol: str = "label",
                 predictionCol: str = "prediction") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ScaledLeastSquaresModel":
        feats, label = self.getInputCols(), self.getLabelCol()
        kept = dataset.na.drop(subset=feats + [label])
        stats = feature_moments(kept, feats)
        means = [float(stats[c][1]) if stats[c][1] is not None else 0.0 for c in feats]
        variances = [float(stats[c][2]) if stats[c][2] else 0.0 for c in feats]
        # Solve with standardized features for conditioning, then rescale: a feature scaled
        # by its variance has coefficient (standardized coefficient) * (standard deviation).
        stds = [float(np.sqrt(v)) for v in variances]
        z = [((F.col(c) - F.lit(m)) / F.lit(s)) if s > 0 else F.lit(0.0)
             for c, m, s in zip(feats, means, stds)]
        n, w_std, bias = least_squares(kept, z, F.col(label).cast("double"))
        coefs = [float(w * s) if s > 0 else 0.0 for w, s in zip(w_std, stds)]
        model = ScaledLeastSquaresModel(means=means, variances=variances, coefficients=coefs,
                                        intercept=float(bias), numRows=int(n))
        return self._copyValues(model)


class ScaledLeastSquaresModel(Model, _OlsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted scaling and coefficients; appends the prediction (NULL if a feature is NULL)."""

    means = Param(Params._dummy(), "means", "feature means", TypeConverters.toListFloat)
    variances = Param(Params._dummy(), "variances", "feature sample variances",
                      TypeConverters.toListFloat)
    coefficients = Param(Params._dummy(), "coefficients", "coefficients on scaled features",
                         TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)
    numRows = Param(Params._dummy(), "numRows", "training rows", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, labelCol: str = "label",
                 predictionCol: str = "prediction", means: list[float] | None = None,
                 variances: list[float] | None = None, coefficients: list[float] | None = None,
                 intercept: float = 0.0, numRows: int = 0) -> None:
        super().__init__()
        self._setDefault(means=[], variances=[], coefficients=[], intercept=0.0, numRows=0)
        self._set(**self._input_kwargs)

    def _terms(self):
        return zip(self.getInputCols(), self.getOrDefault(self.means),
                   self.getOrDefault(self.variances), self.getOrDefault(self.coefficients))

    def scaled_columns(self) -> list[Column]:
        """Each feature scaled with the training moments, named as the feature."""
        return [variance_scaled(c, m, v).alias(c) for c, m, v, _ in self._terms()]

    def prediction_column(self) -> Column:
        out = F.lit(self.getOrDefault(self.intercept))
        for c, m, v, w in self._terms():
            out = out + variance_scaled(c, m, v) * F.lit(w)
        return out

    def original_units(self) -> tuple[list[float], float]:
        """The same model on raw features: ``w / var`` and the shifted intercept."""
        coefs, shift = [], 0.0
        for _, m, v, w in self._terms():
            coefs.append(w / v if v else 0.0)
            shift += (w * m / v) if v else 0.0
        return coefs, self.getOrDefault(self.intercept) - shift

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self.prediction_column())
