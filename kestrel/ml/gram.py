"""Second-moment (Gram) aggregation: the one data pass that linear least squares needs.

For columns ``c_1..c_k`` one pass computes every ``mean(c_i * c_j)`` plus the row count.  The result is a k x k
matrix whose size depends on the number of columns, never on the number of rows, so it is
safe to bring to the driver and solve there.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_outer_product(df: DataFrame, cols: Sequence[Column]) -> tuple[int, np.ndarray]:
    """Row count and the matrix ``mean(c c^T)`` over the rows of ``df``.

    A product with a NULL does not count.  Each task sums its rows as matrices, inside the
    JVM, and sends on sums whose size depends on the number of columns alone.
    """
    k = len(cols)
    values = [c.cast("double") for c in cols]
    # Next to the values (0 for NULL) stand marks of what is present, to count the products.
    row = [F.coalesce(v, F.lit(0.0)) for v in values] + [v.isNotNull().cast("double") for v in values] + [F.lit(1.0)]
    # A row of zeros adds nothing, and lets an empty table have sums as well.
    zeros = df.sparkSession.range(1).select(F.array_repeat(F.lit(0.0), len(row)).alias("row"))
    vectors = df.select(F.array(*row).alias("row")).union(zeros).select(array_to_vector("row").alias("row"))
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "row"), numCols=len(row))
    sums = matrix.computeGramianMatrix().toArray()
    products = sums[k:2 * k, k:2 * k]
    means = np.divide(sums[:k, :k], products, out=np.full((k, k), np.nan), where=products > 0)
    n = int(sums[-1, -1])
    return n, means if n else np.zeros((k, k))


def least_squares(df: DataFrame, features: Sequence[Column], label: Column,
                  intercept: bool = True) -> tuple[int, np.ndarray, float]:
    """Unpenalized least squares of ``label`` on ``features`` (plus an intercept).

    Returns ``(n, weights, bias)``.  The normal equations are solved in the minimum-norm
    sense, so a column that is identically zero gets weight 0.
    """
    cols = list(features) + ([F.lit(1.0)] if intercept else []) + [label]
    n, m = mean_outer_product(df, cols)
    k = len(cols) - 1
    gram, rhs = m[:k, :k], m[:k, k]
    solution = np.linalg.lstsq(gram, rhs, rcond=None)[0] if n else np.full(k, np.nan)
    if intercept:
        return n, solution[:-1], float(solution[-1])
    return n, solution, 0.0
