"""Mergeable moments: count, mean and sum of squared deviations (``n, mean, m2``).

Partial summaries of any chunking merge exactly into the global ones (Chan, Golub and
LeVeque, 1983): with ``M`` the count-weighted mean of the chunk means,

    m2_total = sum(m2_i + n_i * (mean_i - M)^2).

This is the distributed form of a mean/variance job whose mappers each emit one summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_columns(x: Column | str, prefix: str = "") -> list[Column]:
    """``n``, ``mean`` and ``m2`` of the non-NULL values of ``x`` as aggregate columns."""
    c = F.col(x) if isinstance(x, str) else x
    n = F.count(c)
    return [n.alias(f"{prefix}n"), F.avg(c).alias(f"{prefix}mean"),
            (F.var_pop(c) * n).alias(f"{prefix}m2")]


def sample_variance(n: Column, m2: Column) -> Column:
    """``m2 / (n - 1)``; NULL when fewer than two values."""
    return F.when(n >= 2, m2 / (n - 1))


def population_variance(n: Column, m2: Column) -> Column:
    """``m2 / n``; NULL when there are no values."""
    return F.when(n >= 1, m2 / n)


def partial_moments(df: DataFrame, x: str, by: Sequence[str]) -> DataFrame:
    """One ``(by..., n, mean, m2)`` summary per chunk key; chunks without values get n = 0."""
    return df.groupBy(*by).agg(*moment_columns(x))


def merge_moments(partials: DataFrame) -> DataFrame:
    """Merge ``(n, mean, m2)`` summaries into one global ``(n, mean, m2)`` row.

    Only the summaries are read: a first aggregate gives the total count and the weighted
    mean ``M`` (two scalars), a second pools the spread of every summary around ``M``.
    """
    live = partials.where(F.col("n") > 0).select("n", "mean", "m2")
    stats = live.agg(F.sum("n").alias("N"),
                     (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("M")).first()
    total, grand_mean = (stats["N"] or 0), stats["M"]
    if not total:
        return partials.sparkSession.createDataFrame(
            [(0, None, None)], "n bigint, mean double, m2 double")
    spread = F.col("m2") + F.col("n") * (F.col("mean") - F.lit(grand_mean)) ** 2
    return live.agg(F.lit(total).cast("long").alias("n"), F.lit(grand_mean).alias("mean"),
                    F.sum(spread).alias("m2"))
