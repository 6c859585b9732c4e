"""What the vector searches share: usable vectors, query rows and the ranking of finds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (array of doubles) of the rows that can take part in a search.

    Left out are vectors that are NULL or empty, hold a NULL or non-finite component, or have
    another length than most.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.filter((F.size("vector") > 0) & F.forall("vector", finite))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (usual["n"] if usual else 0))


def every_nth(rows: DataFrame, n: int) -> DataFrame:
    """The query set: one row per id that is divisible by ``n``."""
    return rows.filter(F.col("id") % n == 0).groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.empty((0, 0))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties by the smaller id, ranked from 1."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
