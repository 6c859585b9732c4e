"""Least squares on sparse features, solved step by step over all tasks.

Conjugate gradients on the normal equations: every step multiplies the data with one vector, a
sum over all tasks, so neither the data nor a matrix of feature pairs is held in one place.
Collinear columns do no harm: their coefficients are not unique, but the fitted values are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root


def indicator_features(df: DataFrame, categories: Sequence[str], numbers: Sequence[str],
                       encoded: Sequence[str]) -> tuple[Column, Column, int]:
    """``indices`` and ``values`` of a row's features, and how many features there are.

    There is a constant, each of ``numbers``, and an indicator for every value of each of
    ``categories``, whose number (from 0) the columns ``encoded`` hold.
    """
    sizes = df.agg(*[F.max(c) for c in encoded]).first()
    indices, base = [F.lit(i) for i in range(1 + len(numbers))], 1 + len(numbers)
    for column, last in zip(encoded, sizes):
        indices.append(F.col(column).cast("int") + base)
        base += int(last or 0) + 1
    values = [F.lit(1.0), *[F.col(c).cast("double") for c in numbers], *[F.lit(1.0)] * len(categories)]
    return F.array(*indices), F.array(*values), base


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, feature and value of every entry of a batch."""
    indices, values = batch.column("indices"), batch.column("values")
    row = np.repeat(np.arange(len(batch)), indices.value_lengths().to_numpy())
    return row, indices.flatten().to_numpy(), values.flatten().to_numpy()


def _summed(rows: DataFrame, per_batch, size: int, outputs: int) -> np.ndarray:
    """Sums over all rows of the ``outputs`` x ``size`` values that ``per_batch`` gives."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((outputs, size))
        for batch in batches:
            total += per_batch(batch)
        at = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, total[:, at])],
                                         ["feature", *[f"v{i}" for i in range(outputs)]])

    names = [f"v{i}" for i in range(outputs)]
    sums = (rows.mapInArrow(add, ", ".join(["feature long", *[f"{c} double" for c in names]]))
            .groupBy("feature").agg(*[F.sum(c).alias(c) for c in names]).toPandas())
    out = np.zeros((outputs, size))
    out[:, sums["feature"].to_numpy(int)] = sums[names].to_numpy(float).T
    return out


def sparse_least_squares(rows: DataFrame, size: int, tolerance: float = 1e-13, max_steps: int = 2000) -> np.ndarray:
    """Coefficients that minimize the squared error of ``label`` over all rows, with no penalty.

    ``rows`` has ``indices`` (array of int, each at most once in a row), ``values`` (array of double) and
    ``label``; ``size`` is the number of features, of which the caller and each task hold a few vectors.
    Steps end when the gradient is ``tolerance`` times the first one, or after ``max_steps``.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select("indices", "values", F.col("label").cast("double").alias("label")).checkpoint()

    def squares(batch: pa.RecordBatch) -> np.ndarray:
        _, feature, value = _flat(batch)
        return np.bincount(feature, value * value, size)[None, :]

    norms = np.sqrt(_summed(rows, squares, size, 1)[0])
    scale = 1 / np.where(norms > 0, norms, 1)

    def gradient(weights: np.ndarray, labels: float) -> np.ndarray:
        """The features times what the labels exceed the fit by, in units of each feature's length."""
        weights = weights * scale

        def part(batch: pa.RecordBatch) -> np.ndarray:
            row, feature, value = _flat(batch)
            rest = labels * batch.column("label").to_numpy() - np.bincount(row, value * weights[feature], len(batch))
            return np.bincount(feature, value * rest[row], size)[None, :]

        return _summed(rows, part, size, 1)[0] * scale

    weights = np.zeros(size)
    rest = gradient(weights, 1.0)
    goal, steps = tolerance * np.linalg.norm(rest), 0
    while np.linalg.norm(rest) > goal and steps < max_steps:
        start, direction = np.linalg.norm(rest), rest
        while np.linalg.norm(rest) > max(goal, 1e-6 * start) and steps < max_steps:
            turned = -gradient(direction, 0.0)
            length = rest @ rest / (direction @ turned)
            weights, new = weights + length * direction, rest - length * turned
            direction = new + (new @ new) / (rest @ rest) * direction
            rest, steps = new, steps + 1
        rest = gradient(weights, 1.0)  # free of the rounding that the steps have gathered
        if np.linalg.norm(rest) > 0.5 * start:
            break
    return weights * scale


def vector_entries(vector: Column, width: int) -> tuple[Column, Column]:
    """``indices`` and ``values`` of a vector column, with a constant 1 as feature number ``width``."""
    parts = F.unwrap_udt(vector)
    values = parts["values"]
    # A dense vector has no indices of its own.
    numbered = F.transform(values, lambda _, i: i)
    return (F.array_append(F.coalesce(parts["indices"], numbered), F.lit(width)),
            F.array_append(values, F.lit(1.0)))


def descend(rows: DataFrame, size: int, steps: int, step_size: float) -> np.ndarray:
    """Weights after ``steps`` steps from zero along the mean gradient of half the squared error.

    ``rows`` is as for :func:`sparse_least_squares`.  Each step is one sum over all tasks, which
    needs a few vectors of ``size`` numbers wherever it runs, and never a matrix of feature pairs.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select("indices", "values", F.col("label").cast("double").alias("label")).checkpoint()
    n = rows.count()
    if n == 0:
        raise ValueError("no rows to fit")
    weights = np.zeros(size)

    def gradient(batch: pa.RecordBatch) -> np.ndarray:
        row, feature, value = _flat(batch)
        excess = np.bincount(row, value * weights[feature], len(batch)) - batch.column("label").to_numpy()
        return np.bincount(feature, value * excess[row], size)[None, :]

    for step in range(1, steps + 1):
        weights = weights - step_size * _summed(rows, gradient, size, 1)[0] / n
        if not np.isfinite(weights).all():
            raise ArithmeticError(f"gradient descent diverged: non-finite weights after step {step}")
    return weights


def fitted(indices: Column, values: Column, weights: np.ndarray) -> Column:
    """The fitted value of each row."""

    def add(indices: pa.Array, values: pa.Array) -> pa.Array:
        row, feature, value = _flat(pa.RecordBatch.from_arrays([indices, values], ["indices", "values"]))
        return pa.array(np.bincount(row, value * weights[feature], len(indices)))

    return F.arrow_udf(add, "double")(indices, values)
