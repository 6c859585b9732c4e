"""ML vector columns as plain SQL values, unpacked inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_struct(vec: Column | str) -> Column:
    """The vector's stored fields ``(type, size, indices, values)`` as a struct column.

    ``type`` is 0 for a sparse vector and 1 for a dense one, which has only ``values``.
    """
    c = F.col(vec) if isinstance(vec, str) else vec
    return F.unwrap_udt(c)


def vector_entries(vec: Column | str) -> Column:
    """Stored entries of a vector as ``array<struct<index int, value double>>``.

    A sparse vector yields its stored entries (zeros it stores included); a dense vector
    yields every position.
    """
    s = vector_struct(vec)
    idx = F.when(s["type"] == 0, s["indices"]).otherwise(
        F.sequence(F.lit(0), F.size(s["values"]) - 1))
    zipped = F.arrays_zip(idx.alias("index"), s["values"].alias("value"))
    return F.when(F.size(s["values"]) > 0, zipped).otherwise(
        F.array().cast("array<struct<index:int,value:double>>"))
