"""Raw text files as lines, the form a line-oriented mapper reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per physical line of the text files under ``path``: ``(file_name, value)``.

    Line breaks are removed; the files are split across tasks like any text input, so the
    scan scales with the number and size of the files.
    """
    return spark.read.text(path).select(F.input_file_name().alias("file_name"), "value")
