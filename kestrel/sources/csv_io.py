"""CSV writers and readers with explicit schemas.

Spark's CSV writer leaves text with white space at its edges unquoted, which other readers may
trim.  The quoted-text writer here quotes it and doubles inner quotes, which is the form the
reader (``"`` as both quote and escape, records spanning lines) reads back whole.  Files
with multi-line records cannot be split, so convert them to Parquet once after reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_numeric_csv(df: DataFrame, path: str) -> None:
    """Headerless comma-separated numbers, NULL as an empty field, into a new folder."""
    df.write.csv(path, header=False, nullValue="", emptyValue="")


def read_numeric_csv(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read headerless all-number CSV with an explicit all-double schema, label last."""
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in names])
    return spark.read.csv(path, schema=schema, header=False, mode="FAILFAST")


#: A comma, quote, line break or NUL character anywhere, or white space at an edge.
_NEEDS_QUOTES = r'(?U)[,"\r\n\x00]|^\s|\s\z'


def _csv_field(c: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), "").when((c == "") | c.rlike(_NEEDS_QUOTES), quoted).otherwise(c)


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; text with a comma, quote, line break or edge white space is quoted.

    An inner quote is doubled, NULL is an empty field and the empty string a quoted empty
    field, so every text reads back byte for byte.  ``df`` needs two or more columns, as a lone
    NULL would be an empty line.  Every partition becomes one file that begins with the header.
    """
    line = F.concat_ws(",", *[_csv_field(F.col(f"`{c}`").cast("string")) for c in df.columns])
    header = F.concat_ws(",", *[_csv_field(F.lit(c)) for c in df.columns])
    # The low 33 bits of these ids count a partition's rows from 0.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    (df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("value"))
       .write.option("maxRecordsPerFile", 0).text(path))


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV with a declared schema, ``"`` as quote and escape, multi-line records.

    An empty field reads as NULL and a quoted empty field (``""``) as the empty string.
    """
    # Stands in for a quoted empty field while reading, so that it is not taken for NULL.
    empty = uuid.uuid4().hex
    df = (spark.read.schema(schema)
          .option("header", True).option("multiLine", True)
          .option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("nullValue", "").option("emptyValue", empty)
          .option("mode", "FAILFAST")
          .csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == empty, F.lit("")).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)
