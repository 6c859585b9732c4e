"""Per-line CSV field extraction and tolerant price parsing for the listing export.

Each line is trimmed and split once, in its own projection, and the fields are unquoted
from that split; the price is field 9 read as a finite decimal number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.strings import csv_raw_fields, csv_unquote, parse_finite_double, strip_ws
from kestrel.sources.schemas import LISTING_FIELDS

PRICE_FIELD = LISTING_FIELDS.index("price")
ROOM_TYPE_FIELD = LISTING_FIELDS.index("room_type")


def with_fields(df: DataFrame, positions: dict[str, int], line: str = "value") -> DataFrame:
    """Adds the quote-aware text of the given zero-based fields of each trimmed line.

    The line is split once, in its own projection (Catalyst does not merge a projection
    whose expensive result is used several times), and each field is unquoted from it.
    """
    split = df.withColumn("_raw_fields", csv_raw_fields(strip_ws(line)))
    for name, pos in positions.items():
        split = split.withColumn(name, csv_unquote(F.get(F.col("_raw_fields"), F.lit(pos))))
    return split.drop("_raw_fields")


def with_price(df: DataFrame, line: str = "value") -> DataFrame:
    """Adds ``price``: field 9 as a finite decimal number, else NULL."""
    with_field = with_fields(df, {"_price_text": PRICE_FIELD}, line)
    return with_field.withColumn("price", parse_finite_double("_price_text")).drop("_price_text")


def prices(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns and ``price`` (NULL when the line yields none) for every line.

    Aggregates skip the NULL prices by themselves; no filter is placed in front of them,
    because Catalyst would push it below the split and evaluate the split twice.
    """
    return with_price(df.select(*keep, "value")).select(*keep, "price")
