"""Tag expansion, counting and top-per-group rankings.

Skew: a single tag, country or name may hold a third of all rows.  Counting and summing use
Spark's two-phase hash aggregation, so a hot key is combined map-side before the shuffle.
Top-per-group is a ``row_number`` window filtered on rank, which Spark plans as a
``WindowGroupLimit`` that keeps only the best rows of each group *before* the shuffle, so
a hot group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.strings import split_literal
from kestrel.session import checkpoint_root

TAG_SEPARATOR = "; "


def explode_tags(df: DataFrame, tags_col: str, keep: Sequence[str] = (),
                 sep: str = TAG_SEPARATOR, out: str = "tag") -> DataFrame:
    """One row per piece of ``tags_col`` split at ``sep``, beside the ``keep`` columns.

    A NULL list yields no rows (not an outer expansion); empty pieces are kept.  The NULL
    test is stated explicitly so that it reaches the Parquet scan as a pushed filter.
    """
    return df.where(F.col(tags_col).isNotNull()).select(*keep, F.explode(split_literal(tags_col, sep)).alias(out))


def tag_occurrences(df: DataFrame, tags_col: str, keep: Sequence[str] = (),
                    sep: str = TAG_SEPARATOR) -> DataFrame:
    """Non-empty tag occurrences: exact text, case-sensitive, untrimmed."""
    return explode_tags(df, tags_col, keep, sep).where(F.col("tag") != "")


def count_by(df: DataFrame, keys: Sequence[str], out: str = "cnt") -> DataFrame:
    """Rows per key (partial counts are combined map-side)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded take-ordered, not a full sort."""
    return df.orderBy(*order).limit(k)


def numbered_top_k(df: DataFrame, order: Sequence[Column], k: int,
                   rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    The limit is taken first, so the numbering window only ever sees ``k`` rows.
    """
    head = top_k(df, order, k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                  k: int = 1) -> DataFrame:
    """The first ``k`` rows of every group in ``order``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn("_rank_in_group", F.row_number().over(w))
              .where(F.col("_rank_in_group") <= k)
              .drop("_rank_in_group"))


def rows_at_max(df: DataFrame, score: str) -> DataFrame:
    """Every row whose ``score`` equals the column's maximum (all ties, no deduplication).

    The one-row maximum is joined as a broadcast semi join, so the table is scanned twice
    but never shuffled.
    """
    top = df.agg(F.max(score).alias(score)).where(F.col(score).isNotNull())
    return df.join(F.broadcast(top), on=score, how="left_semi")


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Number every row of ``df`` from 1 in ``order``, without a single-partition window.

    The table is range-partitioned and sorted by ``order``; each row gets its index inside
    its partition, and a per-partition row count (one row per partition, so its size is
    bounded by the partition count, not the data) gives each partition's starting offset.
    The sorted, indexed rows are checkpointed so both passes see the same partitioning.
    """
    checkpoint_root(df.sparkSession)
    local_bits = 33  # monotonically_increasing_id keeps the row index in its low 33 bits
    indexed = (df.orderBy(*order)
                 .withColumn("_row_id", F.monotonically_increasing_id())
                 .withColumn("_part", F.shiftright(F.col("_row_id"), local_bits))
                 .withColumn("_local", F.col("_row_id")
                             - F.shiftleft(F.col("_part"), local_bits)))
    indexed = indexed.checkpoint(eager=True)
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    numbered = indexed.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(out, F.col("_offset") + F.col("_local") + 1)
                    .drop("_row_id", "_part", "_local", "_offset"))
