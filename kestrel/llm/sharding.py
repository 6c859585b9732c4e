"""Balanced shards by vector bin packing.

Bytes, words and rows are balanced together.  Documents of equal text form a group and stay
together, unless the group is too large for that; small groups are bundled by a hash, so that
the number of items to pack has a fixed bound whatever the number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.mixing import word_count
from kestrel.llm.store import saved
from kestrel.sources.tables import read_table

#: Small groups are dealt into so many bundles.
BUNDLES = 4096
#: A group with more than one part in so many of a shard's bytes, words or rows is divided.
SHARD_PARTS = 64
_MEASURES = ("size", "words", "rows")


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; ``items`` has a row per item and a column per measure.

    The largest items come first.  Each goes where the dot product of its measures with the
    shard's residual capacity is highest, both as parts of an equal share.
    """
    share = items / np.maximum(items.sum(axis=0) / shards, 1e-300)
    residual = np.ones((shards, items.shape[1]))
    chosen = np.zeros(len(items), np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        chosen[i] = np.argmax(residual @ share[i])
        residual[chosen[i]] -= share[i]
    return chosen


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Put each document into one of ``shards`` shards of nearly equal bytes, words and rows.

    Returns one row per row of ``docs``: the id, ``size`` (bytes of the text in UTF-8, plus 1),
    ``text_crc32``, ``shard`` and ``slot``, which counts the shard's rows from 0 without a gap.
    A NULL text counts as an empty one.  Repeated rows each get a slot.  Other columns are
    not read.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        word_count(text).alias("words"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("content")), "sizes")
    groups = saved(rows.groupBy("content").agg(F.sum("size").alias("size"), F.sum("words").alias("words"),
                                               F.count("*").alias("rows")), "groups")
    total = groups.agg(*[F.sum(m).alias(m) for m in _MEASURES]).first()
    parts = F.greatest(*[F.ceil(F.col(m) * (shards * SHARD_PARTS / (total[m] or 1))) for m in _MEASURES])
    # Fewer than 3 * shards * SHARD_PARTS groups can be this large.
    large = F.broadcast(groups.select("content", parts.alias("parts")).filter("parts > 1"))
    items = saved(rows.join(large, "content", "left")
                  .withColumn("item", F.when(F.col("parts").isNull(), F.pmod("content", F.lit(BUNDLES)))
                              .otherwise(F.xxhash64("content", F.pmod(F.xxhash64("id"), "parts")) % (1 << 62)
                                         + F.lit(1 << 62))), "items")
    sums = (items.groupBy("item").agg(F.sum("size").alias("size"), F.sum("words").alias("words"),
                                      F.count("*").alias("rows")).orderBy("item").toPandas())
    sums["shard"] = pack(sums[[*_MEASURES]].to_numpy(float).reshape(-1, 3), shards)
    sums["first"] = sums.groupby("shard")["rows"].cumsum() - sums["rows"]
    packed = spark.createDataFrame(sums[["item", "shard", "first"]].astype("int64"),
                                   "item long, shard long, first long")
    within = Window.partitionBy("item").orderBy("id", "content")
    return (items.join(F.broadcast(packed), "item")
            .select(F.col("id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                    (F.col("first") + F.row_number().over(within) - 1).alias("slot")))


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Eight shards of all documents, of nearly equal bytes."""
    placed = assign_shards(read_table(spark, table_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
