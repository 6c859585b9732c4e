"""Hard negatives for contrastive training, from zone-mapped blocks along a Hilbert curve.

Rows are written in the order of a Hilbert curve through the vector space, in blocks of similar
vectors.  A zone map holds each block's lowest and highest component per dimension; interval
arithmetic turns it into bounds on the block's inner products with an anchor.  A block is read
for an anchor only if those bounds meet one of the score windows that the anchor asks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.store import saved
from kestrel.llm.vectors import matrix

#: Rows in a block, and neighbouring blocks whose anchors share a task.
BLOCK_ROWS, GROUP_BLOCKS = 8192, 12
#: Blocks whose zone maps meet a group of anchors at once.
ZONE_BLOCKS = 1000
#: Anchors multiplied with a block at once.
_ANCHORS = 64
#: Beyond every score.
_FAR = 1 << 62


def curve_keys(vectors: np.ndarray, bits: int = 2) -> list[bytes]:
    """The place of each vector's direction on a Hilbert curve with ``2**bits`` steps a dimension."""
    size = np.sqrt((vectors.astype(float) ** 2).mean(axis=1, keepdims=True))
    steps = 1 << bits
    x = np.clip((vectors / np.where(size > 0, size, 1) + 2) * steps / 4, 0, steps - 1).astype(np.int64).T
    bit = steps >> 1
    while bit > 1:  # undo the turns of each level's cells
        for axis in x:
            swapped = np.where(axis & bit, 0, (x[0] ^ axis) & (bit - 1))
            x[0] ^= np.where(axis & bit, bit - 1, swapped)
            axis ^= swapped
        bit >>= 1
    x = np.bitwise_xor.accumulate(x, axis=0)
    turns = np.zeros_like(x[0])
    for level in range(1, bits):
        turns ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turns
    levels = np.concatenate([x >> level & 1 for level in reversed(range(bits))])
    return [key.tobytes() for key in np.packbits(levels.astype(np.uint8).T, axis=1)]


def _with_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield batch.assign(key=curve_keys(matrix(batch["vector"])))


def _zones(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lowest and highest components of the rows of each block; a block may have several zones."""
    for batch in batches:
        for block, rows in batch.groupby("block"):
            vectors = matrix(rows["vector"])
            yield pd.DataFrame({"block": [block], "lowest": [vectors.min(axis=0)], "highest": [vectors.max(axis=0)]})


def _needed(anchors: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
    """The blocks that may hold a score within one of each anchor's windows."""
    if not len(anchors) or not len(zones):
        return pd.DataFrame({"id": [], "block": []}, dtype="int64")
    # Rounding is far below the margin of one, as scores are integers.
    vectors = matrix(anchors["vector"]).astype(float)
    lowest, highest = (matrix(zones[c]).astype(float).T for c in ("lowest", "highest"))
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    least, most = up @ lowest + down @ highest, up @ highest + down @ lowest
    margin = 1 + 1e-12 * (np.abs(least) + np.abs(most))
    meets = np.zeros(most.shape, bool)
    for low, high in zip(matrix(anchors["low"]).T, matrix(anchors["high"]).T):
        meets |= (low <= high)[:, None] & (most + margin >= low[:, None]) & (least - margin <= high[:, None])
    anchor, zone = np.nonzero(meets)
    return pd.DataFrame({"id": anchors["id"].to_numpy()[anchor],
                         "block": zones["block"].to_numpy()[zone].astype("int64")}).drop_duplicates()


def _read_block(k: int, same_label: bool):
    """A function that finds the ``k`` best rows of a block within each window of some anchors."""

    def read(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"])
            asked = matrix(anchors["vector"])
            if float(np.abs(vectors).max()) * float(np.abs(asked).max()) * vectors.shape[1] < 2.0 ** 51:
                vectors, asked = vectors.astype(float), asked.astype(float)  # exact, and faster
            for first in range(0, len(anchors), _ANCHORS):
                products = (asked[first:first + _ANCHORS] @ vectors.T).astype(np.int64)
                for anchor, scores in zip(anchors.iloc[first:first + _ANCHORS].itertuples(), products):
                    fits = np.flatnonzero(((labels == anchor.label) == same_label) & (ids != anchor.id))
                    scores = scores[fits]
                    for window, (low, high) in enumerate(zip(anchor.low, anchor.high)):
                        inside = np.flatnonzero((scores >= low) & (scores <= high))
                        if len(inside) > k:
                            kth = np.partition(scores[inside], -k)[-k]
                            inside = inside[scores[inside] >= kth]
                        best = inside[np.lexsort((ids[fits[inside]], -scores[inside]))[:k]]
                        found.append(np.stack([np.full(len(best), anchor.id), np.full(len(best), window),
                                               ids[fits[best]], scores[best]]))
        return pd.DataFrame(np.concatenate(found, axis=1).T if found else np.empty((0, 4)),
                            columns=["id", "window", "found", "score"]).astype("int64")

    return read


def _read(anchors: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The finds of ``anchors`` in the ``block`` that each row names; other blocks are not read."""
    rows = blocks.join(anchors.select("group", "block").distinct(), "block")
    # Anchors stem from the blocks; new names keep Spark from taking one side's columns for the other's.
    rows = rows.toDF(*rows.columns)
    return (anchors.groupBy("group", "block").cogroup(rows.groupBy("group", "block"))
            .applyInPandas(_read_block(k, same_label), "id long, window long, found long, score long"))


def best_in_windows(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` highest scores of each anchor within each of its windows, ties by the smaller id.

    ``anchors`` has ``id``, ``label``, ``vector``, ``home`` (its block), ``group``, and the lists
    ``low`` and ``high`` with the bounds of its windows.  Returns ``id``, ``window`` (from 0),
    ``rank`` (from 1), ``found`` and ``score``.
    """
    # What the anchor's own block offers is the least that any other block has to reach.
    near = _read(anchors.withColumn("block", F.col("home")), blocks, k, same_label)
    reached = (near.groupBy("id", "window").agg(F.count("*").alias("n"), F.min("score").alias("least"))
               .filter(F.col("n") >= k).groupBy("id")
               .agg(F.map_from_entries(F.collect_list(F.struct(F.col("window").cast("int"), "least"))).alias("least")))
    raised = F.transform("low", lambda low, i: F.greatest(low, F.try_element_at("least", i)))
    anchors = saved(anchors.join(reached, "id", "left").withColumn("low", raised).drop("least"), "anchors")

    part = F.floor(F.col("block") / ZONE_BLOCKS).cast("int")
    groups, parts = anchors.agg(F.max("group")).first()[0] or 0, zones.agg(F.max(part)).first()[0] or 0
    upto = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last)))
    needed = (anchors.withColumn("part", upto(parts)).groupBy("group", "part")
              .cogroup(zones.withColumns({"part": part, "group": upto(groups)}).groupBy("group", "part"))
              .applyInPandas(_needed, "id long, block long"))
    best = Window.partitionBy("id", "window").orderBy(F.desc("score"), "found")
    return (_read(anchors.join(needed, "id"), blocks, k, same_label)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))


def _labelled_vectors(table: DataFrame, scale: int, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``id``, ``label`` and the integer ``vector`` of the rows that can take part."""
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.filter("id is not null and label is not null").filter((F.size("vector") > 0) & F.forall("vector", finite))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (rows.filter(F.size("vector") == (usual["n"] if usual else 0))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))))))


def _floor_share(score: Column, percent: int) -> Column:
    """``percent`` hundredths of an integer, rounded down."""
    part = score * percent
    return ((part - F.pmod(part, F.lit(100))) / 100).cast("long")


def hard_negatives(table: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, scale: int = 256, id_col: str = "vec_id",
                   label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and positive, the most similar rows of another label that are not too similar.

    Anchors are the rows whose id is divisible by ``every``.  Similarity is the inner product of
    vectors whose components are turned into the integers ``floor(scale * x)``.  An anchor's
    positives are its ``positives`` most similar other rows of the same label.  A negative scores
    from ``low_percent`` to ``high_percent`` of the positive's score.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``,
    at most ``negatives`` rows for each positive; ties go to the smaller id.

    Rows without an id or label take no part, nor do those whose vector is NULL, of another length
    than most, or has a NULL or non-finite component.  Of rows that repeat an anchor's id, one is
    the anchor and none is found for it.  Other columns are not read, whatever their names.
    """
    rows = saved(_labelled_vectors(table, scale, id_col, label_col, vector_col), "vectors")
    count = rows.count() // BLOCK_ROWS + 1
    keyed = rows.mapInPandas(_with_keys, "id long, label long, vector array<bigint>, key binary")
    blocks = saved(keyed.repartitionByRange(count, "key", "id").drop("key")
                   .withColumn("block", F.spark_partition_id().cast("long")), "blocks")
    zones = saved(blocks.select("block", "vector").mapInPandas(
        _zones, "block long, lowest array<bigint>, highest array<bigint>"), "zones")
    anchors = (blocks.filter(F.col("id") % every == 0).groupBy("id")
               .agg(F.min(F.struct("vector", "label", F.col("block").alias("home"))).alias("row")).select("id", "row.*")
               .withColumn("group", F.floor(F.col("home") / GROUP_BLOCKS).cast("int")))
    whole = anchors.withColumns({"low": F.array(F.lit(-_FAR)), "high": F.array(F.lit(_FAR))})
    liked = saved(best_in_windows(whole, blocks, zones, positives, same_label=True).select(
        "id", (F.col("rank") - 1).cast("long").alias("window"), F.col("found").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")

    bounds = (liked.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("window", "positive_score"))).alias("scores"))
              .select("id", F.transform("scores", lambda s: -_floor_share(-s["positive_score"], low_percent)).alias("low"),
                      F.transform("scores", lambda s: _floor_share(s["positive_score"], high_percent)).alias("high"),
                      F.size("scores").alias("n")))
    # All anchors have the same number of windows; those without a positive admit no score.
    padded = {c: F.concat(c, F.array_repeat(F.lit(value), F.lit(positives) - F.col("n")))
              for c, value in (("low", _FAR), ("high", -_FAR))}
    windows = anchors.join(bounds, "id").withColumns(padded).drop("n")
    found = best_in_windows(windows, blocks, zones, negatives, same_label=False)
    return found.join(liked, ["id", "window"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
