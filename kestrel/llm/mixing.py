"""Mixing sources to target weights, with exact shares for every output shard.

Each source's documents are dealt into blocks by a hash, which is also their order.  How many
blocks a source gives follows from its target.  All block draws are then halved again and
again at random until each output shard has its share; shards take their blocks one after
another from each source, so no two get the same draw, and shuffle them locally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.store import saved
from kestrel.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks per source are 2 ** BLOCK_BITS, shards that they are dealt to 2 ** SHARD_BITS.
BLOCK_BITS, SHARD_BITS = 8, 4
_BLOCKS = 1 << BLOCK_BITS


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _place(id_col: Column, seed: int) -> Column:
    """A document's place in the random order of its source, from 0 up to 2**63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    The sources, by code point with NULL last, bear ``weights`` in turn, over and over, and
    divide ``share`` times the sum of all sizes by them.  No target exceeds ``most`` times
    the source's size; what a source can't take goes to the others by weight.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.row_number().over(in_turn) - 1, F.lit(len(weights))) + 1).cast("int"))
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # With the sources that reach their limit first in front, `level` is the amount per unit
    # of weight if all before a source are at their limit.  Its highest value is the real one.
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (sizes.withColumn("weight", weight.cast("double"))
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("level", left / F.sum("weight").over(onward))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _cuts(sized: DataFrame, blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """How far each source is read: ``passes`` over all of it, then ``whole`` blocks more, the
    next block up to place ``cut``, and the document at place ``extra`` that best fills the rest."""
    targets = (targets.withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    so_far = Window.partitionBy("source").orderBy("block")
    read = blocks.withColumn("end", F.sum("size").over(so_far))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    whole = (read.join(targets, same(read, targets)).filter(read["end"] <= targets["rest"])
             .groupBy(targets["source"]).agg(F.max("block").alias("last"), F.max("end").alias("end")))
    cuts = (targets.join(whole, same(targets, whole), "left")
            .select(targets["*"], (F.coalesce("last", F.lit(-1)) + 1).alias("whole"),
                    F.coalesce("end", F.lit(0)).alias("end")))
    cuts = saved(cuts, "cuts")
    edge = (sized.join(cuts.drop("source_size"), same(sized, cuts)).filter(F.col("block") == F.col("whole"))
            .select(sized["source"], "place", "rest", "end",
                    F.sum("size").over(Window.partitionBy(sized["source"]).orderBy("place")).alias("more"))
            .filter(F.col("end") + F.col("more") <= F.col("rest"))
            .groupBy("source").agg(F.max("place").alias("cut"), F.max("more").alias("more")))
    cuts = (cuts.join(edge, same(cuts, edge), "left")
            .select(cuts["*"], F.coalesce("cut", F.shiftleft(F.col("whole").cast("long"), 63 - BLOCK_BITS) - 1).alias("cut"),
                    (F.col("rest") - F.col("end") - F.coalesce("more", F.lit(0))).alias("gap")))
    cuts = saved(cuts, "cuts")
    filler = (sized.join(cuts.drop("source_size"), same(sized, cuts))
              .filter((F.col("place") > F.col("cut")) & (F.col("size") < 2 * F.col("gap")))
              .groupBy(sized["source"])
              .agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")), "place"))["place"].alias("extra")))
    return cuts.join(filler, same(cuts, filler), "left").select(cuts["*"], "extra")


def _deal(cuts: DataFrame, seed: int) -> DataFrame:
    """Add ``shards``: the output shard of each block draw of a source, in order.

    The draws of all sources are split in two equal halves at random, each half again, and so
    on.  What a half gets of each source is then a multivariate hypergeometric draw from the
    exact quotas, and the shards' quotas add up to them.
    """
    draws = cuts.select("source", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("passes") * _BLOCKS + F.col("whole"))).alias("draw"))
    draws = draws.withColumn("shard", F.lit(0))
    for level in range(SHARD_BITS):
        node = Window.partitionBy("shard")
        shuffled = node.orderBy(F.xxhash64(F.lit(seed + level), "source", "draw"), "source", "draw")
        upper = 2 * F.row_number().over(shuffled) > F.count("*").over(node) + 1
        draws = draws.withColumn("shard", 2 * F.col("shard") + upper.cast("int"))
    dealt = draws.groupBy("source").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    return cuts.join(dealt, cuts["source"].eqNullSafe(dealt["source"])).select(cuts["*"], "shards")


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Sizes of the documents, and for each source its target and what to draw.

    See :func:`source_targets` for the weights.  The second table has a row per source, with
    at most ``most`` times ``2 ** BLOCK_BITS`` small integers in ``shards``.
    """
    place = _place(F.col(id_col), seed)
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size"), place.alias("place"))
                  .withColumn("block", F.shiftright("place", 63 - BLOCK_BITS)), "sizes")
    blocks = saved(sized.groupBy("source", "block").agg(F.sum("size").alias("size")), "blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most)
    return sized, saved(_deal(_cuts(sized, blocks, saved(targets, "targets")), seed), "mix")


def _draws(place: Column) -> Column:
    """The output shards that a document at ``place`` goes to, one entry for each time."""
    block = F.shiftright(place, 63 - BLOCK_BITS)
    drawn = lambda n: F.get("shards", n.cast("int"))
    full = F.transform(F.sequence(F.lit(1).cast("long"), F.greatest("passes", F.lit(1))),
                       lambda k: drawn((k - 1) * _BLOCKS + block))
    partial = F.when(place <= F.col("cut"), drawn(F.col("passes") * _BLOCKS + block)).when(
        place == F.col("extra"), drawn(F.col("passes") * _BLOCKS + F.col("whole")))
    return F.concat(F.when(F.col("passes") > 0, full).otherwise(F.array().cast("array<int>")),
                    F.when(partial.isNotNull(), F.array(partial)).otherwise(F.array().cast("array<int>")))


def mix_sources(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", source_col: str = "source",
                partition_words: int = 16_000_000, **plan) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is drawn, in shuffled shards.

    A shard of more than ``partition_words`` words is spread over several partitions at random.
    The other options are those of :func:`mixing_plan`.  The columns are those of ``docs``, whatever
    their names.  A NULL source is a source of its own.  A NULL or blank text has no words and
    goes along with its block.  Rows that share an id are drawn together.
    """
    _, mix = mixing_plan(docs, seed=seed, id_col=id_col, source_col=source_col, **plan)
    words = mix.agg(F.sum("target")).first()[0] or 0
    parts = int(words / partition_words / (1 << SHARD_BITS)) + 1
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("of"),
                       _place(F.col(id_col), seed).alias("place"))
    return (rows.join(mix, rows["of"].eqNullSafe(mix["source"]))
            .select("row", "place", F.posexplode(_draws(F.col("place"))).alias("time", "shard"))
            .withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "place", "time"), F.lit(parts)))
            .repartition(parts << SHARD_BITS, "shard", "part")
            .sortWithinPartitions("shard", "part", F.xxhash64("shard", "place", "time"))
            .select("row.*"))


def document_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sized, mix = mixing_plan(read_table(spark, table_dir, "documents"))
    return (sized.join(mix, sized["source"].eqNullSafe(mix["source"]))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    (F.size(_draws(F.col("place"))) * F.col("size")).alias("taken")))
