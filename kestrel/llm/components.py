"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.store import saved


#: A node's links are spread over at most so many groups.
_SPREAD = 64


def _with_lowest(links: DataFrame) -> DataFrame:
    """``links`` with ``low``, the smallest node among ``a`` and all that it links to."""
    links = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(_SPREAD)))
    lowest = (links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"), F.collect_set("part").alias("parts"))
              .select("a", "low", F.explode("parts").alias("part")))
    return links.join(lowest, ["a", "part"])


def _finished(links: DataFrame) -> bool:
    """Whether every node ``a`` has one link, to a ``b`` that has none itself."""
    ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                   F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = links.select(F.inline(ends)).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.filter("up + down > 1").isEmpty()


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a``, ``b``, any orderable type) to its root.

    Returns ``node``, ``root`` with the smallest node of the component as root; nodes that
    only link to themselves are absent.  Large-star and small-star steps alternate until
    every node is linked to its root alone.  Each step hands every node's smallest neighbour
    to its links.  The links of a hub are split into groups for that, and never gathered in one place.
    """
    links = saved(links.filter("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    ends = F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                   F.struct("a", F.col("low").alias("b")))
    while not _finished(links):
        large = (_with_lowest(_both_ways(links)).filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = saved(_with_lowest(large).select(F.inline(ends)).filter("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
