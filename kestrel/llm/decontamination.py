"""Benchmark passages in training text, found by a broadcast hash set of word windows.

Every run of ten words of a benchmark item is a window, and whatever ten words a document repeats
hold five that start at a multiple of five.  So the hashes of all five-word parts of the windows are
broadcast, and each document probes them with every fifth of its own.  Where one is known, the words
around it are compared with the windows themselves.  Only such hits are shuffled.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.store import saved
from kestrel.sources.tables import read_table

WINDOW_WORDS = 10
#: Size of the windows that are broadcast at once; a larger benchmark takes several scans.
BROADCAST_BYTES = 64 << 20

#: What separates words: ASCII characters other than digits and letters, A-Z being lowered first.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words(text: Column) -> Column:
    """The words of a text, with the letters A-Z in lower case; none for NULL."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, _BETWEEN), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 size: int = WINDOW_WORDS) -> DataFrame:
    """The distinct ``window``s of all items, each with the ids (as text) of the ``items`` that hold it.

    A window is ``size`` consecutive words; an item of fewer words is one window.
    """
    texts = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words"))
    length = F.least(F.size("words"), F.lit(size))
    windows = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.slice("words", i, length))
    return (texts.filter(F.size("words") > 0).select("item", F.explode(windows).alias("window"))
            .groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items")))


def _part_size(size: int) -> int:
    """The most words of which a window of ``size`` holds a part that starts at a multiple of them."""
    return (size + 1) // 2


def _part_hashes(windows: DataFrame, sizes: list[int]) -> DataFrame:
    """The distinct hashes of all parts of the windows."""
    def hashes(size: int) -> DataFrame:
        part = _part_size(size)
        starts = F.sequence(F.lit(1), F.lit(size - part + 1))
        return windows.filter(F.size("window") == size).select(F.explode(F.transform(
            starts, lambda i: F.xxhash64(F.lit(size), F.slice("window", i, part)))).alias("hash"))

    return reduce(DataFrame.union, map(hashes, sizes)).distinct()


def _candidates(texts: DataFrame, hashes: DataFrame, sizes: list[int]) -> DataFrame:
    """A row per text with ``size`` 0, and one for each of its parts that a window may hold.

    ``near`` has the words of all windows around the part, from word number ``start`` on.
    """
    def parts(size: int) -> Column:
        part = _part_size(size)
        starts = F.sequence(F.lit(1), F.size("words") - part + 1, F.lit(part))
        each = F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.lit(size).alias("size"), F.lit(part).alias("part"),
            F.xxhash64(F.lit(size), F.slice("words", i, part)).alias("hash")))
        return F.when(F.size("words") >= part, each).otherwise(F.array().cast(each_type))

    each_type = "array<struct<at:int,size:int,part:int,hash:bigint>>"
    text_itself = F.array(F.struct(*[F.lit(0).alias(c) for c in ("at", "size", "part")],
                                   F.lit(None).cast("bigint").alias("hash")))
    # No list is empty; a plain explode would make Spark build the lists once more to check that.
    places = (texts.withColumn("places", F.concat(text_itself, *map(parts, sizes)))
              .select("id", "text_hash", "words", F.explode_outer("places").alias("place"))
              .select("id", "text_hash", "words", "place.*"))
    start = F.greatest(F.col("at") + F.col("part") - F.col("size"), F.lit(1))
    return (places.join(F.broadcast(hashes.withColumn("known", F.lit(True))), "hash", "left")
            .filter((F.col("size") == 0) | F.col("known"))
            .select("id", "text_hash", "size", F.when(F.col("size") == 0, F.size("words")).alias("n_words"),
                    start.alias("start"),
                    F.when(F.col("size") > 0, F.slice("words", start, F.col("at") + F.col("size") - start)).alias("near")))


def _hits(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """``first`` and last word of each place where a window occurs, with its ``items``."""
    each = F.transform(F.sequence(F.lit(1), F.size("near") - F.col("size") + 1), lambda i: F.struct(
        (F.col("start") + i - 1).alias("first"), F.slice("near", i, F.col("size")).alias("window")))
    around = (candidates.filter((F.col("size") > 0) & (F.size("near") >= F.col("size")))
              .withColumn("places", each).select("id", "text_hash", "size", F.explode_outer("places").alias("place"))
              .select("id", "text_hash", "size", "place.*"))
    return around.join(F.broadcast(windows), "window").select(
        "id", "text_hash", "first", (F.col("first") + F.col("size") - 1).alias("last"), "items")


def _merged(places: Column) -> Column:
    """``(first, last)`` pairs in order, with those that overlap or touch in one."""
    def add(spans: Column, place: Column) -> Column:
        end = F.try_element_at(spans, F.lit(-1))
        longer = F.struct(end["first"].alias("first"), F.greatest(end["last"], place["last"]).alias("last"))
        return F.when(place["first"] <= end["last"] + 1,
                      F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(longer))
                      ).otherwise(F.concat(spans, F.array(place)))

    return F.aggregate(F.array_sort(places), F.array().cast("array<struct<first:int,last:int>>"), add)


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where each document repeats ten words of a benchmark item, or all of a shorter one.

    Returns one row per row of ``docs``: the id, ``text_hash``, ``n_words``, ``spans`` (first and
    last word of each repeated passage, counted from 1, none touching another) and ``items`` (the
    ids of the items met, as text and in order).

    Words are runs of ASCII letters and digits and of all characters beyond ASCII; the letters A-Z
    count as lower case.  A NULL text has none.  Items that share an id count as one; passages of
    items without an id are found, but not listed.  Other columns are not read, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        words(F.col(text_col)).alias("words"))
    windows = saved(item_windows(items, item_col, item_text_col), "windows")
    lengths = lambda texts: F.aggregate(texts, F.lit(0), lambda n, t: n + F.octet_length(t) + 16)
    size = windows.agg(F.sum(lengths("window") + lengths("items"))).first()[0] or 0
    sizes = sorted(row[0] for row in windows.select(F.size("window")).distinct().collect())
    blocks = size // BROADCAST_BYTES + 1
    found, hits = [], []
    for i in range(blocks if sizes else 0):
        block = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i)
        found.append(saved(_candidates(texts, _part_hashes(block, sizes), sizes), "candidates"))
        hits.append(_hits(found[-1], block))
    if not sizes:
        return texts.select(F.col("id").alias(id_col), "text_hash", F.size("words").alias("n_words"),
                            F.array().cast("array<struct<first:int,last:int>>").alias("spans"),
                            F.array().cast("array<string>").alias("items"))
    passages = (reduce(DataFrame.union, hits).groupBy(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash"))
                .agg(_merged(F.collect_set(F.struct("first", "last"))).alias("spans"),
                     F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    none = lambda column: F.array().cast(passages.schema[column].dataType)
    return (found[0].filter("size = 0").select("id", "text_hash", "n_words")
            .join(passages, F.equal_null("id", "found_id") & (F.col("text_hash") == F.col("found_hash")), "left")
            .select(F.col("id").alias(id_col), "text_hash", "n_words",
                    *[F.coalesce(column, none(column)).alias(column) for column in ("spans", "items")]))


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` and what follows each of them up to the next word."""
    pieces = F.split(text, f"(?<!{_WORD})(?={_WORD})")
    before = F.when(text.rlike(f"^{_WORD}"), 1).otherwise(0)
    return F.array_join(F.filter(pieces, lambda piece, i: ~F.exists(
        spans, lambda span: (i + before).between(span["first"], span["last"]))), "")


def remove_passages(docs: DataFrame, items: DataFrame, whole_documents: bool = False, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the passages that :func:`find_passages` finds, or without the documents that hold one."""
    found = (find_passages(docs, items, id_col, text_col, item_col, item_text_col).filter(F.size("spans") > 0)
             .select(F.struct(F.col(id_col).alias("id"), F.col("text_hash").alias("hash"), "spans").alias("_passages"))
             .distinct())
    same = (F.equal_null(docs[id_col], F.col("_passages.id"))
            & (F.xxhash64(docs[text_col]) == F.col("_passages.hash")))
    if whole_documents:
        return docs.join(found, same, "left_anti")
    cleaned = F.when(F.col("_passages").isNull(), docs[text_col]).otherwise(
        _without(docs[text_col], F.col("_passages.spans")))
    return docs.join(found, same, "left").select(
        *[(cleaned if c == text_col else docs[c]).alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document repeat a benchmark item, and a digest of the items' ids."""
    found = find_passages(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
