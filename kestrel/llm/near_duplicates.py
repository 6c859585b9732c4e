"""Near-duplicate documents by min-max hashing of word shingles.

Every distinct shingle set is hashed under a number of permutations, of which both the
smallest and the largest value are kept: two signature entries for one evaluation.  Bands of
the signature put similar sets in common buckets; links are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.store import saved
from kestrel.llm.words import lower, mix, span_hashes, spans, texts
from kestrel.sources.tables import read_table

SHINGLE_WORDS = 5
#: Bands of six entries, that is the smallest and largest value of three permutations.
#: A pair of similarity 0.85 misses all of them once in three million times, one of 0.8 once
#: in sixteen thousand.
BANDS, BAND_PERMUTATIONS = 32, 3
#: Sets and shingles that a block of a cluster holds on average; two blocks meet in a task.
BLOCK_SETS, BLOCK_SHINGLES = 500, 500_000
#: Shingles compared at once.
_COLUMNS = 2048

_RANDOM = np.random.default_rng(20_112)
_FACTORS = _RANDOM.integers(1, 1 << 63, (BANDS * BAND_PERMUTATIONS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(1, 1 << 63, (BANDS * BAND_PERMUTATIONS, 1), np.uint64)


def shingle_hashes(text: np.ndarray, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text given as UTF-8 bytes.

    Letters A-Z count as lower case; words are separated by any run of the characters space
    and U+0009 to U+000D.  A text of fewer than ``words`` words is one shingle, one without
    words has none.
    """
    text = lower(text)
    blank = (text == 32) | ((text >= 9) & (text <= 13))
    text[blank] = 32
    text = text[~blank | ~np.concatenate(([True], blank[:-1]))]
    starts, ends = spans(text != 32)
    if not len(starts):
        return np.empty(0, np.uint64)
    words = min(words, len(starts))
    return np.unique(span_hashes(text, starts[:len(starts) - words + 1], ends[words - 1:]))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the min-max signature of a non-empty shingle set."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(_FACTORS), np.uint64)
    for i in range(0, len(hashes), 4096):
        values = hashes[i:i + 4096] * _FACTORS + _OFFSETS
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    keys = np.arange(BANDS, dtype=np.uint64)
    for entry in (*low.reshape(-1, BANDS), *high.reshape(-1, BANDS)):
        keys = mix(keys ^ entry)
    return keys


def _set_id(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes, digest_size=16).digest()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, bands = [], [], []
        for text in texts(batch.column("text")):
            hashes = shingle_hashes(text)
            sizes.append(len(hashes))
            sets.append(_set_id(hashes) if len(hashes) else None)
            bands.append(band_keys(hashes).view(np.int64) if len(hashes) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_id", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in texts(batch.column("text")):
            hashes = shingle_hashes(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(hashes)], pa.binary()),
                 pa.array([hashes.view(np.int64)], pa.list_(pa.int64()))], ["set_id", "hashes"])


def _similar_in_block(similarity: Fraction):
    """A function that links the similar sets of one block by their exact common counts."""

    def link(block: pa.Table) -> pa.Table:
        ids = np.array(block.column("set_id").to_pylist(), object)
        hashes = block.column("hashes").combine_chunks()
        sizes = hashes.value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, column, holders = np.unique(hashes.flatten().to_numpy(), return_inverse=True,
                                       return_counts=True)
        shared = holders > 1
        owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for first in range(0, int(shared.sum()), _COLUMNS):
            part = slice(*np.searchsorted(column, (first, first + _COLUMNS)))
            holds = np.zeros((len(ids), _COLUMNS), np.float32)
            holds[owner[part], column[part] - first] = 1
            common += holds @ holds.T
        union = sizes[:, None] + sizes[None, :] - common
        alike = similarity.denominator * common.astype(np.float64) >= similarity.numerator * union
        # The sets with the most links come first, so that they stand for their group.
        order = np.lexsort((ids, -alike.sum(axis=1)))
        ids, alike = ids[order], alike[np.ix_(order, order)]
        # Each set takes the lowest row number within reach, until nothing changes: one link
        # a set then says what all pairs would.
        root = np.arange(len(ids))
        while True:
            lower = np.where(alike, root[None, :], len(ids)).min(axis=1, initial=len(ids))
            lower = np.minimum(root, lower)
            if (lower == root).all():
                break
            root = lower[lower]
        linked = root != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[linked], pa.binary()),
                         "b": pa.array(ids[root[linked]], pa.binary())})

    return link


def _clusters(entries: DataFrame) -> DataFrame:
    """Sets that share a band key, directly or through others; all others are left out.

    ``entries`` has a row per ``set_id`` and band ``key``; the result has ``set_id`` and
    ``cluster``.  Each set is tied to one set of its bucket, never to all of them.
    """
    hubs = entries.groupBy("key").agg(F.min("set_id").alias("b"), F.count("*").alias("n"))
    near = (entries.join(hubs.filter("n > 1"), "key")
            .select(F.col("set_id").alias("a"), "b").distinct())
    roots = connected_components(near)
    return saved(roots.union(roots.select("root", "root").distinct()).toDF("set_id", "cluster"),
                 "clusters")


def _blocks(sets: Column, shingles: Column) -> Column:
    """How many blocks hold so many sets and shingles."""
    return F.ceil(F.greatest(sets / F.lit(BLOCK_SETS), shingles / F.lit(BLOCK_SHINGLES)))


def _compared(blocks: DataFrame, full: DataFrame, similarity: Fraction) -> DataFrame:
    """Links within each block (``cluster``, ``x``, ``y``) of sets."""
    found = (blocks.join(full, "set_id").groupBy("cluster", "x", "y")
             .applyInArrow(_similar_in_block(similarity), "a binary, b binary"))
    return saved(found.filter("a <> b"), "links")


def _links(clusters: DataFrame, sets: DataFrame, full: DataFrame, similarity: Fraction) -> DataFrame:
    """Links between similar sets; chains of them connect what chains of all pairs would.

    The sets of a cluster are dealt into blocks, each compared in one task.  One set then
    stands for each group found, and these are dealt and compared again, until they fit one
    block or hardly any are alike.  That joins a group of near copies in work that grows
    with its size.  What may still be linked across groups is compared at the end.
    """
    members = saved(clusters.join(sets.select("set_id", "n_shingles"), "set_id"), "members")
    large, links, left, n_left = None, None, members, members.count()
    while True:
        sizes = saved(left.groupBy("cluster").agg(
            _blocks(F.count("*"), F.sum("n_shingles")).alias("blocks")), "sizes")
        dealt = (left.join(sizes, "cluster").withColumn("x", F.pmod(F.xxhash64("set_id"), "blocks"))
                 .select("set_id", "cluster", "x", F.lit(0).alias("y")))
        found = _compared(dealt, full, similarity)
        links = found if links is None else links.union(found)
        several = sizes.filter("blocks > 1")
        large = several if large is None else large
        left = saved(left.join(several, "cluster", "left_semi")
                     .join(found.select(F.col("a").alias("set_id")), "set_id", "left_anti"), "left")
        before, n_left = n_left, left.count()
        if n_left == 0 or 2 * n_left > before:
            break
    if large.isEmpty():
        return links
    unfinished = members.join(large, "cluster", "left_semi").join(sets.select("set_id", "bands"), "set_id")
    return links.union(_links_across(unfinished, full, links, similarity))


def _links_across(sets: DataFrame, full: DataFrame, links: DataFrame, similarity: Fraction) -> DataFrame:
    """Links between sets that share a band key but that ``links`` do not connect yet.

    In each cluster of such sets, those of its largest group are compared with the others,
    never among themselves.
    """
    roots = connected_components(links).withColumnRenamed("node", "set_id")
    grouped = saved(sets.join(roots, "set_id", "left")
                    .withColumn("root", F.coalesce("root", "set_id")), "grouped")
    entries = grouped.select("set_id", "root", F.explode("bands").alias("key"))
    mixed = entries.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    members = saved(grouped.drop("bands").join(entries.join(mixed, "key", "left_semi"), "set_id", "left_semi"), "members")
    groups = members.groupBy("cluster", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    sizes = (groups.groupBy("cluster")
             .agg(F.max(F.struct("n", "s", "root")).alias("top"), F.sum("n").alias("n"), F.sum("s").alias("s"))
             .select("cluster", F.col("top.root").alias("top"), _blocks(F.col("top.n"), F.col("top.s")).alias("top_blocks"),
                     _blocks(F.col("n") - F.col("top.n"), F.col("s") - F.col("top.s")).alias("blocks")))
    # Blocks of the others are numbered from 0, those of the largest group follow.
    in_top = F.col("root") == F.col("top")
    number = F.when(in_top, F.col("blocks") + F.pmod(F.xxhash64("set_id"), "top_blocks")) \
        .otherwise(F.pmod(F.xxhash64("set_id"), "blocks"))
    last = F.when(in_top, F.col("blocks")).otherwise(F.col("blocks") + F.col("top_blocks")) - 1
    met = F.filter(F.sequence(F.lit(0).cast("long"), last), lambda k: k != F.col("own"))
    dealt = (members.join(sizes, "cluster").withColumn("own", number)
             .select("set_id", "cluster", "own", F.explode(met).alias("other"))
             .select("set_id", "cluster", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))
    return _compared(dealt, full, similarity)


def near_duplicates(docs: DataFrame, similarity: str = "0.85", id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of
    at least ``similarity``; a group is what chains of links connect.  Returns one row per row
    of ``docs``: the id, ``n_shingles`` (long), ``component_id`` (the group's smallest id) and
    ``kept`` (true for the document that bears it).

    A NULL or blank text has no shingles and is alone in its group.  Rows that repeat an id
    are compared by their own texts and are kept or not by that id; a NULL id is never kept,
    unless it is alone.  Other columns of ``docs`` are not read, whatever their names.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    sketches = saved(rows.mapInArrow(
        _sketch, f"id {id_type}, n_shingles long, set_id binary, bands array<bigint>"), "sketches")
    sets = saved(sketches.filter("set_id is not null").groupBy("set_id")
                 .agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                      F.min("bands").alias("bands")), "sets")
    clusters = _clusters(sets.select("set_id", F.explode("bands").alias("key")))
    wanted = sets.join(clusters, "set_id", "left_semi").select(F.col("first_id").alias("id"))
    full = saved(rows.join(wanted, "id", "left_semi").select("text")
                 .mapInArrow(_full_sets, "set_id binary, hashes array<bigint>"), "full-sets")
    roots = connected_components(_links(clusters, sets, full, Fraction(similarity)))

    grouped = (sets.select("set_id", "first_id")
               .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = saved(grouped.join(smallest, "root").select("set_id", "component_id"), "components")
    component = F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (sketches.drop("bands").join(components, "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.equal_null("id", component).alias("kept")))


def document_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicates(read_table(spark, table_dir, "documents"))
