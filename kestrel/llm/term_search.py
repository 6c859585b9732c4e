"""Ranked lexical search, term at a time with a limited set of accumulators.

A query's terms are taken from the rarest on, and each adds to the partial scores (the
accumulators) of the documents that hold it.  Once the terms that are left can't together lift
a new document to the ``k``-th partial score, no accumulator is created any more; those that
exist are updated to the end, so their scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.store import saved
from kestrel.llm.words import lower, span_hashes, spans, texts
from kestrel.sources.tables import read_table

#: Query terms, with repeats, that are sent to every task at once; more queries take more blocks.
BLOCK_TERMS = 1_000_000
#: Postings that a task searches at once.
SHARD_POSTINGS = 4_000_000

_IN_TERM = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _IN_TERM[_first:_last + 1] = True


def term_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each term of a text given as UTF-8 bytes, in order.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; the letters
    A-Z count as lower case.
    """
    starts, ends = spans(_IN_TERM[text])
    return span_hashes(lower(text), starts, ends).view(np.int64)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [np.unique(term_hashes(text)) for text in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item"), pa.array(terms, pa.list_(pa.int64()))], ["item", "terms"])


def _index(vocabulary: np.ndarray):
    """A function that notes which terms of the sorted ``vocabulary`` each document holds."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in texts(batch.column("text")):
                hashes = term_hashes(text)
                place = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
                held, times = np.unique(place[vocabulary[place] == hashes], return_counts=True)
                lengths.append(len(hashes))
                terms.append(held.astype(np.int32))
                counts.append(times.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["id", "n_terms", "terms", "counts"])

    return note


def best_documents(postings: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int,
                   to_beat: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best documents of a shard, ties by the smaller id.

    ``postings`` has for each query term, from the rarest on, the rows that hold it and what it
    adds to their scores.  Documents below ``to_beat`` or without a score may be left out.
    """
    scores = np.zeros(len(ids), np.int64)
    most = [int(added.max(initial=0)) for _, added in postings]
    rest = np.append(np.cumsum(most[::-1])[::-1], 0).astype(np.int64)
    creating = True
    for i, (rows, added) in enumerate(postings):
        if not creating:
            held = scores[rows] > 0
            rows, added = rows[held], added[held]
        scores[rows] += added
        if creating and rest[i + 1] < max(to_beat, scores.max(initial=0)):
            if len(scores) >= k:
                to_beat = max(to_beat, int(np.partition(scores, -k)[-k]))
            creating = rest[i + 1] >= to_beat
    rows = np.flatnonzero((scores > 0) & (scores >= to_beat))
    best = rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
    return ids[best], scores[best]


def _search(queries: list[np.ndarray], names: pa.Array, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """A function that finds the best documents of a task's rows for every query.

    ``queries`` are places in the vocabulary, from the rarest term on.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for shard in _shards(batches):
            terms = shard.column("terms").combine_chunks()
            term, times = terms.flatten().to_numpy(), shard.column("counts").combine_chunks().flatten().to_numpy()
            row = np.repeat(np.arange(len(shard)), terms.value_lengths().to_numpy())
            length = 10 + 90 * shard.column("n_terms").to_numpy() * n_docs // n_terms
            times = times.astype(np.int64)
            added = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[row]))
            order = np.argsort(term, kind="stable")
            row, added = row[order], added[order]
            ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
            ids = shard.column("id").to_numpy()
            for q, query in enumerate(queries):
                postings = [(row[ends[t]:ends[t + 1]], added[ends[t]:ends[t + 1]]) for t in query]
                known, scores = best[q]
                more, new = best_documents(postings, ids, k, int(scores[-1]) if len(scores) == k else 0)
                known, scores = np.append(known, more), np.append(scores, new)
                first = np.lexsort((known, -scores))[:k]
                best[q] = known[first], scores[first]
        found = np.repeat(np.arange(len(queries)), [len(known) for known, _ in best])
        if len(found):
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(found)), *[pa.array(np.concatenate(part)) for part in zip(*best)]],
                ["item", "id", "score"])

    return search


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch.column("terms").flatten())
        if postings >= SHARD_POSTINGS:
            yield pa.Table.from_batches(held)
            held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search_block(rows: DataFrame, queries: pa.Table, item_type: str, k: int) -> DataFrame:
    """The best documents for one block of queries; each task returns at most ``k`` a query."""
    terms = queries.column("terms").combine_chunks()
    vocabulary = np.unique(terms.flatten().to_numpy())
    index = saved(rows.mapInArrow(
        _index(vocabulary), "id long, n_terms long, terms array<int>, counts array<int>"), "postings")
    n_docs, n_terms = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    holders = np.zeros(len(vocabulary), np.int64)
    holders[held["term"]] = held["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()],
                       np.int64)
    places = np.split(np.searchsorted(vocabulary, terms.flatten().to_numpy()),
                      np.cumsum(terms.value_lengths().to_numpy())[:-1])
    rarest_first = [place[np.argsort(holders[place], kind="stable")] for place in places]
    names = queries.column("item").combine_chunks()
    return saved(index.filter("id is not null and size(terms) > 0")
                 .mapInArrow(_search(rarest_first, names, weights, n_docs, max(n_terms, 1), k),
                             f"item {item_type}, id long, score long"), "found")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for the text of each item.

    A term that ``df`` of ``N`` documents hold weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``; it
    adds more the more often a document repeats it, with falling returns, and less in documents
    longer than most.  All scores are integers.  Returns ``item_id``, ``rank`` from 1, ``doc_id``
    and ``score`` of documents that score above 0, ties by the smaller id.

    Rows that share an item id are one item with the terms of all; an item without terms finds
    nothing.  Documents without terms count for nothing; those without an id count in the
    statistics but are not found.  Rows that repeat an id are found each by itself.  Other
    columns are not read, whatever their names.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    item_type = asked.schema["item"].dataType.simpleString()
    terms = asked.mapInArrow(_item_terms, f"item {item_type}, terms array<bigint>")
    queries = saved(terms.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms"))
                    .filter(F.size("terms") > 0), "queries")
    blocks = (queries.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS + 1
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    parts = (queries.filter(block == i).toArrow() for i in range(blocks))
    found = [_search_block(rows, part, item_type, k) for part in parts if len(part)]
    if not found:
        return docs.sparkSession.createDataFrame(
            [], f"`{item_col}` {item_type}, rank int, `{id_col}` long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))


def benchmark_rankings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten documents that each benchmark item is most likely to have come from."""
    return rank_documents(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
