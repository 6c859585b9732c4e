"""Exact search for the highest inner products by MaxScore.

Every dimension is a term with a posting for each row.  For each query, bounds on what a term
can add split the terms in two.  Those that could not even together lift a row into the result
are not traversed; they are looked up for the rows that the other terms leave competitive.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.store import saved
from kestrel.llm.vectors import every_nth, matrix, ranked, usable_vectors
from kestrel.sources.tables import read_table

#: Rows in a shard and queries in a block, on average.
SHARD_ROWS, BLOCK_QUERIES = 16_384, 4096
#: Terms looked up between two rounds of dropping rows.
_PROBES = 4


def top_rows(postings: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int,
             bounds: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows of a shard, ties by the smaller id.

    ``postings`` has a row per term and a column per row of the shard, all integers;
    ``bounds`` are each term's lowest and highest entry.  The row with id ``own`` is left out.
    """
    ends = np.stack(bounds) * query
    low, reach = ends.min(axis=0), np.ptp(ends, axis=0)
    terms = np.argsort(-reach, kind="stable")
    # What the terms from each place on can add to the sum of their lowest contributions.
    rest = np.append(np.cumsum(reach[terms][::-1])[::-1], 0)
    base = low.sum()

    def added(chosen: np.ndarray, rows=slice(None)) -> np.ndarray:
        part = postings[chosen] if isinstance(rows, slice) else postings[np.ix_(chosen, rows)]
        return query[chosen] @ part - low[chosen].sum()

    # Rows that do well on the strongest terms set the score to beat.
    strong = max(1, len(terms) // 4)
    partial = added(terms[:strong])
    partial[ids == own] = -1
    first = np.argsort(-partial, kind="stable")[:8 * k]
    first = first[ids[first] != own]
    if len(first) < k:
        to_beat = 0
    else:
        to_beat = np.sort(partial[first] + added(terms[strong:], first))[-k]

    essential = min(len(terms), max(strong, int(np.searchsorted(-rest, -to_beat, side="right"))))
    partial += added(terms[strong:essential])
    rows = np.flatnonzero((partial + rest[essential] >= to_beat) & (ids != own))
    partial = partial[rows]
    for i in range(essential, len(terms), _PROBES):
        partial = partial + added(terms[i:i + _PROBES], rows)
        competitive = partial + rest[min(i + _PROBES, len(terms))] >= to_beat
        rows, partial = rows[competitive], partial[competitive]
    best = np.lexsort((ids[rows], -partial))[:k]
    return ids[rows[best]], partial[best] + base


def _search_shard(k: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            ids, postings = rows["id"].to_numpy(), np.ascontiguousarray(matrix(rows["vector"]).T)
            targets = matrix(queries["vector"])
            if float(np.abs(postings).max()) * float(np.abs(targets).max()) * len(postings) < 2.0 ** 51:
                postings, targets = postings.astype(float), targets.astype(float)  # exact, and faster
            bounds = postings.min(axis=1), postings.max(axis=1)
            for own, query in zip(queries["id"], targets):
                best, scores = top_rows(postings, ids, query, own, k, bounds)
                found.append((np.full(len(best), own), best, scores))
        query_id, vec_id, score = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score}, dtype="int64")

    return search


def highest_products(table: DataFrame, every: int = 50, k: int = 5, scale: int = 256,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the highest inner product for each id divisible by ``every``.

    Components are turned into the integers ``floor(scale * x)``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` (long); ties go to the smaller id.  Rows whose
    vector is NULL, of another length than most, or has a NULL or non-finite component take
    no part.  Rows that repeat an id are found each by itself.  Other columns are not read.
    """
    rows = saved(usable_vectors(table, id_col, vector_col).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))))), "vectors")
    queries = every_nth(rows, every)
    shards, blocks = rows.count() // SHARD_ROWS + 1, queries.count() // BLOCK_QUERIES + 1
    number = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rows = rows.withColumn("shard", number(shards)).withColumn("block", each(blocks))
    queries = queries.withColumn("block", number(blocks)).withColumn("shard", each(shards))
    found = (rows.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
             .applyInPandas(_search_shard(k), "query_id long, vec_id long, score long"))
    return ranked(found, k)


def embedding_products(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five highest inner products of scaled embeddings for every fiftieth id."""
    return highest_products(read_table(spark, table_dir, "embeddings"))
