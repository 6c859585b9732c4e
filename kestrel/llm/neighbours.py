"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample; every row is then sent to its leaf in each tree.  A
query visits the leaves of all trees in one common order of distance, and the rows found there
are ranked by their exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.store import saved
from kestrel.llm.vectors import every_nth, matrix, ranked, usable_vectors
from kestrel.sources.tables import read_table

TREES = 8
#: Rows in a leaf, on average; the depth of the trees follows from the number of rows.
LEAF_ROWS = 1000
#: Rows that the trees are grown on, and rows among them that test how many leaves to visit.
SAMPLE_ROWS, TEST_ROWS = 20_000, 400
#: Share of the nearest neighbours within the sample that the visited leaves must hold.
RECALL = 0.96
#: Vectors that are compared with all leaves, or with the whole sample, at once.
BLOCK_ROWS = 128


class Forest:
    """Trees of hyperplanes; node 1 is a tree's root, and node n has children 2n and 2n + 1."""

    def __init__(self, sample: np.ndarray, depth: int, k: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth = depth
        self.planes = np.zeros((TREES, 1 << depth, sample.shape[1]))
        self.offsets = np.zeros((TREES, 1 << depth))
        for tree in range(TREES):
            at = np.ones(len(sample), np.int64)
            for node in range(1, 1 << depth):
                rows = np.flatnonzero(at == node)
                plane = rng.normal(size=sample.shape[1])
                plane /= np.linalg.norm(plane)
                side = sample[rows] @ plane
                offset = np.median(side) if len(rows) else 0.0
                self.planes[tree, node], self.offsets[tree, node] = plane, offset
                at[rows] = 2 * node + (side > offset)
        self.visits = self._enough_visits(sample, k, rng)

    def distances(self, units: np.ndarray) -> np.ndarray:
        """How far each vector is from the leaves: a row per vector, a column per leaf of each
        tree.  It is the sum of squared distances to the planes that separate the two, so it
        is 0 for the vector's own leaves and grows along every path, as a queue needs it."""
        parts = []
        for planes, offsets in zip(self.planes, self.offsets):
            far = np.zeros((len(units), 1))
            for level in range(self.depth):
                nodes = slice(1 << level, 2 << level)
                side = units @ planes[nodes].T - offsets[nodes]
                far = np.stack((far + np.maximum(side, 0) ** 2, far + np.minimum(side, 0) ** 2),
                               axis=2).reshape(len(units), -1)
                own = np.stack((side > 0, side <= 0), axis=2).reshape(len(units), -1)
                far[own & (far == 0)] = 1e-300  # on the plane, and by rule on its other side
            parts.append(far)
        return np.concatenate(parts, axis=1)

    def leaves(self, units: np.ndarray) -> np.ndarray:
        """Each vector's own leaf in every tree, found by going down the tree."""
        found = np.empty((len(units), TREES), np.int64)
        for rows in _blocks(len(units)):
            for tree in range(TREES):
                at = np.ones(len(units[rows]), np.int64)
                for _ in range(self.depth):
                    side = np.einsum("ij,ij->i", units[rows], self.planes[tree, at]) - self.offsets[tree, at]
                    at = 2 * at + (side > 0)
                found[rows, tree] = at + ((tree - 1) << self.depth)
        return found

    def nearest_leaves(self, units: np.ndarray) -> np.ndarray:
        """The leaves that a priority queue shared by all trees would yield first."""
        found = np.empty((len(units), min(self.visits, TREES << self.depth)), np.int64)
        for rows in _blocks(len(units)):
            found[rows] = np.argsort(self.distances(units[rows]), axis=1, kind="stable")[:, :self.visits]
        return found

    def _enough_visits(self, sample: np.ndarray, k: int, rng: np.random.Generator) -> int:
        """The number of leaves within which sample rows find enough of their neighbours."""
        if len(sample) < 2:
            return TREES << self.depth
        tests = rng.permutation(len(sample))[:TEST_ROWS]
        own, first = self.leaves(sample), []
        for rows in _blocks(len(tests)):
            part = tests[rows]
            cosines = sample[part] @ sample.T
            cosines[np.arange(len(part)), part] = -np.inf
            near = np.argsort(-cosines, axis=1)[:, :min(k, len(sample) - 1)]
            order = np.argsort(np.argsort(self.distances(sample[part]), axis=1, kind="stable"), axis=1)
            first += [order[i][own[near[i]]].min(axis=1) for i in range(len(part))]
        return int(np.quantile(np.stack(first), RECALL, method="higher")) + 1


def _blocks(n: int) -> list[slice]:
    """Slices of ``n`` rows, small enough to hold a number for every leaf beside each row."""
    return [slice(first, first + BLOCK_ROWS) for first in range(0, n, BLOCK_ROWS)]


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rank_leaf(k: int):
    """A function that finds the best rows of one leaf for each query that visits it."""

    def rank(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"])
            norms = np.linalg.norm(vectors, axis=1)
            for first in range(0, len(queries), 1024):
                part = queries.iloc[first:first + 1024]
                targets = matrix(part["vector"])
                near = (targets @ vectors.T) / norms / np.linalg.norm(targets, axis=1)[:, None]
                near[part["id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
                least = -np.partition(-near, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                for i, query in enumerate(part["id"]):
                    # Sums in a fixed order give equal vectors equal scores in every leaf.
                    close = np.flatnonzero((near[i] >= least[i] - 1e-9) & (near[i] > -np.inf))
                    exact = ((vectors[close] * targets[i]).sum(axis=1)
                             / (np.linalg.norm(targets[i]) * norms[close]))
                    best = np.lexsort((ids[close], -exact))[:k]
                    found.append((np.full(len(best), query), ids[close][best], exact[best]))
        query_id, vec_id, score = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})

    return rank


def nearest_neighbours(table: DataFrame, every: int = 50, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows, by cosine, for each row whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact cosine of the
    original vectors; ties go to the smaller id.  Rows whose vector is NULL, zero, of another
    length than most, or has a NULL or non-finite component take no part.  An id counts
    once, by its nearest vector.  Other columns are not read.
    """
    rows = usable_vectors(table, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    queries = every_nth(rows, every)
    # Of equal vectors only those with the smallest ids can be among the k nearest of any query.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    rows = saved(rows.withColumn("copy", F.row_number().over(copies))
                 .filter(F.col("copy") <= k + 1).drop("copy"), "vectors")
    total = rows.count()
    chosen = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < (1 << 30) * SAMPLE_ROWS / max(total, 1))
    sample = matrix(chosen.orderBy("id").limit(2 * SAMPLE_ROWS).toPandas()["vector"])
    depth = max(0, round(math.log2(min(max(total, 1) / LEAF_ROWS, SAMPLE_ROWS / 20))))
    # At most one plane for every ten rows of the sample.
    forest = table.sparkSession.sparkContext.broadcast(
        Forest(_units(sample), depth, k) if len(sample) else None)

    def place(leaves):
        def run(batches):
            for batch in batches:
                if len(batch):
                    yield batch.assign(leaf=list(leaves(forest.value, _units(matrix(batch["vector"])))))
        return run

    kind = "id long, vector array<double>, leaf array<long>"
    # A query visits hundreds of leaves: its vector is repeated for them outside Python's memory.
    placed, visits = (part.mapInPandas(place(leaves), kind).withColumn("leaf", F.explode("leaf"))
                      for part, leaves in ((rows, Forest.leaves), (queries, Forest.nearest_leaves)))
    found = (placed.groupBy("leaf").cogroup(visits.groupBy("leaf"))
             .applyInPandas(_rank_leaf(k), "query_id long, vec_id long, score double"))
    return ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)


def embedding_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five nearest embeddings for every fiftieth id."""
    return nearest_neighbours(read_table(spark, table_dir, "embeddings"))
