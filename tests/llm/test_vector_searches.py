"""Vector searches against brute force, with odd vectors among the rows."""

import tracemalloc

import numpy as np
import pytest

from kestrel.llm import max_score, neighbours


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    rows = dict(enumerate(rng.normal(size=(1500, 16))))
    for i in range(0, 300, 3):  # one very common vector
        rows[i] = rows[0]
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [None] * 16), (2150, [float("nan")] * 16), (2200, [1.0]),
           (2250, [float("inf")] * 16)]
    rows = [(i, v.tolist(), 0.5) for i, v in vectors.items()] + [(i, v, None) for i, v in odd]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double").repartition(5)


def _best(vectors, score, query, k=5):
    return sorted(((-score(vectors[query], v), i) for i, v in vectors.items() if i != query))[:k]


def test_highest_products_are_exact(table, vectors, monkeypatch):
    monkeypatch.setattr(max_score, "SHARD_ROWS", 400)
    monkeypatch.setattr(max_score, "BLOCK_QUERIES", 10)
    scaled = {i: np.floor(256 * v).astype(int) for i, v in vectors.items()} | {2050: np.zeros(16, int)}
    found = max_score.highest_products(table).orderBy("query_id", "rank").collect()
    expected = [(q, r + 1, i, -s) for q in sorted(scaled) if q % 50 == 0
                for r, (s, i) in enumerate(_best(scaled, lambda a, b: int(a @ b), q))]
    assert [tuple(row) for row in found] == expected


def test_neighbours_reach_the_recall_and_score_exactly(table, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 100)
    cosine = lambda a, b: float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))
    found = neighbours.nearest_neighbours(table).collect()
    assert len(found) == 30 * 5
    for row in found:
        assert row["score"] == pytest.approx(cosine(vectors[row["query_id"]], vectors[row["vec_id"]]), abs=1e-12)
    near = {(q, i) for q in range(0, 1500, 50) for _, i in _best(vectors, lambda a, b: round(cosine(a, b), 12), q)}
    assert len(near & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(near)


def test_few_and_no_rows(table):
    for search in (max_score.highest_products, neighbours.nearest_neighbours):
        assert search(table.filter("vec_id in (50, 51, 52)")).count() == 2
        assert search(table.limit(0)).count() == 0


def test_a_deep_forest_needs_little_memory():
    units = np.random.default_rng(3).normal(size=(6000, 8))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    tracemalloc.start()
    forest = neighbours.Forest(units, 10, 5)
    leaves = forest.leaves(units)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20  # a number for every vector and leaf takes 393 MB
    # Rows on a plane may round to either side of it, so distances tell more than leaf numbers.
    own = np.take_along_axis(forest.distances(units[:500]), leaves[:500], axis=1)
    assert own.max() < 1e-24
