"""Term search, benchmark passages and hard negatives against plain versions, with odd rows among them."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import decontamination, hard_negatives, term_search
from tests.llm.test_text_operators import prose

DOCS = "doc_id long, text string, window string, item string, id int, spans int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(11)
    found = [(i, prose(rng, rng.randint(11, 40))) for i in range(12)]
    return found + [(12, "Kor ban Übel"), (13, None), (14, "?!"), (15, found[0][1]), (16, "sole"), (None, prose(rng, 14))]


@pytest.fixture(scope="module")
def docs(items):
    rng = random.Random(12)
    texts = [None, "", " ,. ", "sole", "KOR-ban übel", "kor ban Übel x", "a" * 5000]
    for _ in range(60):
        own = prose(rng, rng.randint(0, 120)).split()
        for _ in range(rng.randint(0, 2)):
            passage = _words(rng.choice(items)[1])
            start = rng.randint(0, 8)
            at = rng.randint(0, len(own))
            own[at:at] = passage[start:start + rng.randint(5, 30)]
        texts.append(rng.choice([" ", " - ", "\n"]).join(own).title())
    texts += texts[-5:]
    return [(i, t, "mine", "mine", -1, -2) for i, t in enumerate(texts)] + [(None, texts[-1], "mine", "mine", -1, -2)]


@pytest.fixture(scope="module")
def tables(spark, docs, items):
    return (spark.createDataFrame(docs, DOCS).repartition(3),
            spark.createDataFrame(items, "item_id long, text string"))


def test_ranked_documents_match_a_full_scan(tables, docs, items, monkeypatch):
    monkeypatch.setattr(term_search, "BLOCK_TERMS", 60)
    monkeypatch.setattr(term_search, "SHARD_POSTINGS", 200)
    held = [(d[0], Counter(_words(d[1]))) for d in docs]
    n, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    expected = []
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 10 + 90 * sum(counts.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in set(_words(text)) if counts[t])
            if score and doc is not None:
                scores.append((-score, doc))
        expected += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10])]
    found = term_search.rank_documents(*tables).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def _passages(text, items):
    words, hit, met = _words(text), set(), set()
    for item, item_text in items:
        wanted = _words(item_text)
        size = min(10, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                met |= {str(item)} - {"None"}
    return len(words), hit, sorted(met)


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 5000])
def test_passages_match_a_full_scan(tables, docs, items, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    found = [(r["doc_id"], r["n_words"], {i - 1 for a, b in r["spans"] for i in range(a, b + 1)}, r["items"])
             for r in decontamination.find_passages(*tables).collect()]
    assert sorted(found, key=str) == sorted([(d[0], *_passages(d[1], items)) for d in docs], key=str)


def test_cleaned_documents_keep_all_other_words(tables, docs, items):
    cleaned = {r["doc_id"]: r for r in decontamination.remove_passages(*tables).collect()}
    whole = {r["doc_id"] for r in decontamination.remove_passages(*tables, whole_documents=True).collect()}
    assert len(cleaned) == len(docs)
    for doc, text, *_ in docs:
        _, hit, _ = _passages(text, items)
        assert _words(cleaned[doc]["text"]) == [w for i, w in enumerate(_words(text)) if i not in hit]
        assert (doc in whole) == (not hit)
        assert hit or cleaned[doc]["text"] == text


def test_no_items_or_documents(tables):
    docs, items = tables
    assert decontamination.find_passages(docs, items.limit(0)).filter("size(spans) > 0").count() == 0
    assert decontamination.find_passages(docs.limit(0), items).count() == 0
    assert term_search.rank_documents(docs, items.limit(0)).count() == 0
    assert term_search.rank_documents(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("clustered", [False, True])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "GROUP_BLOCKS", 3)
    monkeypatch.setattr(hard_negatives, "ZONE_BLOCKS", 4)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8)) * (3 if clustered else 0)
    rows = [(i, (centres[i % 6] + rng.normal(size=8)).tolist(), i % 4) for i in range(600)]
    rows += [(i, rows[0][1], i % 4) for i in range(600, 640)]  # one very common vector
    odd = [(650, None, 1), (700, rows[0][1], None), (750, [None] * 8, 1), (800, [float("nan")] * 8, 1), (850, [1.0], 1),
           (900, [0.0] * 8, 9)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    vectors = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows} | {900: np.zeros(8, int)}
    labels = {i: label for i, _, label in rows} | {900: 9}
    expected = []
    for anchor in (i for i in vectors if i % 50 == 0):
        others = sorted((-int(vectors[anchor] @ v), i) for i, v in vectors.items() if i != anchor)
        for positive, p in [(-s, i) for s, i in others if labels[i] == labels[anchor]][:5]:
            fits = [(i, -s) for s, i in others if labels[i] != labels[anchor] and 50 * positive <= -100 * s <= 95 * positive]
            expected += [(anchor, p, rank + 1, i, positive, s) for rank, (i, s) in enumerate(fits[:3])]
    assert sorted(map(tuple, hard_negatives.hard_negatives(table).collect())) == sorted(expected)


def test_zone_maps_skip_blocks():
    import pandas as pd
    anchors = pd.DataFrame({"id": [1], "vector": [[10, 0]], "low": [[50]], "high": [[200]]})
    zones = pd.DataFrame({"block": [0, 1, 2], "lowest": [[0, 0], [6, -9], [30, 0]], "highest": [[4, 9], [9, 9], [40, 9]]})
    assert hard_negatives._needed(anchors, zones)["block"].tolist() == [1]
