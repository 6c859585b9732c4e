import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import functions as F

from kestrel.ml import text
from kestrel.plans import comments
from tests.oracle import assert_same, duck

ORACLES = [
    ("comments_clean", comments.COMMENTS_CLEAN_SQL),
    ("comments_preview", comments.COMMENTS_PREVIEW_SQL),
    ("comment_count", comments.COMMENT_COUNT_SQL),
    ("label_prevalence", comments.LABEL_PREVALENCE_SQL),
    ("comment_duplicate_ids", comments.COMMENT_DUPLICATE_IDS_SQL),
    ("comment_repeated_texts", comments.COMMENT_REPEATED_TEXTS_SQL),
    ("comments_csv_ingest", comments.COMMENTS_CSV_INGEST_SQL),
    ("comment_length_auc", comments.COMMENT_LENGTH_AUC_SQL),
    ("comment_tokens", comments.COMMENT_TOKENS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_duckdb(spark, sf_dir, odd_dir, name, sql, which):
    table_dir = sf_dir if which == "sf" else odd_dir
    assert_same(getattr(comments, name)(spark, table_dir), table_dir, sql, rel=1e-9)


def test_tokenizer_and_stop_words_small_case(spark, tmp_path):
    # Made-up comment text for the test.
    rows = [("x1", "A  b\nThe, the c  ", 0, 0, 0, 0, 0, 0), ("x2", "", 1, 0, 0, 0, 0, 0)]
    from kestrel.sources.schemas import COMMENTS_SCHEMA
    spark.createDataFrame(rows, COMMENTS_SCHEMA).write.parquet(str(tmp_path / "comments.parquet"))
    toks = {r.id: r.tokens for r in comments.comment_tokens(spark, str(tmp_path)).collect()}
    assert toks == {"x1": ["a", "", "b", "the,", "the", "c"], "x2": [""]}
    filt = {r.id: r.tokens for r in comments.comment_tokens_filtered(spark, str(tmp_path)).collect()}
    assert filt["x1"] == ["", "b", "the,", "c"]


def test_hashing_buckets(spark):
    assert [HashingTF(numFeatures=1000).indexOf(t) for t in ["a", "hello", "abcd"]] == [467, 889, 100]


def _filtered_docs(spark, table_dir):
    return [r.tokens for r in comments.comment_tokens_filtered(spark, table_dir).collect()]


def test_stop_list_has_181_words():
    assert len(StopWordsRemover.loadDefaultStopWords("english")) == 181


def test_hashed_tf_sums_to_token_counts(spark, odd_dir):
    tf = comments.comment_hashed_tf(spark, odd_dir)
    htf = HashingTF(numFeatures=1000)
    docs = comments.comment_tokens_filtered(spark, odd_dir).collect()
    expected = Counter()
    for r in docs:
        for t in r.tokens:
            expected[(r.id, htf.indexOf(t))] += 1
    got = Counter()
    for r in tf.collect():
        got[(r.id, r.bucket)] += r.tf
    assert got == expected


def test_term_idf_matches_counting(spark, odd_dir):
    docs = _filtered_docs(spark, odd_dir)
    n = len(docs)
    dfreq = Counter(t for d in docs for t in set(d))
    got = {r.term: (r.doc_freq, r.idf) for r in comments.comment_term_idf(spark, odd_dir).collect()}
    assert set(got) == set(dfreq)
    for t, c in dfreq.items():
        assert got[t][0] == c and math.isclose(got[t][1], math.log((n + 1) / (c + 1)), rel_tol=1e-12)


def test_tfidf_weights(spark, odd_dir):
    docs = comments.comment_tokens_filtered(spark, odd_dir).collect()
    htf = HashingTF(numFeatures=1000)
    n = len(docs)
    per_doc = [Counter(htf.indexOf(t) for t in r.tokens) for r in docs]
    dfreq = Counter(b for c in per_doc for b in c)
    expected = Counter()
    for r, c in zip(docs, per_doc):
        for b, tf in c.items():
            expected[(r.id, b)] += tf * math.log((n + 1) / (dfreq[b] + 1))
    got = Counter()
    for r in comments.comment_tfidf_vectors(spark, odd_dir).collect():
        got[(r.id, r.bucket)] += r.weight
    assert set(got) == set(expected)
    for k in got:
        assert math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-12)


def test_idf_three_documents(spark):
    from pyspark.ml.feature import CountVectorizer, IDF
    df = spark.createDataFrame([(["a", "b"],), (["a"],), (["a"],)], "t array<string>")
    cv = CountVectorizer(inputCol="t", outputCol="c").fit(df)
    idf = IDF(inputCol="c", outputCol="w", minDocFreq=0).fit(cv.transform(df))
    weights = dict(zip(cv.vocabulary, idf.idf.toArray()))
    assert math.isclose(weights["a"], 0.0, abs_tol=1e-15)
    assert math.isclose(weights["b"], math.log(2))


def test_word2vec_vocabulary(spark, odd_dir):
    docs = _filtered_docs(spark, odd_dir)
    counts = Counter(t for d in docs for t in d)
    got = {r.term: r["count"] for r in comments.comment_word2vec_vocabulary(spark, odd_dir).collect()}
    assert got == {t: c for t, c in counts.items() if c >= 5}


def test_word2vec_vectors_one_per_complete_row(spark, odd_dir):
    out = comments.comment_word2vec_vectors(spark, odd_dir, vector_size=10)
    rows = out.collect()
    assert len(rows) == len(_filtered_docs(spark, odd_dir))
    assert all(len(r.vector) == 10 and all(math.isfinite(v) for v in r.vector) for r in rows)


def test_toxic_logistic_is_near_optimal(spark, sf_dir):
    coef = {r.bucket: r.coefficient for r in comments.toxic_logistic_fit(spark, sf_dir).collect()}
    feats = comments.tfidf_features(comments.complete_tokens(spark, sf_dir), 1000)
    rows = feats.select("features", "toxic").collect()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([float(r.toxic) for r in rows])
    w = np.array([coef[i] for i in range(1000)])
    b = coef[-1]
    s = x.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) / len(y) + 0.01 * w * s ** 2
    grad_b = (p - y).mean()
    assert abs(grad_b) < 1e-4
    assert np.max(np.abs(grad_w[s > 0])) < 1e-4
    assert np.all(w[s == 0] == 0)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_signature_terms_against_a_plain_count(spark, sf_dir, odd_dir, which):
    table_dir = sf_dir if which == "sf" else odd_dir
    docs = comments.complete_tokens(spark, table_dir).select("filtered", *comments.COMMENT_LABELS).collect()
    got = comments.label_signature_terms(spark, table_dir).collect()
    for label in comments.COMMENT_LABELS:
        held = {value: Counter(t for d in docs if d[label] == value for t in set(d.filtered) - {""}) for value in (0, 1)}
        size = {value: sum(d[label] == value for d in docs) for value in (0, 1)}
        ranked = []
        for term, n1 in held[1].items():
            n0 = held[0][term]
            if not size[0] or n1 / size[1] <= n0 / size[0]:
                continue
            cells = [(n1, n1 + n0, 1), (n0, n1 + n0, 0), (size[1] - n1, len(docs) - n1 - n0, 1),
                     (size[0] - n0, len(docs) - n1 - n0, 0)]
            score = 2 * sum(o * math.log(o * len(docs) / (row * size[v])) for o, row, v in cells if o)
            ranked.append((-round(score, 9), term, n1, n0))
        rows = sorted((r for r in got if r.label == label), key=lambda r: r["rank"])
        assert [(r["rank"], -round(r.score, 9), r.term, r.n_with, r.n_without) for r in rows] == [
            (i + 1, *x) for i, x in enumerate(sorted(ranked)[:20])]


def test_word_vectors_of_a_large_text_are_trained_by_several_tasks(spark, monkeypatch):
    docs = spark.range(60).selectExpr("id", "array_repeat(concat('w', id % 5), 10) as filtered")
    assert text.word2vec(vector_size=4).fit(docs).getNumPartitions() == 1
    monkeypatch.setattr(text, "TRAINING_WORDS", 150)
    model = text.word2vec(vector_size=4).fit(docs)
    assert model.getNumPartitions() == 4
    assert model.getVectors().count() == 5 and model.transform(docs).count() == 60
