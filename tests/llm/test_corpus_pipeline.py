"""Stages that leave out documents, on ids that several rows bear."""

import random

import corpus_pipeline
from tests.llm.test_text_operators import prose


def test_quality_judges_each_text_of_an_id(spark, tmp_path):
    rng = random.Random(6)
    good = [(i, prose(rng, rng.randint(20, 90))) for i in range(300)]
    noise = [(2 * i + 1, " ".join(w + "$$$" for w in prose(rng, 40).split())) for i in range(50)]
    spark.createDataFrame([(i, 1) for i in range(0, 300, 2)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame(good + noise, "doc_id long, text string")
    kept = corpus_pipeline.select_quality(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept)) == good


def test_near_duplicates_leave_one_row_a_group_and_other_texts_of_an_id(spark):
    rng = random.Random(8)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    rows = [(1, a, "x"), (2, a, "x"), (2, b, "x"), (3, c, "x"), (3, c, "x"), (3, c, "x"), (4, None, "x"), (None, d, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted({*rows} - {(2, a, "x")}, key=str)
