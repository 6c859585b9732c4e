"""Results must not depend on how a table is stored, nor on white space beyond the usual."""

import os

import pytest
from pyspark.sql import functions as F

from kestrel.functions.strings import parse_finite_double, strip_ws
from kestrel.ml import text
from kestrel.plans import streams
from kestrel.sources.schemas import COMMENT_LABELS


def _tokens(spark, n=60):
    words = ["red", "green", "blue", "old", "new", "warm", "cold"]
    return spark.createDataFrame(
        [(f"{i:03d}", [words[(i * k) % 7] for k in range(1, 12)]) for i in range(n)],
        "id string, filtered array<string>")


def test_word_vectors_are_the_same_for_any_partitioning(spark):
    found = []
    for docs in (_tokens(spark).coalesce(1), _tokens(spark).repartition(5)):
        model = text.word2vec(vector_size=6).fit(text.in_training_order(docs, text.TRAINING_PARTITIONS))
        found.append({r["word"]: list(r["vector"]) for r in model.getVectors().collect()})
    assert found[0] == found[1] and len(found[0]) == 7


def test_vocabulary_beyond_the_budget_is_refused(spark):
    assert text.check_vocabulary(_tokens(spark), 100) == 7
    with pytest.raises(ValueError, match="7 words"):
        text.check_vocabulary(_tokens(spark), 100, budget_bytes=1000)


@pytest.mark.parametrize("parts", [None, 4])
def test_streams_read_files_and_folders_of_files(spark, tmp_path, parts):
    rows = spark.createDataFrame([(str(i), "text", *[i % 2] * 6) for i in range(20)],
                                 "id string, comment_text string, " + ", ".join(f"{c} tinyint" for c in COMMENT_LABELS))
    target = str(tmp_path / "comments.parquet")
    if parts:
        rows.repartition(parts).write.parquet(target)
    else:
        rows.coalesce(1).write.parquet(str(tmp_path / "parts"))
        (name,) = [f for f in os.listdir(tmp_path / "parts") if f.endswith(".parquet")]
        os.link(tmp_path / "parts" / name, target)
    counts = streams.streaming_label_prevalence(spark, str(tmp_path)).collect()
    assert len(counts) == 6 and all((r["positives"], r["negatives"]) == (10, 10) for r in counts)


def test_only_the_end_of_the_text_counts_as_its_end(spark):
    row = spark.range(1).select(
        strip_ws(F.lit(" a  ")).alias("stripped"),
        parse_finite_double(F.lit("12\u0085")).alias("odd"),
        parse_finite_double(F.lit(" 12\r\n")).alias("plain")).first()
    assert tuple(row) == ("a  ", None, 12.0)
