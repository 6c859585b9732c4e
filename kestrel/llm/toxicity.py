"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Texts that nobody marked may be toxic too, so they are not taken for clean.  With the share of
toxic texts known, the risk on clean texts is what remains of the risk on unlabelled ones after
taking off that of the toxic part; it is kept from falling below zero, which would be
overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import lower, span_hashes, spans, texts
from kestrel.sources.tables import read_table

BUCKETS = 1 << 16
#: Toxic and unlabelled texts to learn from, at most about; they are taken by hash.
TOXIC_ROWS, UNLABELLED_ROWS = 4000, 12_000
#: Classifiers that are trained on resampled texts and averaged.
CLASSIFIERS = 4
#: The ridge penalty is divided by the number of toxic texts.
STEPS, RATE, RIDGE = 200, 0.1, 0.4
FLAGGED = 0.3

_LETTERS = np.array([48 <= b < 58 or 97 <= b < 123 or b > 127 for b in range(256)])


def word_buckets(text: np.ndarray) -> np.ndarray:
    """The distinct buckets of a text's words, in lower case and without punctuation."""
    text = lower(text)
    starts, ends = spans(_LETTERS[text])
    if not len(starts):
        return np.empty(0, np.int64)
    return np.unique(span_hashes(text, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)


def evidence(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """How surely each bucket is more frequent in toxic texts, from 0 to 1.

    The shares of texts that have the bucket are compared in standard errors; less than two
    count as nothing, so that the many rare words can't be learned by heart.
    """
    angles = []
    for texts_ in (toxic, unlabelled):
        having = np.bincount(np.concatenate(texts_), minlength=BUCKETS)
        angles.append(np.arcsin(np.sqrt((having + 0.375) / (len(texts_) + 0.75))))
    errors = 2 * (angles[0] - angles[1]) / np.sqrt(1 / len(toxic) + 1 / len(unlabelled))
    return np.clip((errors - 2) / 4, 0, 1)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> np.ndarray:
    """Weights of the buckets, and a bias at the end, with the least non-negative risk."""
    rows = [*toxic, *unlabelled]
    known = np.arange(len(rows)) < len(toxic)
    columns = np.concatenate([np.append(row, BUCKETS) for row in rows])
    lengths = np.array([len(row) + 1 for row in rows])
    starts = np.cumsum(lengths) - lengths
    value = np.append(evidence(toxic, unlabelled), 1.0)
    values = value[columns]
    weights = np.zeros(BUCKETS + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        score = np.add.reduceat(weights[columns] * values, starts)
        chance = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
        as_clean = np.logaddexp(0, score)
        clean_risk = as_clean[~known].mean() - prior * as_clean[known].mean()
        # Slopes of the risk on clean texts, by each text's score.
        slope = np.where(known, -prior * chance / len(toxic), chance / len(unlabelled))
        if clean_risk >= 0:
            slope = slope + np.where(known, prior * (chance - 1) / len(toxic), 0)
        else:
            slope = -slope
        gradient = np.bincount(columns, np.repeat(slope, lengths) * values, BUCKETS + 1)
        gradient[:-1] += RIDGE / len(toxic) * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights -= RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return weights * value


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = [word_buckets(text) for text in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(buckets, pa.list_(pa.int64()))],
                                         ["toxic", "buckets"])


def train(docs: DataFrame, toxic_ids: DataFrame, prior: float) -> np.ndarray:
    """Average weights of classifiers trained on ``docs`` (``id``, ``text``).

    Texts in ``toxic_ids`` are the known ones; the unlabelled are drawn from all texts.  With no
    known or no unlabelled text, every text gets the prior as its score.
    """
    start = np.zeros(BUCKETS + 1)
    start[-1] = np.log(prior / (1 - prior))
    known = (toxic_ids.distinct().orderBy(F.xxhash64("id"), "id").limit(TOXIC_ROWS))
    share = min(1.0, UNLABELLED_ROWS / max(docs.count(), 1))
    drawn = docs.filter(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1 << 30)) < F.lit(share * (1 << 30)))
    sample = (docs.join(F.broadcast(known), "id", "left_semi").withColumn("toxic", F.lit(True))
              .union(drawn.withColumn("toxic", F.lit(False)))
              .select("toxic", "text").mapInArrow(_features, "toxic boolean, buckets array<bigint>"))

    def one(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng(key[0])
        rows = rows.assign(order=rows["buckets"].map(bytes)).sort_values(["toxic", "order"])
        parts = [rows.loc[rows["toxic"] == kind, "buckets"].tolist() for kind in (True, False)]
        if not all(parts):
            return pd.DataFrame({"weights": [start]})
        parts = [[part[i] for i in rng.integers(0, len(part), len(part))] for part in parts]
        return pd.DataFrame({"weights": [fit(*parts, prior)]})

    fitted = (sample.withColumn("classifier", F.explode(F.array(*map(F.lit, range(CLASSIFIERS)))))
              .groupBy("classifier").applyInPandas(one, "weights array<double>").toPandas())
    return np.mean(fitted["weights"].tolist(), axis=0) if len(fitted) else start


def score_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Score each whole text between 0 and 1; higher means more likely toxic.

    ``labels`` holds ids and labels of 0 or 1; only rows for which ``may_learn``, a condition
    on the id column, is true are learned from.  The share of toxic texts is taken from them
    as well.  Returns one row per row of ``docs``: the id, ``score`` and ``predicted`` (1 from a
    score of ``FLAGGED``, else 0).  A NULL or empty text gets the score of a text without known
    words.  Only texts enter a score.
    """
    labels = labels.filter(may_learn & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), label_col)
    counts = labels.agg(F.sum(label_col).alias("toxic"), F.count("*").alias("all")).first()
    prior = ((counts["toxic"] or 0) + 1) / (counts["all"] + 10)
    weights = docs.sparkSession.sparkContext.broadcast(train(
        docs.filter(may_learn).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
        labels.filter(F.col(label_col) == 1).select("id"), prior))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([weights.value[word_buckets(text)].sum() for text in texts(batch.column("text"))])
            scores = 1 / (1 + np.exp(-np.clip(sums + weights.value[-1], -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= FLAGGED).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document, learned without a quarter of the ids that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
