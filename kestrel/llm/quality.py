"""Quality selection by importance resampling over hashed n-grams.

Two generative models of hashed n-grams are counted, one over texts known to be good and one
over all texts.  The ratio of their probabilities is a document's importance weight; Gumbel
noise on its logarithm turns the highest values into a sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.store import saved
from kestrel.llm.words import mix, span_hashes, spans, texts
from kestrel.sources.tables import read_table

BUCKETS = 1 << 15
#: Good texts that the target model is counted over, at most; they are taken by hash.
TARGET_ROWS = 50_000
#: A document is worth drawing unless the model of all texts explains it better by so much,
#: in natural logarithm.
TOLERANCE = 8.0
#: A bucket counts for nothing unless the models differ by so many standard errors: words that
#: only a few documents have would else speak against each good text that is not yet known.
CHANCE_ERRORS = 5.0

#: The kind of each byte: digit, capital, small letter or part of a non-ASCII one; any other
#: character is a kind of its own.
_KINDS = np.array([1 if 48 <= b < 58 else 2 if 65 <= b < 91 else 3 if 97 <= b < 123 or b > 127 else b
                   for b in range(256)], np.uint64)


def ngram_buckets(text: np.ndarray) -> np.ndarray:
    """Buckets of a text's n-grams: its words, their forms, and each two forms in a row.

    A word's form is the kind of its first and its last two characters, and whether it
    repeats the word before; it tells shouting, stray symbols and repetition from prose, in
    words never seen before.
    """
    starts, ends = spans((text != 32) & ((text < 9) | (text > 13)))
    if not len(starts):
        return np.empty(0, np.int64)
    words = span_hashes(text, starts, ends)
    form = np.concatenate(([False], words[1:] == words[:-1])).astype(np.uint64)
    for at in (starts, ends - 1, np.maximum(ends - 2, starts)):
        form = form * np.uint64(256) + _KINDS[text[at]]
    form = mix(form + np.uint64(1))
    grams = np.concatenate((words, form, mix(form[1:] + mix(form[:-1]))))
    return (grams % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, good in zip(texts(batch.column("text")), batch.column("good").to_pylist()):
            found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
            counts[0] += found
            if good:
                counts[1] += found
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])],
                                     ["bucket", "all", "good"])


def log_ratios(rows: DataFrame, good_ids: DataFrame) -> np.ndarray:
    """For each bucket, the logarithm of its probability in good texts over that in all texts."""
    good_ids = (good_ids.distinct().orderBy(F.xxhash64("id"), "id").limit(TARGET_ROWS)
                .withColumn("good", F.lit(True)))
    counts = (rows.join(F.broadcast(good_ids), "id", "left")
              .select("text", F.coalesce("good", F.lit(False)).alias("good"))
              .mapInArrow(_count, "bucket long, all long, good long")
              .groupBy("bucket").agg(F.sum("all").alias("all"), F.sum("good").alias("good"))
              .orderBy("bucket").toPandas())  # a row per bucket
    if not counts["good"].sum():
        return np.zeros(BUCKETS)
    # The good texts count as if one n-gram per bucket came from the other model on top, so that
    # few of them don't set the two apart.
    chance = np.maximum(counts["all"].to_numpy(float), 1)
    chance /= chance.sum()
    good = counts["good"].to_numpy(float) + BUCKETS * chance
    ratios = np.log(good / good.sum()) - np.log(chance)
    expected = counts["good"].sum() * chance
    by_chance = np.abs(counts["good"] - expected) < CHANCE_ERRORS * np.sqrt(expected + 1)
    return np.where(by_chance, 0.0, ratios)


def _gumbel(id_col: Column, seed: int) -> Column:
    """Standard Gumbel noise that is the same for an id in every run."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def top_k(rows: DataFrame, k: int) -> DataFrame:
    """Add ``kept``: true for the ``k`` rows with the highest ``key``, ties by ``id``.

    The range that holds the k-th key is cut into a thousand parts until few rows are left in
    it, so no task sorts all rows.
    """
    low, high = rows.agg(F.min("key"), F.max("key")).first()
    above = 0
    while low is not None and low < high:
        width = (high - low) / 1000
        part = F.least(F.floor((F.col("key") - low) / width), F.lit(999))
        counts = dict(rows.filter(F.col("key").between(low, high)).groupBy(part).count().collect())
        for i in range(999, -1, -1):
            if above + counts.get(i, 0) >= k or not i:
                break
            above += counts.get(i, 0)
        # Bounds are read from the rows: computed ones could leave out a key by rounding.
        edges = rows.filter(F.col("key").between(low, high) & (part == i)).agg(F.min("key"), F.max("key")).first()
        if edges == (low, high) or edges[0] is None:
            break
        low, high = edges
        if counts.get(i, 0) <= 10_000:
            break
    if low is None:
        return rows.withColumn("kept", F.lit(True))
    order = Window.orderBy(F.desc("key"), "id")
    edge = F.col("key").between(low, high)
    return (rows.filter(~edge).withColumn("kept", F.col("key") > high).unionByName(
        rows.filter(edge).withColumn("kept", F.row_number().over(order) <= k - above)))


def _log_weights(column: pa.Array, ratios: np.ndarray) -> np.ndarray:
    return np.array([ratios[ngram_buckets(text)].sum() for text in texts(column)], float)


def _judged(rows: DataFrame, ratios: Broadcast, size: int | None, seed: int) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = pa.array(_log_weights(batch.column("text"), ratios.value))
            yield pa.RecordBatch.from_arrays([batch.column("id"), weights], ["id", "log_weight"])

    kind = rows.schema["id"].dataType.simpleString()
    weighed = saved(rows.mapInArrow(weigh, f"id {kind}, log_weight double")
                    .withColumn("key", F.col("log_weight") + _gumbel(F.col("id"), seed)), "weights")
    if size is None:
        size = weighed.filter(F.col("log_weight") >= -TOLERANCE).count()
    return top_k(weighed, size)


def _ratios(rows: DataFrame, good_ids: DataFrame) -> Broadcast:
    """The log ratios for every task; the number of buckets fixes their size."""
    return rows.sparkSession.sparkContext.broadcast(log_ratios(rows, good_ids.toDF("id")))


def resample(docs: DataFrame, good_ids: DataFrame, size: int | None = None, seed: int = 1,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw the documents that most resemble those in ``good_ids`` (one column of ids).

    ``size`` is the number to draw; left out, it is the number of documents within
    ``TOLERANCE``.  Returns one row per row of ``docs``: the id, ``log_weight`` (double),
    ``key`` (with the noise) and ``kept`` (boolean).  A NULL or blank text has weight 1, that
    is a logarithm of 0.  Without good texts every weight is 1.  Rows that share an id get the
    same noise.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _judged(rows, _ratios(rows, good_ids), size, seed).withColumnRenamed("id", id_col)


def drawn(docs: DataFrame, good_ids: DataFrame, size: int | None = None, seed: int = 1,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`resample` keeps, and those that repeat one of them.

    The lowest key that is kept says all about the others, so each row is weighed once more
    where it lies and none is shuffled.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ratios = _ratios(rows, good_ids)
    kept = _judged(rows, ratios, size, seed).filter("kept")
    lowest = kept.agg(F.min("key")).first()[0]
    if lowest is None:
        return docs.limit(0)
    last = kept.filter(F.col("key") == lowest).agg(F.max("id")).first()[0]
    text_at = docs.columns.index(text_col)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _log_weights(batch.column("row").field(text_at), ratios.value) + batch.column("noise").to_numpy()
            at_edge = (keys == lowest) & batch.column("first").to_numpy(zero_copy_only=False)
            yield batch.select(["row"]).filter(pa.array((keys > lowest) | at_edge))

    first = F.col(id_col).isNull() | F.coalesce(F.col(id_col) <= last, F.lit(False))
    return (docs.select(F.struct("*").alias("row"), _gumbel(F.col(id_col), seed).alias("noise"), first.alias("first"))
            .mapInArrow(choose, T.StructType([T.StructField("row", docs.schema)])).select("row.*"))


def good_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ids of the documents that are labelled as good."""
    return read_table(spark, table_dir, "labels").filter("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Importance weight of every document, and whether it is drawn."""
    return resample(read_table(spark, table_dir, "documents"), good_documents(spark, table_dir))
