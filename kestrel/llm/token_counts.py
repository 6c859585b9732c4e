"""Token totals for every context length, from an exact histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.bpe import coder, read_tokenizer, word_tokenizer_path
from kestrel.llm.store import saved
from kestrel.sources.tables import read_table

#: Neighbouring lengths that are summed together first, so that no task sums all lengths.
_RANGE = 1024


def encoded_lengths(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """The number of tokens of each whole text, as ``length``; 0 for a NULL or empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(docs.sparkSession, tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = coder(shared.value)
        for batch in batches:
            counts = [sum(map(len, encoder.encode(text.as_py() or ""))) // 4 for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["length"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "length long")


def context_limits(lengths: DataFrame) -> DataFrame:
    """What each context limit costs, given one ``length`` per document.

    Returns one row per length that occurs, to be read as a limit of so many tokens:

    - ``documents``: documents of exactly this length
    - ``fitting_documents``, ``fitting_tokens``: documents no longer than the limit
    - ``quantile``: their share of all documents
    - ``cut_documents``: longer documents
    - ``kept_tokens``: tokens left when longer documents are cut at the limit
    - ``lost_tokens``: tokens cut off
    - ``total_tokens``: tokens of all documents

    For a limit between two lengths, take the row of the next smaller length and add
    ``cut_documents`` times the difference to ``kept_tokens``.  No documents give no rows.
    """
    histogram = saved(lengths.groupBy("length").agg(F.count("*").alias("documents"))
                      .withColumn("tokens", F.col("length") * F.col("documents"))
                      .withColumn("range", F.floor(F.col("length") / _RANGE)), "histogram")
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = histogram.groupBy("range").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    whole = ranges.agg(F.sum("d").alias("all_documents"), F.sum("t").alias("total_tokens"))
    ranges = ranges.select("range", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above")
                                      for c in ("d", "t")])
    longer = (Window.partitionBy("range").orderBy(F.desc("length"))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (histogram.join(ranges, "range").join(F.broadcast(whole))  # one row
            .withColumn("cut_documents", F.col("d_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0)))
            .withColumn("cut_tokens", F.col("t_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
            .withColumn("lost_tokens", F.col("cut_tokens") - F.col("length") * F.col("cut_documents"))
            .withColumn("fitting_documents", F.col("all_documents") - F.col("cut_documents"))
            .select("length", "documents", "fitting_documents",
                    (F.col("total_tokens") - F.col("cut_tokens")).alias("fitting_tokens"),
                    (F.col("fitting_documents") / F.col("all_documents")).alias("quantile"),
                    "cut_documents", (F.col("total_tokens") - F.col("lost_tokens")).alias("kept_tokens"),
                    "lost_tokens", "total_tokens"))


def document_context_limits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    return context_limits(encoded_lengths(read_table(spark, table_dir, "documents"), word_tokenizer_path()))
