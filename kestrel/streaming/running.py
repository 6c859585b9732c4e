"""Running aggregates over tables read as file streams, surviving stops and restarts.

Each job reads Parquet files from a folder as they arrive (all that are new, or as many per
micro-batch as the caller allows), keeps its aggregate in Spark's state store under ``checkpoint_dir``, and
after every micro-batch writes the groups that changed, tagged with the batch id, into its
own ``batch_id=N`` folder of ``sink_dir``.  Rewriting a batch's folder makes a replayed
batch idempotent, and the checkpoint makes a restarted job continue where it stopped, so
no row is lost or counted twice.  :func:`latest` reads the sink back as one current row per
group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.csv_lines import prices
from kestrel.operators.ranking import tag_occurrences
from kestrel.sources.schemas import ARTISTS_SCHEMA, COMMENT_LABELS, COMMENTS_SCHEMA, LISTING_LINES_SCHEMA

BATCH = "batch_id"


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files in ``source_dir``, as a stream; the path may hold a glob pattern, which then
    matches files as well as folders of files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_until_caught_up(aggregated: DataFrame, checkpoint_dir: str, sink_dir: str,
                        query_name: str | None = None) -> None:
    """Process every file available now in micro-batches, then stop.

    Run it again with the same folders after more files arrive: it resumes from the
    checkpoint.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
              .write.mode("overwrite").parquet(f"{sink_dir}/{BATCH}={batch_id}"))

    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write_batch).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()


def latest(spark: SparkSession, sink_dir: str, keys: Sequence[str]) -> DataFrame:
    """The newest written row of every group (partial aggregation, no full sort)."""
    df = spark.read.parquet(sink_dir)
    values = [c for c in df.columns if c not in (*keys, BATCH)]
    if not keys:
        df = df.withColumn("_all", F.lit(0))
    group = list(keys) or ["_all"]
    newest = df.groupBy(*group).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# ---------------------------------------------------------------------------------------
# The three running jobs.

def tag_counts(stream: DataFrame) -> DataFrame:
    """Running occurrence count per non-empty tag of ``tags_mb``."""
    return tag_occurrences(stream, "tags_mb").groupBy("tag").agg(F.count(F.lit(1)).alias("cnt"))


def price_moments(stream: DataFrame) -> DataFrame:
    """Running count, mean and sample variance of the listing price (one global group)."""
    p = prices(stream)
    return p.agg(F.count("price").alias("n"), F.avg("price").alias("mean"),
                 F.var_samp("price").alias("var_samp"))


def label_counts(stream: DataFrame) -> DataFrame:
    """Running positive, negative and NULL counts per comment label column."""
    v = F.col("value")
    rows = stream.unpivot([], COMMENT_LABELS, "label", "value")
    return rows.groupBy("label").agg(F.count(F.when(v == 1, 1)).alias("positives"),
                                     F.count(F.when(v == 0, 1)).alias("negatives"),
                                     F.count(F.when(v.isNull(), 1)).alias("nulls"))


JOBS: dict[str, tuple[T.StructType, Callable[[DataFrame], DataFrame], list[str]]] = {
    "tag_counts": (ARTISTS_SCHEMA, tag_counts, ["tag"]),
    "price_moments": (LISTING_LINES_SCHEMA, price_moments, []),
    "label_counts": (COMMENTS_SCHEMA, label_counts, ["label"]),
}


def run_job(spark: SparkSession, job: str, source_dir: str, checkpoint_dir: str, sink_dir: str,
            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) one running job over the files available now; returns its current
    result."""
    schema, aggregate, keys = JOBS[job]
    stream = file_stream(spark, source_dir, schema, max_files_per_trigger)
    run_until_caught_up(aggregate(stream), checkpoint_dir, sink_dir)
    return latest(spark, sink_dir, keys)


def finish_label_counts(df: DataFrame) -> DataFrame:
    total = F.col("positives") + F.col("negatives")
    return df.select("label", "positives", "negatives", "nulls",
                     F.when(total > 0, F.col("positives") / total).alias("rate"))


def finish_price_moments(df: DataFrame) -> DataFrame:
    return df.select("n", "mean", "var_samp")
