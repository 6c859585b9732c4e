"""The running (streaming) jobs over the project tables.

Each reads its table's Parquet files from the table folder as a file stream, keeps running
aggregates in checkpointed state under a new work folder, writes the updated groups after
every micro-batch, and returns the current result.  At the end the job is started once more
on the same checkpoint, as a restart would, and must add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import new_work_dir
from kestrel.sources.tables import table_path
from kestrel.streaming import running


def _run(spark: SparkSession, table_dir: str, table: str, job: str) -> DataFrame:
    base = new_work_dir(spark, f"stream-{job}")
    args = (spark, job, f"{table_path(table_dir, table)}*", f"{base}/checkpoint", f"{base}/sink")
    running.run_job(*args)
    return running.run_job(*args)


def streaming_tag_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running occurrence count per non-empty tag over the catalogue read as a stream."""
    return _run(spark, table_dir, "artists", "tag_counts")


def streaming_listing_price_moments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running count, mean and sample variance of the price over the export lines."""
    return running.finish_price_moments(_run(spark, table_dir, "listing_lines", "price_moments"))


def streaming_label_prevalence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running positive, negative and NULL counts per label over the comments."""
    return running.finish_label_counts(_run(spark, table_dir, "comments", "label_counts"))
