"""Parquet tables and named catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(table_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one Parquet table; with ``schema`` the declared types are enforced, not inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(table_dir, name))


def save_named_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the named table ``name``, replacing any previous load, and scan it back."""
    # With its path named, a table that an earlier session left there is replaced as well.
    path = f"{df.sparkSession.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster before CPU-heavy stages (regular expressions, tokenizing).

    A table stored as a few large row groups scans into fewer partitions than there are
    cores; it is then repartitioned round-robin to the default parallelism.  A scan that
    already has enough partitions, as a large table of many files does, is left alone, so
    no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
