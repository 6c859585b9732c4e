"""Intermediate tables that survive a lost executor and carry their real size into later plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.session import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and scan it back.

    The lineage ends here, so lost tasks read the files instead of repeating earlier work,
    and joins see the table's size on disk.  The folder is removed when the JVM ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
