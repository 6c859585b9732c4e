"""Named jobs.  Each is a function ``(spark, table_dir) -> DataFrame`` over the Parquet
tables in ``table_dir``; the DuckDB statements beside them state the same results in SQL
and serve as test oracles."""
