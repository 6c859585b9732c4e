"""``pyspark.ml`` stages and fitting routines built on DataFrame aggregates."""
