"""kestrel: batch and streaming analytics and machine learning on Spark DataFrames.

The package is organised by layer:

* ``kestrel.sources``    -- reading and writing tables, text lines and CSV files.
* ``kestrel.functions``  -- column expressions (literal splitting, quote-aware CSV fields,
  tolerant number parsing) that stay inside the JVM.
* ``kestrel.operators``  -- DataFrame-to-DataFrame building blocks (mergeable moments,
  top-per-group, rank-sum AUC, duplicate reports, similar sets).
* ``kestrel.ml``         -- ``pyspark.ml`` stages and fitting routines (closed-form least
  squares, gradient-descent regression, text features, per-label tuning).
* ``kestrel.streaming``  -- Structured Streaming jobs with checkpointed running state.
* ``kestrel.plans``      -- the named jobs, each a function of ``(spark, table_dir)``.
"""

__version__ = "0.1.0"
