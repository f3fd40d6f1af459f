"""curata: order-curation and Spark run diagnostics as PySpark DataFrame jobs.

The package turns landed order tables into trustworthy analytics: it aligns
drifting schemas to a contract, measures data quality in one pass, splits
clean rows from quarantined ones without losing any, enriches and aggregates
them, and publishes Parquet zones.  It also reads Spark event logs as tables
to find stragglers, spill, GC pressure and plan choices.

Sub-packages:

* ``sources``    -- table scans, zone sinks, the raw archive, event-log lines
* ``functions``  -- Column-expression helpers (quality rules, exact sums, salts)
* ``operators``  -- DataFrame-in, DataFrame-out building blocks
* ``plans``      -- end-to-end jobs, each taking ``(spark, root)``
* ``streaming``  -- Structured Streaming versions of the curation jobs
"""

__version__ = "0.1.0"
