"""Spark-native analytics for a coffee-retail chain and its espresso-machine fleet.

The package is a set of functions from DataFrames (or paths) to DataFrames:

* ``functions``  -- column expressions: dates, keyed draws, what-if factors, text rules.
* ``operators``  -- relational building blocks: the sales star schema, the metric model,
  daily series, maintenance questions, documents, traces, usage logs and governance rules.
* ``sources``    -- typed readers and writers for the landing zone and the stored tables.
* ``streaming``  -- incremental ingestion and streaming aggregates with checkpoints.
* ``plans``      -- the jobs: each one reads the stored tables from a folder and runs a
  question end to end, with a signature ``job(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
