"""keyflow: keyed batch jobs and item-based recommendation on Spark SQL.

The package is a set of plain functions that take and return DataFrames:

* ``keyflow.sources``   - text and Parquet readers and writers, declared schemas,
  safe overwrite and versioned tables that can be merged into.
* ``keyflow.functions`` - reusable Column expressions (action normalisation,
  tokenising, strict integer parsing).
* ``keyflow.operators`` - keyed operators (map, filter, group, join, sort),
  user callbacks (mappers, reducers, combiners), the item-based collaborative
  filtering steps, similarity measures, graph jobs and sketches.
* ``keyflow.plans``     - ready-made jobs over the interaction tables, each a
  function of ``(spark, data_dir)``.
* ``keyflow.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
