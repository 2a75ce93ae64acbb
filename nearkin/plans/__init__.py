"""Named queries over a directory of site tables, each a function of ``(spark, data_dir)``.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. Where a result can be
expressed in plain SQL, the equivalent statement is defined next to the query as ``<NAME>_SQL`` (DuckDB dialect).
"""
