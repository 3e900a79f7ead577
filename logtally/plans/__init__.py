"""Predefined pipelines over a folder of archived logs. Each takes ``(spark, sf_dir)``.

``sf_dir`` holds one Parquet file or folder per log, named ``<log>.parquet``. A plan that saves a
table or a model takes its destination as ``output`` or ``model`` and overwrites it completely.
Everything else is written to a new work folder under ``spark.checkpoint.dir``, where only the
result is retained. Each module has a companion ``*_sql`` module with equivalent DuckDB queries,
and the tests compare their results.
"""
