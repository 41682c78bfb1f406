"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To choose the location, pass ``output``
if the query accepts it, or call the corresponding job in ``trendspark.jobs``. The ``*_sql`` modules define the
equivalent queries in DuckDB SQL.
"""
