"""All jobs and reports, exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries that publish or store data write
to a temporary directory under ``spark.checkpoint.dir`` and return the output read back from it.
To choose the destination, call the underlying job or plan directly.

Each module has a companion ``<module>_sql`` with the equivalent DuckDB SQL, used by the tests.
"""
