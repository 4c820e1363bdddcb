"""Predefined queries over a directory of recorded tables.

Every query is a function of ``(spark, data_dir)``. Queries that write output use a new directory under
``spark.checkpoint.dir`` and return the data read back from it. Each query module has a matching ``*_sql``
module with equivalent DuckDB SQL, which the tests use as a reference.
"""
