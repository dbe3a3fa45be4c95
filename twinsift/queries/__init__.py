"""Predefined queries: each takes a SparkSession and a directory of registry tables and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir`` unless ``output`` is given.
Companion ``*_sql`` modules provide the equivalent reference SQL for the tests.
"""
