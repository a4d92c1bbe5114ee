"""Predefined queries that run each job against a directory of tables.

Each query is a function of ``(spark, data_dir)``. The directory holds ``<table>.parquet`` for each
input table. Queries that publish or store data write to fresh scratch space, run any streams
until all input is processed, and return the output read back from there.

The ``*_sql`` modules define the expected results in DuckDB SQL, independently of the
Spark code. The tests compare the two.
"""
