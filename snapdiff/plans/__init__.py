"""Predefined queries over a directory of staff extracts.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new directory
under ``spark.checkpoint.dir``. Where a result can be expressed in plain SQL, ``sql/`` contains a DuckDB
reference query of the same name, and the tests check that the results match.
"""
