"""Predefined queries. Each takes a SparkSession and a directory of `<table>.parquet` inputs.

Queries that write use a temporary store in scratch space, so the inputs are never modified.
Each module has a companion `<module>_sql.py` with equivalent DuckDB SQL, which the tests use as
the reference implementation.
"""
