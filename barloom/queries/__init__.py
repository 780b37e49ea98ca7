"""Predefined jobs and reports over a snapshot folder.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write use a
scratch warehouse, so the snapshot is never modified. Each module's ``*_sql`` counterpart provides
independent DuckDB SQL reference queries that the tests compare with the Spark results.
"""
