"""Runnable batch jobs.

A job takes a Spark session and ``tables``, the folder or folders of input tables, and returns its result
as a DataFrame. Jobs that write data also take ``output``, the warehouse folder; if it is omitted, they
write to a new folder under ``spark.checkpoint.dir``.

Each job's ``*_sql`` module is a reference implementation in plain DuckDB SQL. The tests compare the
two results.
"""
