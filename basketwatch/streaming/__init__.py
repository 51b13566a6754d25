"""Structured Streaming jobs that incrementally update a table as Parquet files arrive in an input table.

Each call processes the files added since the previous call and returns the output table. Spark's checkpoint
tracks processed files and all writes are idempotent, so a restart neither loses nor duplicates data.
No watermarks are used, so late rows are never dropped.
"""
