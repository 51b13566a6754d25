"""Slow, pure-Python reference implementations for verifying Spark jobs that cannot be expressed in SQL."""
