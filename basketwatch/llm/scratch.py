"""Intermediate tables for multi-pass operators, stored in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.session import (
    materialize_columnar,
    get_shared_folder,
    temporary_folder,
)
from basketwatch.sources.filesystem import Folder, StagingFolder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum size to broadcast to avoid shuffling the corpus, and the estimated size of a row with a few fixed fields.
BROADCAST_BYTES, ROW_BYTES = 64 << 20, 128

Materializer = Callable[[DataFrame], DataFrame]


def materialize(rows: DataFrame, parent_folder: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet and read them back.

    The table survives executor loss, so its upstream shuffle files are deleted immediately instead of at a later
    garbage collection. An operator then only needs enough disk space for its largest pass, not for all passes.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_columnar(rows, parent_folder)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(
    table: DataFrame, extra_row_bytes: Column | int = 0
) -> DataFrame:
    """Add a broadcast hint to a materialized ``table`` if it is small enough, counting ``extra_row_bytes`` per row.

    Spark's auto-broadcast threshold ignores the cost of shuffling the other side of the join, which here is the
    entire corpus. Larger tables are returned unchanged and use a regular join.
    """
    estimated_bytes = (
        table.select(F.sum(F.lit(ROW_BYTES).cast("long") + extra_row_bytes)).first()[0]
        or 0
    )
    return F.broadcast(table) if estimated_bytes <= BROADCAST_BYTES else table


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as folder:
        yield lambda rows: materialize(rows, folder)


def rolling_materializer(spark: SparkSession) -> Materializer:
    """Return a function like :func:`materialize` that deletes the previous table after writing the next one."""
    folders: list[StagingFolder] = []

    def materialize_next(rows: DataFrame) -> DataFrame:
        folders.append(StagingFolder(Folder(spark, get_shared_folder(spark))))
        table = materialize(rows, folders[-1].path)
        if len(folders) > 1:
            folders.pop(0).remove()
        return table

    return materialize_next
