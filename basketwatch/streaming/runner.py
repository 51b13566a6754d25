"""Run a checkpointed streaming query with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from basketwatch.sources.warehouse import Warehouse


def catch_up(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass all new data in ``stream_df`` to ``process_batch``, which must be idempotent as batches may be replayed."""
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root.path}/checkpoints/{name}")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
