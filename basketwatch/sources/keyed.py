"""A merge-on-read table of the current rows per key. Write cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwatch.operators.skew import join_lookup
from basketwatch.sources.filesystem import Folder
from basketwatch.sources.store import PartitionedTable

# Batches are compacted into the base table once they reach this fraction of its size, which amortizes the rewrite
# over the new data. Below that ratio, they are merged into a single batch whenever there are MAX_BATCHES of them.
COMPACTION_RATIO = 0.25
MAX_BATCHES = 16

# Up to this many keys are pushed down as an IN filter, so the scan can skip unrelated files and row groups.
MAX_LISTED_KEYS = 1000

_BATCHES_DIR = "_batches"
_BATCH_NUMBER_FILE = "_number.json"
_NUMBER, _IS_GONE = "_number", "_is_gone"


class KeyedTable:
    """A base table hash-bucketed by key, plus the batches written since compaction. Supports one writer at a time.

    The current rows for a key are those with the highest ``version`` column values, with ties going to the latest
    batch. Writing a batch therefore requires no reads and is idempotent.

    A batch is committed by writing its sequence number after its data. Compacted batches have their numbers cleared
    oldest first, and later batches reuse their folders. Writes are atomic: a failure at any point leaves the table
    in its state from either before or after the write.
    """

    def __init__(
        self, folder: Folder, schema: str, key: str, version: Sequence[str] = ()
    ):
        self.folder = folder
        self.key = key
        self.version = list(version)
        self._base = PartitionedTable(folder, schema, by_key=key)
        self._batch_schema = StructType.fromDDL(
            f"{schema}, {_NUMBER} bigint, {_IS_GONE} boolean"
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the distinct keys in ``keys_df``."""
        batches = self._batches()
        df = self._with_batches(self._base.read(), batches)
        if keys_df is not None:
            key_values = [
                row[0] for row in keys_df.select(self.key).take(MAX_LISTED_KEYS + 1)
            ]
            if len(key_values) <= MAX_LISTED_KEYS:
                df = df.filter(F.col(self.key).isin(key_values))
            else:
                df = join_lookup(df, keys_df.select(self.key), [self.key], "left_semi")
        return self._present(self._newest(df) if batches else df)

    def put(self, df: DataFrame, replaced_keys_df: DataFrame | None = None) -> None:
        """Upsert ``df`` by key. Keys in ``replaced_keys_df`` that have no rows in ``df`` are deleted."""
        batches = self._batches()
        pending_bytes = sum(batch.size() for batch in batches.values())
        if batches and pending_bytes >= COMPACTION_RATIO * (
            self.folder.size() - self.folder.child(_BATCHES_DIR).size()
        ):
            self.fold()
        elif len(batches) >= MAX_BATCHES:
            self._append(self._newest(self._scan(batches)))
            self._retire(batches)
        batch_df = df.select(*self._base.schema.names).withColumn(
            _IS_GONE, F.lit(False)
        )
        if replaced_keys_df is not None:
            tombstones_df = replaced_keys_df.select(
                self.key, *self.version, F.lit(True).alias(_IS_GONE)
            )
            batch_df = batch_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._append(batch_df)

    def fold(self) -> None:
        """Compact the batches into the base table, so that any Parquet reader sees the current rows."""
        if batches := self._batches():
            self._base.merge(
                self._scan(batches),
                lambda base_df: self._present(
                    self._newest(self._with_batches(base_df, batches))
                ),
            )
            self._retire(batches)

    def _batches(self) -> dict[int, Folder]:
        """Return the committed batches keyed by sequence number, oldest first."""
        root = self.folder.child(_BATCHES_DIR)
        batches_by_number = {
            batch.read_json(_BATCH_NUMBER_FILE): batch
            for batch in map(root.child, root.names())
        }
        return {
            number: batches_by_number[number]
            for number in sorted(filter(None, batches_by_number))
        }

    def _append(self, df: DataFrame) -> None:
        batches = self._batches()
        next_number = max(batches, default=0) + 1
        used_paths = {batch.path for batch in batches.values()}
        candidate_folders = (
            self.folder.child(f"{_BATCHES_DIR}/{slot}") for slot in count()
        )
        batch_folder = next(
            folder for folder in candidate_folders if folder.path not in used_paths
        )
        sorted_df = df.withColumn(
            _NUMBER, F.lit(next_number).cast("bigint")
        ).sortWithinPartitions(self.key)
        sorted_df.write.mode("overwrite").parquet(batch_folder.path)
        batch_folder.write_json(_BATCH_NUMBER_FILE, next_number)

    def _retire(self, batches: dict[int, Folder]) -> None:
        for batch in batches.values():
            batch.write_json(_BATCH_NUMBER_FILE, None)

    def _scan(self, batches: dict[int, Folder]) -> DataFrame:
        return self.folder.spark.read.schema(self._batch_schema).parquet(
            *(batch.path for batch in batches.values())
        )

    def _with_batches(
        self, base_df: DataFrame, batches: dict[int, Folder]
    ) -> DataFrame:
        df = base_df.withColumns(
            {_NUMBER: F.lit(0).cast("bigint"), _IS_GONE: F.lit(False)}
        )
        return df.unionByName(self._scan(batches)) if batches else df

    def _newest(self, df: DataFrame) -> DataFrame:
        order_cols = [*self.version, _NUMBER]
        versions_df = df.select(self.key, *order_cols).distinct()
        latest_df = versions_df.groupBy(self.key).agg(
            F.max(F.struct(*order_cols)).alias("_newest")
        )
        return (
            join_lookup(df, latest_df, [self.key])
            .filter(F.struct(*order_cols) >= F.col("_newest"))
            .drop("_newest")
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(_IS_GONE)).select(*self._base.schema.names)
