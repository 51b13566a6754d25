"""Plain partitioned Parquet tables that support overwriting by date and upserting by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from functools import cached_property
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwatch.operators.calendar import get_distinct_dates
from basketwatch.session import materialize
from basketwatch.sources.filesystem import Folder, StagingFolder

# Keys such as funds are hashed into buckets, because a partition per fund would create millions of small
# files. An upsert rewrites only the affected buckets. This session config sets the bucket count for new
# tables; existing tables keep the count they were created with.
BUCKETS_SETTING = "spark.basketwatch.store.buckets"
DEFAULT_BUCKETS = 8

# Above this many dates per write, writing one file per task and date costs more than shuffling by date.
_MANY_DATES_THRESHOLD = 31

_BUCKET_COLUMN = "bucket"
_BUCKET_COUNT_FILE = "_buckets.json"
_STAGING_DIR = "_staging"
_PENDING_COMMIT_FILE = "_to_publish.json"


class PartitionedTable:
    """A Parquet table partitioned by date, by hash bucket of a key, or both. Supports one writer at a time."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        by_date: str | None = None,
        by_key: str | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.by_date = by_date
        self.by_key = by_key
        self._partition_columns = ([by_date] if by_date else []) + (
            [_BUCKET_COLUMN] if by_key else []
        )

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read all rows, or only ``dates`` without listing other partitions. A table not yet written reads as empty."""
        if dates is None:
            df = self._scan(self.folder)
        else:
            df = self._scan(
                self.folder,
                filter(self.folder.has, map(self._date_folder, sorted(set(dates)))),
            )
        for staging_folder, partitions in self._unpublished_merges():
            unaffected_df = self._bucketed(df).filter(
                ~self._partition().isin(partitions)
            )
            df = self._conform(unaffected_df).unionByName(self._scan(staging_folder))
        return df if dates is None else df.filter(F.col(self.by_date).isin(*dates))

    def newest_dates(self, limit: int, until: date = date.max) -> list[date]:
        """Return the latest ``limit`` non-empty dates up to ``until``, newest first, without opening older files."""
        partition_dates = sorted(self._listed_dates(), reverse=True)
        return list(
            islice(
                (
                    day
                    for day in partition_dates
                    if day <= until and not self.read([day]).isEmpty()
                ),
                limit,
            )
        )

    def dates_between(self, start: date, end: date) -> list[date]:
        """Return the non-empty dates from ``start`` to ``end`` inclusive, oldest first, using a single Spark job."""
        return get_distinct_dates(
            self.read([day for day in self._listed_dates() if start <= day <= end]),
            self.by_date,
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(self._laid_out(df), self.folder, "static")

    def replace_dates(self, df: DataFrame, dates: Sequence[date] = ()) -> None:
        """Overwrite only the date partitions present in ``df``, and truncate any of ``dates`` missing from it.

        As with :meth:`merge`, if the run is interrupted, readers see either a date's old rows or its new rows, never a gap.
        """
        self._finish_interrupted_merges()
        output_df = self._laid_out(df, len(dates))
        requested_partitions = set(map(self._date_folder, dates))
        existing_partitions = self._date_folders(self.folder)
        if not (
            existing_partitions & requested_partitions
            if requested_partitions
            else existing_partitions
        ):
            self._write(output_df, self.folder, "dynamic")
            return
        staging_folder = self._staged(output_df)
        date_partitions = sorted(
            requested_partitions | self._date_folders(staging_folder)
        )
        bucket_suffixes = (
            [f"/{_BUCKET_COLUMN}={bucket}" for bucket in range(self._buckets)]
            if self.by_key
            else [""]
        )
        self._swap_in(
            staging_folder,
            [
                partition + suffix
                for partition in date_partitions
                for suffix in bucket_suffixes
            ],
        )

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], replaced: DataFrame | None = None
    ) -> None:
        """Insert ``df``, replacing existing rows that match on ``key_cols``. All other rows are kept.

        Pass ``replaced`` to list the keys to replace explicitly, either to delete keys that have no new
        rows or because the keys are already computed.
        """
        if replaced is None:
            replaced = df = materialize(df)
        keys_df = replaced.select(*key_cols)
        updates_df = self._conform(df)
        self.merge(
            replaced,
            lambda existing_df: existing_df.join(
                keys_df, list(key_cols), "left_anti"
            ).unionByName(updates_df),
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        atomic: bool = False,
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn`` applied to their existing rows.

        Overwriting a Parquet folder is not atomic and the old rows cannot be recomputed, so the merged
        rows are fully staged first. If the run is interrupted while publishing, readers see the staged
        rows and the next writer completes the commit. If all partitions are new, there is no data to
        lose and they are written directly, unless ``atomic`` requires them to become visible together.
        """
        self._finish_interrupted_merges()
        # Safe to collect: at most one partition per calendar day and bucket.
        partitions = [
            row[0]
            for row in self._bucketed(changes_df)
            .select(self._partition())
            .distinct()
            .collect()
        ]
        existing_partitions = [
            partition for partition in partitions if self.folder.has(partition)
        ]
        merged_df = self._laid_out(
            merge_fn(self._scan(self.folder, existing_partitions)), len(partitions)
        )
        if not existing_partitions and not atomic:
            self._write(merged_df, self.folder, "dynamic")
        else:
            self._swap_in(self._staged(merged_df), partitions)

    def _staged(self, df: DataFrame) -> StagingFolder:
        staging_folder = StagingFolder(self.folder.child(_STAGING_DIR))
        self._write(df, staging_folder, "static")
        return staging_folder

    def _swap_in(self, staging_folder: StagingFolder, partitions: list[str]) -> None:
        staging_folder.write_json(_PENDING_COMMIT_FILE, partitions)
        self._publish(staging_folder, partitions)
        staging_folder.remove()

    def _publish(self, staging_folder: Folder, partitions: list[str]) -> None:
        self._write(self._bucketed(self._scan(staging_folder)), self.folder, "dynamic")
        self._empty(
            partition
            for partition in partitions
            if self.folder.has(partition) and not staging_folder.has(partition)
        )
        staging_folder.write_json(_PENDING_COMMIT_FILE, [])

    def _unpublished_merges(self) -> Iterator[tuple[Folder, list[str]]]:
        if self.folder.has(_STAGING_DIR):
            staging_root = self.folder.child(_STAGING_DIR)
            for staging_folder in map(staging_root.child, staging_root.names()):
                if partitions := staging_folder.read_json(_PENDING_COMMIT_FILE):
                    yield staging_folder, partitions

    def _finish_interrupted_merges(self) -> None:
        for staging_folder, partitions in self._unpublished_merges():
            self._publish(staging_folder, partitions)

    def _empty(self, partitions: Iterable[str]) -> None:
        for partition in partitions:
            empty_df = self._no_rows().drop(*self._partition_columns)
            empty_df.write.mode("overwrite").parquet(f"{self.folder.path}/{partition}")

    def _scan(self, folder: Folder, partitions: Iterable[str] = ("",)) -> DataFrame:
        paths = [f"{folder.path}/{partition}" for partition in partitions]
        if not paths or not folder.exists():
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", folder.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _write(self, df: DataFrame, folder: Folder, overwrite_mode: str) -> None:
        if self.by_key:
            df = df.sortWithinPartitions(*self._partition_columns, self.by_key)
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self._partition_columns).parquet(folder.path)
        if self.by_key and not self.folder.read_json(_BUCKET_COUNT_FILE):
            self.folder.write_json(_BUCKET_COUNT_FILE, self._buckets)

    def _laid_out(self, df: DataFrame, date_count: int = 1) -> DataFrame:
        """Prepare ``df`` for writing. Rebalancing co-locates each partition's rows but splits large ones across tasks."""
        df = self._bucketed(self._conform(df))
        return (
            df.hint("rebalance", *self._partition_columns)
            if self.by_key or date_count > _MANY_DATES_THRESHOLD
            else df
        )

    def _date_folder(self, day: date) -> str:
        return f"{self.by_date}={day}"

    def _date_folders(self, folder: Folder) -> set[str]:
        return {name for name in folder.names() if name.startswith(f"{self.by_date}=")}

    def _listed_dates(self) -> set[date]:
        """Return the dates that have a published or staged partition folder, including truncated partitions."""
        folders = [
            self.folder,
            *(staging_folder for staging_folder, _ in self._unpublished_merges()),
        ]
        return {
            date.fromisoformat(name.partition("=")[2])
            for folder in folders
            for name in self._date_folders(folder)
        }

    def _partition(self) -> Column:
        """Return each row's partition path, relative to the table root."""
        return F.concat_ws(
            "/",
            *(F.concat(F.lit(f"{name}="), name) for name in self._partition_columns),
        )

    @cached_property
    def _buckets(self) -> int:
        return self.folder.read_json(_BUCKET_COUNT_FILE) or int(
            self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                _BUCKET_COLUMN, F.pmod(F.xxhash64(self.by_key), F.lit(self._buckets))
            )
            if self.by_key
            else df
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table schema, filling missing columns with null."""
        existing_cols = set(df.columns)
        missing_cols = {
            field.name: F.lit(None).cast(field.dataType)
            for field in self.schema
            if field.name not in existing_cols
        }
        return df.withColumns(missing_cols).select(*self.schema.names)

    def _no_rows(self) -> DataFrame:
        return self._conform(self.spark.range(0).drop("id")).limit(0)


class LatestPartitionView:
    """A view of a table's latest date partition. It stores no data, so it cannot go stale or be lost in a rewrite."""

    def __init__(self, table: PartitionedTable):
        self._table = table

    def read(self) -> DataFrame:
        """Read the current rows for the latest date, listing only that partition's files."""
        return self._table.read(self._table.newest_dates(1))
