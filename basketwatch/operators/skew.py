"""Skew-resistant joins, rankings and medians.

A window partitioned by a key sends all of that key's rows to one task. For a security that nearly every
fund holds, that task would become a straggler and dominate the runtime, so the operators use these helpers instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.session import materialize, materialize_columnar

# Approximate number of rows per salt bucket when a many-to-many join salts a large group.
ROWS_PER_SALT_BUCKET = 500


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table onto ``rows`` so that Spark can split a skewed join key.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise adaptive query execution (AQE) splits a skewed
    partition into several tasks, but only if both sides come directly from a shuffle, which is not true of a
    table that was just grouped by ``keys``. Adding the keys' hash to the join keys forces that shuffle.
    """
    rows, lookup = (
        df.withColumn("_key_hash", F.xxhash64(*keys)) for df in (rows, lookup)
    )
    return rows.join(lookup, ["_key_hash", *keys], how).drop("_key_hash")


def salt_bucket(id_col: str, group_size: str) -> Column:
    """Return the salt for one side of a salted join: the bucket (``block``) that ``id_col`` hashes to in its group."""
    return F.pmod(F.xxhash64(id_col), _salt_bucket_count(group_size)).alias("block")


def every_block(group_size: str) -> Column:
    """Return the salt for the replicated side of a salted join: one row for each bucket (``block``) of the group."""
    return F.explode(F.sequence(F.lit(0), _salt_bucket_count(group_size) - 1)).alias(
        "block"
    )


def _salt_bucket_count(group_size: str) -> Column:
    return F.coalesce(F.ceil(F.col(group_size) / ROWS_PER_SALT_BUCKET), F.lit(1))


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str
) -> DataFrame:
    """Inner join two DataFrames, salting any keys that have many ``left`` rows.

    AQE only considers a join's input size, so it misses keys that are skewed only in the output.
    """
    key_counts = left.groupBy(*keys).agg(F.count("*").alias("_rows"))
    skewed_keys = materialize_columnar(
        key_counts.filter(F.col("_rows") > ROWS_PER_SALT_BUCKET)
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))
    left = left.join(skewed_keys, list(keys), "left").select(
        *left.columns, salt_bucket(left_id, "_rows")
    )
    right = right.join(skewed_keys, list(keys), "left").select(
        *right.columns, every_block("_rows")
    )
    return left.join(right, [*keys, "block"]).drop("block")


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Spark pushes a limit on the row number down into every map task, so each group is truncated
    before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def top_n_per_group_unbounded(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Like :func:`top_n_per_group`, but skew-resistant for any ``n``. Group keys must not be null.

    Spark only pushes the limit down up to ``windowGroupLimitThreshold``. Above that, ranks come from a range sort.
    """
    if n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_n_per_group(rows, group_cols, order_by, n)
    ranked = rank_within_groups(rows, group_cols, order_by).filter(F.col("rank") <= n)
    return ranked.select(*rows.columns, F.col("rank").cast("int"))


def top_n_rows(rows: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with ``rank`` as the first column. Only those rows are ranked in one task."""
    return (
        rows.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def rank_within_groups(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``.

    A range sort spreads a large group over several partitions. A row's rank is its position in its partition plus
    the group's row count in earlier partitions, so the window sees only one row per group and partition. The sorted
    rows are checkpointed so that their positions stay stable across task retries.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_rows = materialize(
        rows.orderBy(*group_cols, *order_by).withColumns(position_cols)
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        sorted_rows.groupBy(*group_cols, "_slice")
        .agg(F.max("_place").alias("_last_place"), F.count("*").alias("_size"))
        .select(
            *group_cols,
            "_slice",
            (
                F.sum("_size").over(group_window.orderBy("_slice"))
                - F.col("_last_place")
            ).alias("_shift"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    ranked = sorted_rows.join(offsets, [*group_cols, "_slice"]).withColumn(
        "rank", F.col("_place") + F.col("_shift")
    )
    return ranked.drop("_slice", "_place", "_shift")


def compute_group_medians(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Return each group's exact median of ``value_col`` as column ``name``, ignoring nulls."""
    ranked = rank_within_groups(
        rows.select(*group_cols, value_col).filter(F.col(value_col).isNotNull()),
        group_cols,
        [value_col],
    )
    is_median_row = (2 * F.col("rank") - F.col("group_size")).between(0, 2)
    return (
        ranked.filter(is_median_row)
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias(name))
    )
