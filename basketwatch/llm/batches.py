"""Helpers for deriving columns from text in Python, using size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketwatch.functions.text import null_to_empty
from basketwatch.llm.ragged import iter_slices

# With Spark's default of 64 MB per batch, a Python worker can use several hundred MB while tokenizing.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already configures it."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    slice_bytes: int = 1 << 20,
    slice_rows: int = 10_000,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` to ``df``, replacing any with the same names.

    ``compute`` receives slices of ``input_col`` and returns one array per output column. Each task has its
    own copy of it, so it may keep state between calls.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def to_struct_array(arrays: Sequence) -> pa.StructArray:
        typed_arrays = [
            (
                array.cast(field.type)
                if isinstance(array, pa.Array)
                else pa.array(array, field.type)
            )
            for array, field in zip(arrays, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(typed_arrays, fields=fields)

    def compute_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(compute(part))
                for part in iter_slices(batch, slice_bytes, slice_rows)
            ]
        )

    result_col = unique_column_name(df, "computed")
    df = df.withColumn(result_col, F.arrow_udf(compute_batch, schema)(input_col)).drop(
        *schema.names
    )
    # Unpack with a generator (inline) so Spark does not re-evaluate the UDF for filters on its result.
    return df.select("*", F.inline(F.array(result_col))).drop(result_col)
