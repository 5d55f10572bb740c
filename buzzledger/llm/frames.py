"""Helpers for adding an operator's output columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    struct,
)

from buzzledger.llm.arrays import iter_slices_by_size

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def to_valid_utf8(col_name: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def null_safe_key(col_name: str) -> Column:
    """Build a non-null string join key from a column, so that joins match nulls like any other value."""
    return coalesce(concat(lit("="), col(col_name).cast("string")), lit(""))


def make_sliced_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_size: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of about ``slice_size`` bytes or list elements.

    Values are never split, so peak memory scales with the slice size or the largest value, whichever is greater.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_nested(batch.type)
                else pc.binary_length(batch)
            )
            for chunk in iter_slices_by_size(sizes.to_numpy(), slice_size):
                yield func(batch[chunk])
            # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)


def to_struct_array(fields: dict) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Spark's default is 64 MB, and every task holds several copies of a batch off-heap.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def add_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the ``result`` struct as top-level columns, replacing any columns with the same names."""
    temp_col = "_" * (max(map(len, df.columns)) + 1)
    # Use a generator so the struct is evaluated only once, even if several downstream filters reference its fields.
    return _flatten_struct(
        df.select("*", explode(array(result)).alias(temp_col)), temp_col
    )


def pack_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so that their names cannot collide with ``working_cols``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_rows(packed_df: DataFrame, **added: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_rows` and append the ``added`` columns."""
    temp_col = "_" * (max(map(len, packed_df.schema["row"].dataType.names)) + 1)
    result = struct(*(column.alias(name) for name, column in added.items()))
    return _flatten_struct(packed_df.select("row.*", result.alias(temp_col)), temp_col)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return (
        df.drop(*df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )
