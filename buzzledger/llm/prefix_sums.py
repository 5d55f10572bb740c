"""Distributed prefix sums within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from buzzledger.llm.frames import pack_rows
from buzzledger.sources.tables import materialize

# monotonically_increasing_id stores the row index in this many low bits, and the partition id in the remaining bits.
ROW_BITS = 33


def get_block_bits(spark: SparkSession) -> int:
    """Return the block id bits needed to spread one group across all shuffle partitions. Results do not depend on it."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1, 20)


def pack_with_shuffle_keys(
    docs: DataFrame, id_col: str, seed: int, **extra_cols: Column
) -> DataFrame:
    """Apply :func:`pack_rows` and add seeded sort keys, ``draw`` then ``content``, with ``block`` as a range bucket.

    ``draw`` is a hash of the id. Rows with a null id hash their content instead, so they also spread across the blocks.
    They are scanned separately, so that counting rows per block can prune the other columns for rows that have an id.
    """
    rows = pack_rows(docs, id=col(id_col), **extra_cols).withColumn(
        "content", xxhash64(col("row").cast("string"))
    )
    with_id = rows.filter("id IS NOT NULL").withColumn(
        "draw", xxhash64(lit(seed), "id")
    )
    without_id = rows.filter("id IS NULL").withColumn(
        "draw", xxhash64(lit(seed), "content")
    )
    block = shiftrightunsigned("draw", 64 - get_block_bits(docs.sparkSession))
    return with_id.union(without_id).drop("id").withColumn("block", block)


def add_rank(df: DataFrame, order_by: Column, rank_col: str) -> DataFrame:
    """Add a zero-based global rank by ``order_by``, which must have no ties. Each task sorts and numbers one range."""
    numbered = materialize(
        df.orderBy(order_by).withColumn(rank_col, monotonically_increasing_id())
    )
    numbered = numbered.withColumn("block", shiftright(rank_col, ROW_BITS))
    # Safe to broadcast: there is one row per sort partition, regardless of the input size.
    offsets = add_cell_offsets(
        numbered.groupBy("block").agg(count("*").alias("amount")), [], ["block"]
    )
    rank = col("before") + col(rank_col) % (1 << ROW_BITS)
    return numbered.join(broadcast(offsets), "block").select(
        *df.columns, rank.alias(rank_col)
    )


def add_cell_offsets(
    cells: DataFrame, group_cols: Sequence[str], level_cols: Sequence[str]
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the group's preceding cells, and ``total``, the sum over all of them.

    ``cells`` must have one row per combination of ``group_cols`` and ``level_cols``, with no null keys. Cells are ordered
    by ``level_cols``. Each level is summed separately, so window partitions are bounded by one level's cardinality.
    """
    *outer_cols, inner_col = level_cols
    parent_keys = [*group_cols, *outer_cols]
    local_offset = exclusive_prefix_sum(col("amount"), parent_keys, [inner_col])
    if not outer_cols:
        return cells.withColumns(
            {
                "before": local_offset,
                "total": F.sum("amount").over(Window.partitionBy(*parent_keys)),
            }
        )
    parent_offsets = add_cell_offsets(
        cells.groupBy(parent_keys).agg(F.sum("amount").alias("amount")),
        group_cols,
        outer_cols,
    )
    return cells.join(parent_offsets.drop("amount"), parent_keys).withColumn(
        "before", col("before") + local_offset
    )


def exclusive_prefix_sum(
    amount: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Sum ``amount`` over the preceding rows of the window partition. Tied rows are still accumulated one at a time."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(window) - amount
