"""Skew-safe row numbers, running totals and lag/lead within groups of any size.

A window function processes each group in a single task. Groups too large for that are split into ordered blocks: one
window runs within each block, and a second one, over one or two rows per block, propagates values across blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, struct, when

from buzzledger.operators.skew import find_hot_keys

QUANTILE_BLOCKS = 2048


@dataclass(frozen=True)
class GroupOrdering:
    """Windows partitioned by ``keys`` and sorted by ``order``, which must have no ties. See :func:`plan_ordering`."""

    keys: Sequence[str]
    order: Sequence[str]
    add_block: Callable[[DataFrame], DataFrame] | None = None

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        return self.running_total(df, lit(1), output_col)

    def running_total(
        self, df: DataFrame, amount: Column, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of ``amount`` within each group, including the current row."""
        if self.add_block is None:
            return df.withColumn(
                output_col,
                F.sum(amount).over(_cumulative_window(self.keys, self.order)),
            )
        block_keys = [*self.keys, "_block"]
        df = self.add_block(df)
        block_totals = df.groupBy(block_keys).agg(F.sum(amount).alias("_total"))
        block_offset = F.sum("_total").over(
            _cumulative_window(self.keys, ["_block"])
        ) - col("_total")
        df = df.join(
            block_totals.select(*block_keys, block_offset.alias("_earlier")), block_keys
        )
        total = col("_earlier") + F.sum(amount).over(
            _cumulative_window(block_keys, self.order)
        )
        return df.withColumn(output_col, total).drop("_block", "_earlier")

    def previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with ``columns`` from the previous row (lag); null for a group's first row."""
        return self._neighbour(df, columns, "previous", 1)

    def following(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``following`` struct with ``columns`` from the next row (lead); null for a group's last row."""
        return self._neighbour(df, columns, "following", -1)

    def _neighbour(
        self, df: DataFrame, columns: Sequence[str], output_col: str, offset: int
    ) -> DataFrame:
        lagged = lag(struct(*columns), offset)
        if self.add_block is None:
            return df.withColumn(
                output_col,
                lagged.over(Window.partitionBy(*self.keys).orderBy(*self.order)),
            )
        block_window = Window.partitionBy(*self.keys, "_block").orderBy(*self.order)
        is_interior = lag(lit(True)).over(block_window) & lead(lit(True)).over(
            block_window
        )
        # The first and last rows of each block get a null _inner_block, so they share a partition in the second window.
        df = self.add_block(df).withColumns(
            {
                output_col: lagged.over(block_window),
                "_inner_block": when(is_interior, col("_block")),
            }
        )
        boundary_window = Window.partitionBy(*self.keys, "_inner_block").orderBy(
            *self.order
        )
        return df.withColumn(
            output_col, coalesce(output_col, lagged.over(boundary_window))
        ).drop("_block", "_inner_block")


def plan_ordering(
    probe: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
) -> GroupOrdering:
    """Choose plain or block-partitioned windows from the group sizes in ``probe`` (the input, or a cheaper superset).

    ``block`` must be non-null and non-decreasing in the sort order. If it is omitted, blocks are split at the
    quantiles of the first order column, which must then be numeric.
    """
    if not find_hot_keys(probe, keys):
        return GroupOrdering(keys, order)
    if block is not None:
        return GroupOrdering(keys, order, lambda df: df.withColumn("_block", block))
    probabilities = [i / QUANTILE_BLOCKS for i in range(1, QUANTILE_BLOCKS)]
    quantiles = sorted(
        set(probe.approxQuantile(order[0], probabilities, 0.5 / QUANTILE_BLOCKS))
    )
    bucketizer = Bucketizer(
        splits=[float("-inf"), *quantiles, float("inf")],
        inputCol=order[0],
        outputCol="_block",
    )
    return GroupOrdering(keys, order, bucketizer.transform)


def plan_listing_order(probe: DataFrame, *leading_cols: str) -> GroupOrdering:
    """Order each run's rows by ``leading_cols``, then by listing position. A block spans at most 65,536 positions."""
    block = expr(
        f"struct({', '.join([*leading_cols, 'page_no'])}, shiftright(row_pos, 16) AS stretch)"
    )
    return plan_ordering(
        probe, ["run_id"], [*leading_cols, "page_no", "row_pos"], block
    )


def _cumulative_window(keys: Sequence[str], order: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
