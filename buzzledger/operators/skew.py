"""Skew-resistant joins and aggregations, for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
)

from buzzledger import limits

# Any key outside the 1,000 largest has under 0.1% of the rows, and gets no skew handling.
MAX_HOT_KEYS = 1000
# A group at the size limit yields about this many sampled rows, enough to estimate its size within a few percent.
SAMPLED_ROWS_AT_LIMIT = 1000
# By default Spark does not split input into smaller scan tasks than this, however expensive the data is to process.
SMALLEST_SPLIT_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 64


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Sample ``df`` for keys whose groups are too large for one task. They only affect the query plan, never the results."""
    max_group_rows = limits.get_max_group_rows(df.sparkSession)
    # Skip the sampling job when the input has fewer bytes than the per-task row limit.
    if _estimate_size_bytes(df) < max_group_rows:
        return []
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / max_group_rows)
    key_counts = df.selectExpr(*keys).sample(fraction, seed=1).groupBy(*keys).count()
    return (
        key_counts.filter(f"count > {max_group_rows * fraction}")
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting the hot keys of ``df`` across all tasks.

    Adaptive query execution cannot split a skewed join whose other side was just aggregated on the same key, which
    is the usual case here. ``probe`` is a cheaper DataFrame with the same hot keys, sampled instead of ``df``.
    """
    return salted_join(
        df,
        lookup_df,
        key,
        [row[key] for row in find_hot_keys(df if probe is None else probe, [key])],
        how,
    )


def lookup_join_on(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` on a composite key. As in a regular join, a null in any key column never matches."""

    def with_join_key(source_df: DataFrame) -> DataFrame:
        return source_df.withColumn(
            "_key", to_json(array(*(col(key).cast("string") for key in keys)))
        )

    keyed_lookup_df = with_join_key(lookup_df.dropna(subset=list(keys))).drop(*keys)
    return lookup_join(
        with_join_key(df),
        keyed_lookup_df,
        "_key",
        how,
        with_join_key(df if probe is None else probe),
    ).drop("_key")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`lookup_join`, using precomputed ``hot_keys``."""
    if not hot_keys:
        return df.join(lookup_df, key, how)
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = col(key).isNull() | col(key).isin(hot_keys)
    # Hashing the partition ID spreads out exact duplicates. Unlike a random number, it is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), lit(num_salts))
    salted_df = df.withColumn("_salt", when(is_hot, salt).otherwise(0))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key with ``columns`` from its first row. Partial aggregation shrinks each group before the shuffle."""
    return _pick_row("min_by", df, keys, order, columns)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key with ``columns`` from its last row."""
    return _pick_row("max_by", df, keys, order, columns)


def _pick_row(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
):
    agg_expr = expr(
        f"{agg_func}(struct({', '.join(columns)}), struct({', '.join(order)})) AS picked"
    )
    return df.groupBy(*keys).agg(agg_expr).selectExpr(*keys, "picked.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``place``.

    Spark also applies a row-number limit in every map task, so a hot group is truncated before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast size limit, measuring its rows as strings."""
    size_bytes = df.selectExpr(
        f"sum(octet_length(string(struct(*))) + {ROW_OVERHEAD_BYTES})"
    ).first()[0]
    return (size_bytes or 0) <= limits.get_max_broadcast_bytes(df.sparkSession)


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will auto-broadcast ``df`` in a join, based on its file sizes. Does not trigger a job."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to have one split per core. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if _estimate_size_bytes(df) < num_cores * SMALLEST_SPLIT_BYTES
        else df
    )


def cluster_by_column(df: DataFrame, column: str) -> DataFrame:
    """Sort before writing so that each ``column`` value lands in one file. Inputs under one split are not shuffled."""
    return (
        df.sortWithinPartitions(column)
        if _estimate_size_bytes(df) < SMALLEST_SPLIT_BYTES
        else df.orderBy(column)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate from file sizes, without triggering a job. It is very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
