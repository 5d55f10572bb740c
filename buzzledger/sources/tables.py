"""Plain Parquet tables with idempotent writes, so rerunning a job does not duplicate rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from buzzledger.sources import folders

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def publish(df: DataFrame, output: str, table_name: str) -> DataFrame:
    """Write ``df`` as the next version of ``table_name`` under ``output`` and return the stored rows.

    Nothing is deleted, so the previous version remains current if the write fails.
    """
    return _write_and_reload(
        df, folders.next_version_path(df.sparkSession, f"{output}/{table_name}")
    )


def read_published(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read the latest complete version of a published table."""
    path = folders.latest_version_path(spark, f"{output}/{table_name}")
    if path is None:
        raise FileNotFoundError(f"{output}/{table_name} has no complete version")
    return spark.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it gives downstream steps
    column pruning and accurate size statistics for join planning.
    """
    return _write_and_reload(
        df, f"{folders.create_scratch_folder(df.sparkSession)}/rows"
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_folders(
    spark: SparkSession,
    schema: StructType | str,
    paths: Sequence[str],
    base_path: str | None = None,
):
    """Read zero or more Parquet folders, discovering partitions under ``base_path`` if it is given."""
    if not paths:
        return spark.read.schema(schema).parquet().limit(0)
    options = {"basePath": base_path} if base_path else {"recursiveFileLookup": True}
    return spark.read.schema(schema).options(**options).parquet(*paths)


def replace_rows(
    df: DataFrame,
    scope: DataFrame,
    path: str,
    partition_col: str,
    sort_cols: Sequence[str],
) -> None:
    """Replace all stored rows for the keys in ``scope`` with ``df``.

    ``scope`` contains the key column and ``partition_col``, which must be determined by the key and have low
    cardinality. Only the partitions in ``scope`` are read and rewritten.
    """
    existing = folders.list_partition_values(df.sparkSession, path, partition_col)
    affected = existing and existing & collect_partition_values(scope, partition_col)
    rewrite_partitions(
        df.hint("rebalance", partition_col),
        scope.drop(partition_col),
        path,
        partition_col,
        affected,
        sort_cols,
    )


def rewrite_partitions(
    df: DataFrame,
    keys: DataFrame,
    path: str,
    partition_col: str,
    affected: set[str],
    sort_cols: Sequence[str],
) -> None:
    """Write ``df`` to its partitions and rewrite the ``affected`` partitions without their old rows for ``keys``."""
    empty_partitions = set()
    if affected:
        is_replaced = expr(f"{keys.columns[0]} <=> replaced")
        existing = read_partitions(df, path, partition_col, affected)
        df = materialize(
            existing.join(
                keys.toDF("replaced").distinct(), is_replaced, "left_anti"
            ).unionByName(df)
        )
        empty_partitions = affected - collect_partition_values(df, partition_col)
    writer = df.sortWithinPartitions(partition_col, *sort_cols).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)
    # Dynamic partition overwrite skips partitions with no output rows, so clear those explicitly.
    for value in empty_partitions:
        df.drop(partition_col).limit(0).write.parquet(
            f"{path}/{partition_col}={value}", mode="overwrite"
        )


def read_partitions(
    template: DataFrame, path: str, partition_col: str, values: Collection[str]
) -> DataFrame:
    return read_folders(
        template.sparkSession,
        template.schema,
        [f"{path}/{partition_col}={v}" for v in values],
        path,
    )


def collect_partition_values(df: DataFrame, partition_col: str) -> set[str]:
    values = df.select(coalesce(col(partition_col).cast("string"), lit(NULL_PARTITION)))
    return {value for (value,) in values.distinct().collect()}
