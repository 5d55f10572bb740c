"""Read an inbox folder of Parquet files as a stream, and replay a stored table into an inbox."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from buzzledger.functions.columns import collect_aggregate_literals
from buzzledger.sources.folders import scratch_scope


def read_inbox(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    """Stream all Parquet files under ``inbox``. Files must be added atomically and never modified."""
    # By default Spark ignores new files that are more than a week older than the newest file it has seen.
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
        .parquet(inbox)
    )


def process_available_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: str,
    mode: str = "append",
) -> None:
    """Call ``handler`` with each micro-batch available since the checkpoint in ``output`` and its id, then stop.

    After a failure, the next call replays the same rows with the same batch id. Scratch tables are deleted when
    their batch ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def split_into_batches(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of a non-null numeric or time column. Equal values share a batch."""
    quantiles = (
        f"percentile_approx({column}, {i / num_batches})" for i in range(1, num_batches)
    )
    boundaries = (
        collect_aggregate_literals(df.select(column).distinct(), *quantiles)
        if num_batches > 1
        else []
    )
    is_after = [
        lit(True),
        *(col(column) > boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in zip(is_after, is_after[1:])
    ]


def deliver_batches(batches: list[DataFrame], inbox: str) -> Iterator[int]:
    """Write the batches to the inbox one at a time, yielding after each so that the caller can run its job."""
    for index, batch_df in enumerate(batches):
        batch_df.write.parquet(f"{inbox}/delivery-{index}")
        yield index
