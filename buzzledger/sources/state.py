"""Parquet-backed tables that persist a job's state between invocations.

State is written in batches numbered consecutively from 0. A batch is committed once Spark writes its ``_SUCCESS``
marker, and a retry overwrites the same batch, so a failure at any point neither loses nor duplicates data.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from buzzledger.sources import folders
from buzzledger.sources.tables import read_folders

MERGE_EVERY = 8


class BatchFolders:
    """A table stored as one ``batch=<n>`` folder per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def has(self, batch: int) -> bool:
        return folders.exists(self.spark, f"{self.folder(batch)}/_SUCCESS")

    def next_batch(self) -> int:
        """Return the first uncommitted batch id, using binary search to avoid listing the full history."""
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda batch: not self.has(batch),
        )

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Write ``df`` as this batch, overwriting any previous attempt, and return the stored rows."""
        df.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(
            self.folder(batch), mode="overwrite"
        )
        return read_folders(self.spark, self.schema, [self.folder(batch)])

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        return read_folders(
            self.spark,
            f"{self.schema}, batch bigint",
            list(map(self.folder, batches)),
            self.path,
        )


class BatchLog(BatchFolders):
    """An append-only table with tiered compaction.

    Every 8 batches are also compacted into one folder, every 8 of those into another, and so on, so the number of
    folders a read opens grows logarithmically with the history. Compacted copies and drafts use underscore-prefixed
    folders, which plain Parquet readers ignore. ``sort_fn`` optionally sorts the rows during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sort_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, path, schema)
        self._arrange = sort_fn

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        self._merge_before(batch)
        return super().write(df, batch)

    def draft(self, df: DataFrame, batch: int) -> DataFrame:
        """Stage the batch as a draft that is hidden from readers until it is published."""
        self._merge_before(batch)
        return self._beside("_drafts").write(df, batch)

    def publish(self, batch: int) -> None:
        """Move the batch's draft into the table. Do nothing if it is missing or already published."""
        drafts = self._beside("_drafts")
        if drafts.has(batch):
            folders.rename(self.spark, drafts.folder(batch), self.folder(batch))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an id below ``before``."""
        paths = []
        end = self.next_batch() if before is None else before
        compacted = self._beside("_merged")
        while end > 0:
            batch_count = (
                _compacted_batch_count(end)
                if end % MERGE_EVERY == 0 and compacted.has(end - 1)
                else 1
            )
            paths.append((compacted if batch_count > 1 else self).folder(end - 1))
            end -= batch_count
        return read_folders(self.spark, self.schema, paths)

    def _merge_before(self, batch: int) -> None:
        """Compact the preceding batches when due. They are immutable once ``batch`` has started."""
        compacted = self._beside("_merged")
        if batch > 0 and batch % MERGE_EVERY == 0 and not compacted.has(batch - 1):
            paths = [
                self.folder(batch_id)
                for batch_id in range(batch - _compacted_batch_count(batch), batch)
            ]
            compacted.write(
                self._arrange(read_folders(self.spark, self.schema, paths)), batch - 1
            )

    def _beside(self, name: str) -> BatchFolders:
        return BatchFolders(self.spark, f"{self.path}/{name}", self.schema)


def _compacted_batch_count(end: int) -> int:
    """Return the number of batches in the compacted folder that ends at ``end`` (exclusive)."""
    return (
        1
        if end % MERGE_EVERY
        else MERGE_EVERY * _compacted_batch_count(end // MERGE_EVERY)
    )


class UpsertTable:
    """A table with one row per key, stored as a changelog so that each batch writes only its changes.

    A snapshot is written every ``snapshot_every`` batches, which bounds the number of batches merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.keys = list(keys)
        self._snapshot_every = snapshot_every
        self._changes = BatchFolders(
            spark, f"{path}/changes", f"{schema}, removed boolean"
        )
        self._snapshots = BatchFolders(
            spark, f"{path}/snapshots", f"{schema}, removed boolean"
        )

    def next_batch(self) -> int:
        return self._changes.next_batch()

    def apply(
        self, df: DataFrame, batch: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete any keys in ``replacing`` that are missing from it."""
        if (
            batch > 0
            and batch % self._snapshot_every == 0
            and not self._snapshots.has(batch - 1)
        ):
            self._snapshots.write(
                self.read(before=batch).withColumn("removed", lit(False)), batch - 1
            )
        changes = df.withColumn("removed", lit(False))
        if replacing is not None:
            deleted_keys = replacing.select(self.keys).join(df, self.keys, "left_anti")
            changes = changes.unionByName(
                deleted_keys.withColumn("removed", lit(True)), allowMissingColumns=True
            )
        self._changes.write(changes, batch)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch ``before``."""
        batches = range(self.next_batch() if before is None else before)
        snapshot_candidates = reversed(
            batches[self._snapshot_every - 1 :: self._snapshot_every]
        )
        snapshot = next(filter(self._snapshots.has, snapshot_candidates), None)
        df = (
            self._changes.read_batches(batches[:1])
            if snapshot is None
            else self._snapshots.read_batches([snapshot])
        )
        if later_batches := batches[(snapshot or 0) + 1 :]:
            changes = self._changes.read_batches(later_batches)
            if len(later_batches) > 1:
                latest_batch_per_key = changes.groupBy(self.keys).agg(
                    F.max("batch").alias("batch")
                )
                changes = changes.join(
                    latest_batch_per_key, [*self.keys, "batch"], "left_semi"
                )
            df = (
                df.join(changes, self.keys, "left_anti")
                .unionByName(changes)
                .selectExpr(*df.columns)
            )
        return df.filter("NOT removed").drop("removed", "batch")
