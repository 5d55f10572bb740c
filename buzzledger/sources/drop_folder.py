"""Read drop folders containing the crawler's page files or exports from earlier monitors."""

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from buzzledger.functions.clock import EPOCH
from buzzledger.sources import folders

# Matches the names that Hadoop tools use for in-progress files, which Spark skips when scanning.
HIDDEN_PATH_PATTERN = r"(^|/)[._]|\._COPYING_(/|$)"
LISTING_THREADS = 16


def is_parquet_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one row per file, from either a folder of files or a ``.parquet`` table with the given schema."""
    return (
        spark.read.schema(schema).parquet(path)
        if is_parquet_table(path)
        else read_folder(spark, path)
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under the folder as a relative ``path``, ``modified_at`` and ``content``.

    Spark's scan lists and reads the files on any file system the session supports, and opens a file only if its content
    is selected. It skips empty and hidden files, but an empty upload still counts as a version of its page and a hidden
    file counts as an unexpected file. Both are added from a directory listing, hidden files with null content.
    """
    root = folders.qualify_path(spark, folder).rstrip("/") + "/"
    scanned_files = _scan(spark, root, "binaryFile").selectExpr(
        f"substring(path, {len(root) + 1}) AS path",
        "unix_millis(modificationTime) AS modified_ms",
        "content",
    )
    visible_files = scanned_files.filter(~col("path").rlike(HIDDEN_PATH_PATTERN))
    scanned_counts = dict(
        visible_files.groupBy(regexp_extract("path", "(?s).*/", 0)).count().collect()
    )
    schema = pa.schema(
        {"path": pa.string(), "modified_ms": pa.int64(), "content": pa.binary()}
    )
    skipped_files = spark.createDataFrame(
        pa.Table.from_pylist(
            list(_list_skipped_files(spark, root, scanned_counts)), schema
        )
    )
    modified_at = f"timestampadd(MILLISECOND, modified_ms, {EPOCH}) AS modified_at"
    return visible_files.union(skipped_files).selectExpr("path", modified_at, "content")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line of the non-hidden files under the folder as ``value``, with the file's relative ``path`` and size.

    LF is the only line separator. Large files are split across tasks; sort by ``split`` and ``line`` to restore order.
    """
    root = folders.qualify_path(spark, folder).rstrip("/") + "/"
    lines = _scan(spark, root, "text", lineSep="\n").selectExpr(
        f"substring(url_decode(replace(_metadata.file_path, '+', '%2B')), {len(root) + 1}) AS path",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
    )
    return lines.filter(~col("path").rlike(HIDDEN_PATH_PATTERN))


def _scan(
    spark: SparkSession, root: str, file_format: str, **options: str
) -> DataFrame:
    reader = spark.read.options(
        recursiveFileLookup=True, **options, **folders.NO_CHECKSUM_OPTIONS
    )
    return reader.load(re.sub(r"[][{}*?\\]", r"\\\g<0>", root), file_format)


def _list_skipped_files(
    spark: SparkSession, root: str, scanned_counts: dict[str, int]
) -> Iterator[dict]:
    """Yield empty and hidden files, inspecting only folders with more entries than ``scanned_counts`` accounts for."""

    def list_entries(parent: str) -> list[tuple[str, folders.FileEntry]]:
        entries = folders.entries(
            spark, root + parent, more_than=scanned_counts.get(parent, 0)
        )
        return [(parent + entry.name, entry) for entry in entries]

    parents = [""]
    with ThreadPoolExecutor(LISTING_THREADS) as pool:
        while parents:
            listings, parents = pool.map(list_entries, parents), []
            for path, entry in (item for listing in listings for item in listing):
                if entry.is_folder:
                    parents.append(f"{path}/")
                elif entry.size == 0 or re.search(HIDDEN_PATH_PATTERN, path):
                    yield {
                        "path": path,
                        "modified_ms": entry.modified_ms,
                        "content": None if entry.size else b"",
                    }
