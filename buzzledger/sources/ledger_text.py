"""Read and write the ledger as UTF-8 text, one ID per line."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buzzledger.operators.ledger import parse_seen_ids, sort_seen
from buzzledger.operators.ordering import plan_ordering
from buzzledger.sources import folders, schemas

LINES_PER_FILE = 1_000_000


def load_seen(spark: SparkSession, path: str) -> DataFrame:
    """Load the seen IDs from the ledger at ``path``. A missing ledger is treated as empty.

    ``path`` is a text file, a folder written by :func:`save_seen`, or a ``.parquet`` table of lines.
    """
    if not folders.exists(spark, path):
        return parse_seen_ids(spark.createDataFrame([], schemas.SEEN_LINES))
    if path.rstrip("/").endswith(".parquet"):
        return parse_seen_ids(spark.read.schema(schemas.SEEN_LINES).parquet(path))
    return parse_seen_ids(
        spark.read.text(folders.latest_version_path(spark, path) or path).selectExpr(
            "value AS line"
        )
    )


def fingerprint_ledger(spark: SparkSession, path: str) -> str:
    """Fingerprint the ledger by its path, file sizes and modification times. Any edit or new version changes it."""
    if not folders.exists(spark, path):
        return json.dumps({"path": path, "files": []})
    version_path = folders.latest_version_path(spark, path) or path
    return json.dumps(
        {
            "path": folders.qualify_path(spark, version_path),
            "files": sorted(folders.entries(spark, version_path)),
        }
    )


def save_seen(
    seen_ids: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE
) -> str:
    """Write the IDs in ledger order as the next version under ``path``, and return that version's path.

    Concatenating the version's part files in numeric order gives the full ledger. Earlier versions are left
    untouched, and readers switch to the new version only once it is committed.
    """
    version_path = folders.next_version_path(seen_ids.sparkSession, path)
    writer = sort_seen(seen_ids.select("post_no")).write
    writer.options(
        maxRecordsPerFile=lines_per_file, **folders.SUCCESS_MARKER_OPTIONS
    ).text(version_path)
    return version_path


def read_numbered_lines(spark: SparkSession, version_path: str) -> DataFrame:
    """Read each ``post_no`` of a saved ledger with its 1-based ``line_no`` across all part files."""
    files = spark.read.text(version_path, wholetext=True).selectExpr(
        "bigint(regexp_extract(_metadata.file_name, '^part-([0-9]+)', 1)) AS task_no",
        "bigint(regexp_extract(_metadata.file_name, 'c([0-9]+)[.]txt', 1)) AS file_no",
        "split(trim(TRAILING '\n' FROM value), '\n') AS ids",
    )
    file_key = ["task_no", "file_no"]
    line_counts = files.selectExpr(*file_key, "size(ids) AS lines")
    end_offsets = plan_ordering(line_counts, [], file_key).running_total(
        line_counts, col("lines"), "last_line_no"
    )
    return (
        files.join(end_offsets, file_key)
        .selectExpr(
            "last_line_no - lines AS lines_before", "posexplode(ids) AS (at, post_no)"
        )
        .selectExpr("post_no", "lines_before + at + 1 AS line_no")
    )
