"""Export each run's mentions as a date-partitioned, spreadsheet-ready CSV file.

Each run gets one file in ``date_key=<yyyyMMdd>/run_id=<id>``, regardless of size. The file starts with a byte order
mark and the header, even if the run has no mentions. It is published atomically to that partition, so a file is never
visible without its date.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, posexplode, regexp_replace

from buzzledger import limits
from buzzledger.functions.csv_text import BYTE_ORDER_MARK, join_fields
from buzzledger.operators.mentions import MENTION_FIELDS
from buzzledger.operators.ordering import plan_ordering
from buzzledger.operators.records import POSITION_COLUMNS
from buzzledger.sources import folders, run_files
from buzzledger.sources.state import BatchLog
from buzzledger.sources.tables import NULL_PARTITION, materialize, read_folders

# Column headers for brand, post number, title, link, time, views, replies and sentiment.
CSV_HEADER = (
    "브랜드",
    "글번호",
    "제목",
    "링크",
    "작성시간",
    "조회수",
    "댓글수",
    "감성",
)
PARTITION_COLUMNS = ["date_key", "run_id"]
RECORD_SCHEMA = "run_id bigint, record_no bigint, date_key string, record string"
# Quote a field only if it contains a comma, a quote or a line break. The writer also quotes fields that start with
# its comment character, so that is set to a character that needs quoting anyway.
MINIMAL_QUOTING = {
    "escape": '"',
    "comment": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MAX_WHOLE_FILE_BYTES = 16 << 20
TOMBSTONE_NOTE = (
    "This run was handled again. It failed, or its file is under another date."
)

_PARTITION_PATH_EXPR = (
    f"'date_key=' || nvl(date_key, '{NULL_PARTITION}') || '/run_id=' || run_id"
)
_FILE_PATH_PATTERN = r"(^|.*/)date_key=([^/]+)/run_id=([^/]+)/mentions-[^/]*\.csv$"


def export_csv(
    mentions: DataFrame,
    run_dates: DataFrame,
    path: str,
    replacing: DataFrame | None = None,
) -> None:
    """Write one file per run in ``run_dates``, with mentions in crawl order. Other runs' files are left untouched.

    Each task only sorts a run's rows, spilling if needed, and streams them to the file. ``replacing`` lists the runs
    being exported plus any whose file should be removed.

    Each partition is logged in ``_exported`` before it is written, so a run's previous file can be found without a
    directory scan, even if its date was resolved later. A stale file is replaced with a tombstone only after the new
    one is committed.
    """
    spark = mentions.sparkSession
    export_log = BatchLog(spark, f"{path}/_exported", "date_key string, run_id bigint")
    batch_id = export_log.next_batch()
    partitions = export_log.write(run_dates.select(PARTITION_COLUMNS), batch_id)

    if uri := run_files.arrow_address(spark, path):
        line = concat(join_fields(MENTION_FIELDS), lit("\n"))
        lines = _build_ordered_lines(
            mentions, partitions, PARTITION_COLUMNS[::-1]
        ).withColumns({"folder": expr(_PARTITION_PATH_EXPR), "line": line})
        with folders.scratch_scope(spark):
            skipped_folders = materialize(run_files.write_files(lines, uri))
            if skipped_folders.count():
                _overwrite_partitions(
                    mentions,
                    partitions.join(
                        skipped_folders,
                        expr(f"folder = {_PARTITION_PATH_EXPR}"),
                        "left_semi",
                    ),
                    path,
                )
    else:
        _overwrite_partitions(mentions, partitions, path)

    if batch_id > 0:
        previous_partitions = export_log.read(before=batch_id).join(
            partitions if replacing is None else replacing, "run_id", "left_semi"
        )
        stale_partitions = previous_partitions.join(
            partitions, PARTITION_COLUMNS, "left_anti"
        ).distinct()
        _partition_overwrite_writer(
            stale_partitions.withColumn("note", lit(TOMBSTONE_NOTE)), "_withdrawn"
        ).text(path)


def download_name(path_column: str) -> Column:
    """Rewrite export paths as ``run_id=<id>/mentions_<yyyyMMdd>.csv``, stable across reruns. Keep other paths as is."""
    return regexp_replace(
        path_column, _FILE_PATH_PATTERN, "$1run_id=$3/mentions_$2.csv"
    )


def read_exported_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of every exported record, keyed by run and ``record_no``. Record 0 is the header.

    Executors list the folders. Each file that fits in one split is read whole, which avoids shuffling its records.
    """
    if not folders.exists(spark, path):
        return read_folders(spark, RECORD_SCHEMA, [])
    uri = run_files.arrow_address(spark, path)
    if uri is None:
        return _read_by_lines(spark, path, [path])

    files = materialize(run_files.list_files(spark, uri))
    split_bytes = spark._jconf.filesMaxPartitionBytes()
    is_small = f"nvl(size <= {min(split_bytes, MAX_WHOLE_FILE_BYTES)}, false)"
    small_file_bytes, fallback_folders = files.selectExpr(
        f"zeroifnull(sum(size) FILTER (WHERE {is_small}))",
        f"collect_list(folder) FILTER (WHERE NOT {is_small})",
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, small_file_bytes // split_bytes
    )
    small_files = run_files.read_files(
        files.filter(is_small).repartition(num_partitions, "folder"), uri
    ).selectExpr(
        "try_cast(substring_index(folder, '=', -1) AS BIGINT) AS run_id",
        f"nullif(regexp_extract(folder, '=([^/]*)'), '{NULL_PARTITION}') AS date_key",
        "records",
    )
    exploded = small_files.select(
        *PARTITION_COLUMNS, posexplode("records").alias("record_no", "record")
    )
    records = exploded.selectExpr(
        "run_id", "bigint(record_no)", "date_key", "string(record)"
    )
    return (
        records.union(
            _read_by_lines(
                spark, path, [f"{path}/{folder}" for folder in fallback_folders]
            )
        )
        if fallback_folders
        else records
    )


def _read_by_lines(spark: SparkSession, base_path: str, paths: list[str]) -> DataFrame:
    """Read the records in the given folders under ``base_path`` with Spark's text reader.

    Files are read line by line, with large files split across tasks. Quotes are balanced, so a line starts a record if
    and only if the preceding lines contain an even number of them. Otherwise it continues a quoted field.
    """
    files = (
        spark.read.schema("value string, date_key string")
        .options(lineSep="\n", basePath=base_path)
        .text(paths)
    )
    # run_id comes from partition discovery, so the column is missing if no run has a file.
    if "run_id" not in files.columns:
        return read_folders(spark, RECORD_SCHEMA, [])
    files = files.withColumn("run_id", col("run_id").cast("bigint"))
    # Line IDs increase monotonically within a split, and splits are ordered by start offset.
    lines = files.selectExpr(
        "*",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
    )
    lines = lines.withColumn(
        "quotes", expr("octet_length(value) - octet_length(replace(value, '\"'))")
    )
    large_files = files.filter(
        f"_metadata.file_size > {limits.get_max_group_rows(spark)}"
    )
    file_ordering = plan_ordering(
        large_files, PARTITION_COLUMNS[::-1], ["split", "line"], block=col("split")
    )

    with_quote_counts = file_ordering.running_total(
        lines, col("quotes"), "quotes_so_far"
    )
    numbered_lines = file_ordering.running_total(
        with_quote_counts, expr("1 - (quotes_so_far - quotes) % 2"), "begun"
    )
    records = numbered_lines.groupBy("run_id", "date_key", "begun").agg(
        expr(
            "array_join(sort_array(collect_list(struct(split, line, value))).value, '\n') AS record"
        )
    )
    return records.selectExpr("run_id", "begun - 1 AS record_no", "date_key", "record")


def _build_ordered_lines(
    mentions: DataFrame, partitions: DataFrame, sort_columns: list[str]
) -> DataFrame:
    """Return each run's header and mentions as string columns, sorted and contiguous within one Spark partition."""
    headings = (BYTE_ORDER_MARK + CSV_HEADER[0], *CSV_HEADER[1:])
    # Header rows have null position columns, so they sort first.
    header_rows = partitions.select(
        "run_id",
        *(lit(heading).alias(name) for heading, name in zip(headings, MENTION_FIELDS)),
    )
    data_rows = mentions.selectExpr(
        *POSITION_COLUMNS, *(f"string({name}) AS {name}" for name in MENTION_FIELDS)
    )
    rows_by_run = data_rows.unionByName(header_rows, True).repartition("run_id")
    joined = rows_by_run.join(partitions.hint("shuffle_hash"), "run_id")
    return joined.sortWithinPartitions(*sort_columns, "page_no", "row_pos").select(
        *PARTITION_COLUMNS, *MENTION_FIELDS
    )


def _overwrite_partitions(
    mentions: DataFrame, partitions: DataFrame, path: str
) -> None:
    """Export with Spark's CSV writer, which supports any file system and overwrites each run's whole partition."""
    _partition_overwrite_writer(
        _build_ordered_lines(mentions, partitions, PARTITION_COLUMNS), "mentions"
    ).options(**MINIMAL_QUOTING).csv(path)


def _partition_overwrite_writer(df: DataFrame, file_prefix: str) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite and starts file names with ``file_prefix``."""
    options = {
        "partitionOverwriteMode": "dynamic",
        "compression": "none",
        "mapreduce.output.basename": file_prefix,
    }
    return (
        df.write.options(**options, **folders.NO_CHECKSUM_OPTIONS)
        .partitionBy(PARTITION_COLUMNS)
        .mode("overwrite")
    )
