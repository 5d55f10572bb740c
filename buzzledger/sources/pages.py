"""Read stored listing pages in any of the supported crawler output formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from buzzledger.functions.text import decode_utf8
from buzzledger.operators.extract import PAGE_KEY
from buzzledger.operators.records import filter_page_range
from buzzledger.operators.skew import last_row_per_key
from buzzledger.profiles import Profile
from buzzledger.sources import schemas
from buzzledger.sources.drop_folder import read_files
from buzzledger.sources.state import UpsertTable

PAGE_FORMATS = ("parquet", "files", "store")
PAGE_PATH_PATTERN = r"\A([0-9]{1,18})/page-([0-9]{1,18})\.html\z"
UPLOAD_SCHEMA = "run_id bigint, page_no bigint, path string, modified_at timestamp_ntz"


def scan_pages(
    spark: SparkSession, path: str, page_format: str, profile: Profile
) -> DataFrame:
    """Read pages with ``run_id``, ``page_no`` and ``html`` from a Parquet table, uploaded files or a page store."""
    if page_format == "parquet":
        return spark.read.schema(schemas.LISTING_PAGES).parquet(path)
    if page_format == "files":
        return get_latest_pages(read_files(spark, path, schemas.PAGE_FILES), profile)
    if page_format == "store":
        return open_page_table(spark, path).read()
    raise ValueError(
        f"Unknown page format {page_format!r}: use one of {', '.join(PAGE_FORMATS)}"
    )


def open_page_table(spark: SparkSession, store_path: str) -> UpsertTable:
    """Open a page store's table of decoded pages."""
    return UpsertTable(
        spark, f"{store_path}/pages", f"{UPLOAD_SCHEMA}, html string", PAGE_KEY
    )


def with_page_key(files: DataFrame) -> DataFrame:
    """Add ``run_id`` and ``page_no``, parsed from ``<run_id>/page-<page_no>.html``. Both are null for other paths."""
    key_columns = (
        regexp_extract("path", PAGE_PATH_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    return files.withColumns(dict(zip(PAGE_KEY, key_columns)))


def get_latest_pages(files: DataFrame, profile: Profile) -> DataFrame:
    """Return each page in the profile's range with the ``html`` of its latest upload, even if empty or truncated."""
    uploads = filter_page_range(with_page_key(files), profile)
    latest_uploads = last_row_per_key(
        uploads, PAGE_KEY, ["modified_at", "path"], ["path", "modified_at", "content"]
    )
    return latest_uploads.withColumn("html", decode_utf8("content")).drop("content")
