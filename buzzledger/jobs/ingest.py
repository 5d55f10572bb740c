"""Load the crawler's page files and the archive of CSV exports into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from buzzledger.jobs.together import run_concurrently
from buzzledger.operators.extract import PAGE_KEY
from buzzledger.profiles import Profile
from buzzledger.sources.csv_archive import parse_exports, type_records, with_export_date
from buzzledger.sources.csv_export import download_name
from buzzledger.sources.csv_lines import read_records
from buzzledger.sources.drop_folder import HIDDEN_PATH_PATTERN, read_folder
from buzzledger.sources.pages import (
    UPLOAD_SCHEMA,
    get_latest_pages,
    open_page_table,
    with_page_key,
)
from buzzledger.sources.state import BatchLog
from buzzledger.sources.tables import materialize, replace_rows


class PageStore:
    """Stores the decoded ``pages`` and a log of all ingested ``uploads``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.pages = open_page_table(spark, folder)
        self.uploads = BatchLog(spark, f"{folder}/uploads", UPLOAD_SCHEMA)

    def load(self, files: DataFrame, profile: Profile) -> None:
        """Upsert pages from files with ``path``, ``modified_at`` and ``content``. Idempotent and order-independent."""
        existing = self.pages.read().selectExpr(
            *PAGE_KEY, "struct(modified_at, path) AS stored"
        )
        incoming = get_latest_pages(files, profile).join(
            existing, list(PAGE_KEY), "left"
        )
        updates = incoming.filter(
            "stored IS NULL OR struct(modified_at, path) > stored"
        ).drop("stored")
        self.pages.apply(updates, self.pages.next_batch())

        incoming_uploads = with_page_key(files.select("path", "modified_at").distinct())
        new_uploads = incoming_uploads.join(
            self.uploads.read(), ["path", "modified_at"], "left_anti"
        )
        self.uploads.write(new_uploads, self.uploads.next_batch())

    def stray_files(self) -> DataFrame:
        """Return the uploads whose paths do not match the page naming pattern."""
        return (
            self.uploads.read().filter("run_id IS NULL").select("path", "modified_at")
        )

    def summary(self) -> DataFrame:
        """Return the upload count, length, U+FFFD count and checksum of each stored page."""
        upload_counts = (
            self.uploads.read().groupBy(*PAGE_KEY).agg(expr("count(*) AS uploads"))
        )
        page_stats = self.pages.read().selectExpr(
            *PAGE_KEY,
            "modified_at",
            "bigint(length(html)) AS chars",
            "(octet_length(html) - octet_length(replace(html, '\N{REPLACEMENT CHARACTER}'))) DIV 3 AS replaced",
            "sha2(html, 256) AS html_sha256",
        )
        return page_stats.join(upload_counts, list(PAGE_KEY)).selectExpr(
            *PAGE_KEY, "modified_at", "uploads", "chars", "replaced", "html_sha256"
        )


def import_exports(files: DataFrame, output: str) -> DataFrame:
    """Load CSV exports, given as ``path`` and ``content``, and return all their records.

    Valid records go to the ``mentions`` table and malformed ones, with their raw text, to ``quarantine``. Both are
    partitioned by export date. Re-importing a file replaces its existing rows.
    """
    return _store_exports(parse_exports(files), files, output)


def import_export_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Like :func:`import_exports`, but load the non-hidden files under a folder. Files may be of any size.

    Files written by a monitor are keyed by download name, so a re-exported run also replaces its existing rows.
    """
    files = read_folder(spark, folder).filter(~col("path").rlike(HIDDEN_PATH_PATTERN))
    records = read_records(spark, folder).withColumn("path", download_name("path"))
    return _store_exports(
        type_records(records), files.withColumn("path", download_name("path")), output
    )


def _store_exports(
    typed_records: DataFrame, files: DataFrame, output: str
) -> DataFrame:
    records = materialize(typed_records)
    replace_scope = with_export_date(files.select("path"))
    key_columns = ("path", "record_no")
    valid = records.filter("ok").drop("ok", "record")
    malformed = records.filter("NOT ok").select(*key_columns, "export_date", "record")
    run_concurrently(
        files.sparkSession,
        lambda: replace_rows(
            valid, replace_scope, f"{output}/mentions", "export_date", key_columns
        ),
        lambda: replace_rows(
            malformed, replace_scope, f"{output}/quarantine", "export_date", key_columns
        ),
    )
    return records.drop("record")
