"""Reporting queries that produce CSV exports, report rows and HTML reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from buzzledger.jobs.replay import new_mentions, replay_reports
from buzzledger.operators import report, runs
from buzzledger.plans.archive import Archive
from buzzledger.profiles import INCREMENTAL, SNAPSHOT, ReportTemplate
from buzzledger.sources.csv_export import export_csv, read_exported_records
from buzzledger.sources.folders import resolve_output_folder
from buzzledger.sources.tables import publish

# Approximate size limit of a single team chat message.
MESSAGE_BYTES = 16 << 10


def stamp_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's local file date, report date and as-of labels."""
    dated_runs = runs.stamp_runs(
        Archive(spark, data_dir).table("crawl_runs"), INCREMENTAL
    )
    with_snapshot_label = runs.stamp_runs(dated_runs, SNAPSHOT, as_of="snapshot_as_of")
    return with_snapshot_label.selectExpr(
        "run_id", "date_key", "report_date", "as_of", "snapshot_as_of"
    )


def export_dated_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a dated CSV file for each run and read back the exported records."""
    archive = Archive(spark, data_dir)
    path = f"{resolve_output_folder(spark, output, 'export')}/csv"
    export_csv(
        archive.mentions,
        runs.get_report_dates(archive.records, archive.runs, archive.profile),
        path,
    )
    return read_exported_records(spark, path)


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's mentions in report order, with truncated titles."""
    archive = Archive(spark, data_dir)
    return report.report_rows(
        report.order_mentions(
            archive.mentions, archive.table("brand_display"), archive.records
        )
    )


def brand_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render an escaped HTML table of mentions for each run and displayed brand."""
    archive = Archive(spark, data_dir)
    brand_display = archive.table("brand_display")
    return report.render_brand_sections(
        archive.mentions, brand_display, archive.profile.template, probe=archive.records
    )


def run_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish an HTML report of new mentions for each registered run, with one section per brand."""
    archive = Archive(spark, data_dir)
    reports = report.run_reports(*_load_report_inputs(archive), probe=archive.records)
    return publish(reports, resolve_output_folder(spark, output, "reports"), "reports")


def report_mails(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the run reports as an email outbox, adding subject lines and splitting oversized reports into parts."""
    emails = report.render_report_mails(*_load_report_inputs(Archive(spark, data_dir)))
    return publish(emails, resolve_output_folder(spark, output, "mails"), "mails")


def report_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_report_bytes: int = MESSAGE_BYTES,
) -> DataFrame:
    """Summarize each run's rejects, new mentions, report size and number of size-limited report messages."""
    archive = Archive(
        spark, data_dir, replace(INCREMENTAL, max_report_bytes=max_report_bytes)
    )
    return replay_reports(
        archive.records,
        archive.seen,
        resolve_output_folder(spark, output, "outcomes"),
        archive.watch,
    )


def _load_report_inputs(
    archive: Archive,
) -> tuple[DataFrame, DataFrame, DataFrame, ReportTemplate]:
    mentions = new_mentions(
        archive.records,
        archive.seen,
        archive.brands,
        archive.sentiments,
        archive.profile,
    )
    stored_runs = archive.table("crawl_runs").join(
        archive.records.select("run_id").distinct(), "run_id", "left_semi"
    )
    report_dates = runs.stamp_runs(stored_runs, archive.profile)
    return (
        mentions,
        report_dates,
        archive.table("brand_display"),
        archive.profile.template,
    )
