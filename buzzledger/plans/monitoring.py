"""End-to-end monitoring pipelines and ledger maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from buzzledger.jobs import replay
from buzzledger.jobs.monitor import run_incremental, run_snapshot
from buzzledger.jobs.reporting_state import ReportingState
from buzzledger.operators import ledger
from buzzledger.operators.bloom import build_filter, might_contain
from buzzledger.operators.extract import explode_page_records
from buzzledger.operators.records import POSITION_COLUMNS, filter_page_range
from buzzledger.plans.archive import Archive
from buzzledger.profiles import INCREMENTAL, SNAPSHOT, Profile
from buzzledger.sources.folders import resolve_output_folder
from buzzledger.sources.ledger_text import load_seen, read_numbered_lines, save_seen
from buzzledger.sources.pages import scan_pages
from buzzledger.sources.tables import materialize, publish
from buzzledger.streaming.inbox import split_into_batches


def snapshot_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    profile: Profile = SNAPSHOT,
) -> DataFrame:
    """Return all brand mentions in the stored pages, writing a dated CSV file and a report for each run."""
    archive = Archive(spark, data_dir, profile)
    return run_snapshot(
        archive.table("listing_pages"),
        resolve_output_folder(spark, output, "snapshot"),
        archive.watch,
    )


def incremental_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    profile: Profile = INCREMENTAL,
) -> DataFrame:
    """Return previously unreported mentions in the stored pages, writing CSV files, reports and the updated ledger."""
    archive = Archive(spark, data_dir, profile)
    output = resolve_output_folder(spark, output, "incremental")
    return run_incremental(
        archive.table("listing_pages"),
        archive.path("seen_lines"),
        output,
        archive.watch,
    )


def backfill_new_mentions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the mentions that each run in the record archive should have reported, in a single batch."""
    archive = Archive(spark, data_dir)
    output = resolve_output_folder(spark, output, "backfill")
    return replay.backfill(
        archive.records,
        archive.seen,
        archive.brands,
        archive.sentiments,
        archive.profile,
        output,
    )


def backfill_all_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill new mentions against a single ledger for all runs, whether stored as records, pages or uploaded files."""
    archive = Archive(spark, data_dir)
    profile = archive.profile
    output = resolve_output_folder(spark, output, "backfill")
    records = archive.records.drop("stored_at")
    for table, page_format in (("listing_pages", "parquet"), ("page_files", "files")):
        pages = filter_page_range(
            scan_pages(spark, archive.path(table), page_format, profile), profile
        )
        records = records.unionByName(
            materialize(explode_page_records(pages, profile.layout))
        )
    return replay.backfill(
        records, archive.seen, archive.brands, archive.sentiments, profile, output
    )


def resume_stopped_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a crash before the ledger is saved, restart the job, and return what each run committed."""
    archive = Archive(spark, data_dir)
    output = resolve_output_folder(spark, output, "resume")
    inputs = (archive.seen, archive.brands, archive.sentiments, archive.profile)
    first_batch, _ = split_into_batches(archive.records, "run_id", 2)

    replay.report_unfinished_runs(ReportingState(spark, output), first_batch, *inputs)
    replay.write_unfinished_mentions(
        ReportingState(spark, output), archive.records, *inputs
    )
    replay.report_unfinished_runs(
        ReportingState(spark, output), archive.records, *inputs
    )
    return ReportingState(spark, output).account()


def strict_incremental_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return run outcomes in strict mode, where one unparseable, unseen record fails a run without updating the ledger."""
    archive = Archive(spark, data_dir)
    output = resolve_output_folder(spark, output, "strict")
    return replay.strict_replay(
        archive.records, archive.seen, archive.brands, archive.profile, output
    )


def quarantine_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the records that the incremental monitor cannot parse, with their raw cells and reject reason."""
    archive = Archive(spark, data_dir)
    output = resolve_output_folder(spark, output, "quarantine")
    return replay.quarantine(
        archive.records, archive.seen, archive.brands, archive.profile, output
    )


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose id is not in the initial ledger."""
    archive = Archive(spark, data_dir)
    return ledger.exclude_seen(
        archive.records.selectExpr(*POSITION_COLUMNS, "post_no", "title"), archive.seen
    )


def rewrite_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all mention ids into the text ledger, save it in numeric order, and return its lines."""
    archive = Archive(spark, data_dir)
    output = resolve_output_folder(spark, output, "ledger")
    seen = load_seen(spark, archive.path("seen_lines"))
    ledger_path = save_seen(
        ledger.merge_seen(seen, archive.sightings), f"{output}/ledger_text"
    )
    lines = read_numbered_lines(spark, ledger_path).join(
        seen.selectExpr("post_no", "true AS is_old"), "post_no", "left"
    )
    return lines.selectExpr("post_no", "line_no", "is_old IS NULL AS is_new")


def approx_seen_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check each listed id against a persisted Bloom filter of the ledger, which has no false negatives."""
    archive = Archive(spark, data_dir)
    bloom_filter = publish(
        build_filter(archive.seen, "post_no"),
        resolve_output_folder(spark, output, "filter"),
        "seen_filter",
    )
    ids = archive.records.select("post_no").filter("post_no != ''").distinct()
    return might_contain(ids, bloom_filter, "post_no", "maybe_seen")
