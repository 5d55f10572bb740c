"""Audit queries for crawl quality, ledger consistency and post history."""

from pyspark.sql import DataFrame, SparkSession

from buzzledger.analytics import crawl, ledger_effects, post_history
from buzzledger.operators.posts import resolve_posted_times
from buzzledger.plans.archive import Archive
from buzzledger.sources.csv_archive import parse_exports
from buzzledger.sources.folders import resolve_output_folder
from buzzledger.sources.tables import publish


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's pages by status: missing, blank, no rows, layout drift or healthy."""
    archive = Archive(spark, data_dir)
    return crawl.page_health(archive.table("listing_pages"), archive.profile)


def post_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each board's crawled post numbers, giving an upper bound on missed posts."""
    archive = Archive(spark, data_dir)
    return crawl.number_gaps(archive.listed, archive.runs)


def run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's overlap with the previous run on its board, flagging complete listing turnover."""
    archive = Archive(spark, data_dir)
    return crawl.overlap_with_previous_run(archive.listed, archive.runs)


def missed_run_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a board's daily run is missing."""
    return crawl.missed_days(Archive(spark, data_dir).runs)


def page_depth_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each board's branded posts that would still be found at lower crawl depths."""
    archive = Archive(spark, data_dir)
    return crawl.yield_by_depth(archive.sightings, archive.runs, archive.profile)


def vanished_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branded posts that were removed from the listing rather than pushed beyond the crawled pages."""
    archive = Archive(spark, data_dir)
    return crawl.vanished_posts(
        archive.listed, archive.sightings, archive.runs, archive.sentiments
    )


def detection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from posting to detection for each board's branded posts."""
    archive = Archive(spark, data_dir)
    return crawl.detection_lags(archive.listed, archive.sightings, archive.runs)


def run_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's records by outcome: incomplete, seen, rejected, unbranded or reported."""
    archive = Archive(spark, data_dir)
    return ledger_effects.build_record_funnel(
        archive.records, archive.seen, archive.brands, archive.profile
    )


def refresh_reported_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest view and reply counts of reported posts, which go stale as each post is reported only once."""
    archive = Archive(spark, data_dir)
    return ledger_effects.compare_reported_and_latest_counts(
        archive.typed, archive.seen, archive.brands
    )


def late_arrival_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts attributed to the wrong run because of a late-arriving page from an earlier run."""
    archive = Archive(spark, data_dir)
    return ledger_effects.find_misdated_reports(archive.sightings, archive.seen)


def hidden_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branded notices that went unreported due to an id collision with another notice that has the same label."""
    archive = Archive(spark, data_dir)
    return ledger_effects.find_unreported_notices(archive.sightings, archive.seen)


def ledger_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts and notices that would be reported again if ledger ids expired N days after insertion."""
    archive = Archive(spark, data_dir)
    return ledger_effects.count_duplicates_by_retention(
        archive.sightings, archive.runs, archive.seen
    )


def reconcile_ledger_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger ids missing from the CSV exports, and exported ids missing from the ledger."""
    archive = Archive(spark, data_dir)
    return ledger_effects.reconcile_ledger_with_exports(
        archive.table("seen_lines"), parse_exports(archive.table("export_files"))
    )


def resolve_posted_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one local posting timestamp per post from the times and dates displayed in the listing."""
    archive = Archive(spark, data_dir)
    return resolve_posted_times(archive.listed, archive.runs)


def title_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each post's title history, showing edits that added, removed or changed its brand."""
    archive = Archive(spark, data_dir)
    versions = post_history.build_title_history(archive.listed, archive.brands)
    return publish(
        versions, resolve_output_folder(spark, output, "history"), "title_history"
    )


def view_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branded post's view growth rate between runs."""
    archive = Archive(spark, data_dir)
    return post_history.compute_view_rates(
        archive.sightings, archive.runs, archive.listed
    )


def link_post_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link post numbers that refer to the same post across renumbering and moves."""
    return post_history.resolve_post_identities(Archive(spark, data_dir).listed)
