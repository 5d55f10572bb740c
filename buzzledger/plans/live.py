"""Run the streaming jobs by replaying a stored table in batches. Each job stops and restarts between batches."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from buzzledger.plans.archive import Archive
from buzzledger.profiles import INCREMENTAL
from buzzledger.sources.folders import resolve_output_folder, create_scratch_folder
from buzzledger.streaming.completeness import track_completeness
from buzzledger.streaming.inbox import deliver_batches, split_into_batches
from buzzledger.streaming.monitor import run_continuous
from buzzledger.streaming.trackers import (
    BuzzEpisodes,
    DailyCounts,
    NegativeAlerts,
    Tracker,
    ViralPosts,
)
from buzzledger.streaming.unattended import UnattendedMonitor

PAGE_DELIVERIES = 3
DELIVERIES = 2


def continuous_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored pages as a stream and return the mention table, with each post reported in only one run."""
    archive = Archive(spark, data_dir)
    inbox = create_scratch_folder(spark)
    output = resolve_output_folder(spark, output, "continuous")
    for _ in deliver_batches(
        split_into_batches(archive.table("listing_pages"), "run_id", PAGE_DELIVERIES),
        inbox,
    ):
        mentions = run_continuous(
            spark, inbox, archive.path("seen_lines"), output, archive.watch
        )
    return mentions


def unattended_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay pages in arrival order through a strict monitor and return its journal.

    Each run is closed one hour after its first page arrives.
    """
    archive = Archive(spark, data_dir, replace(INCREMENTAL, strict=True))
    monitor = UnattendedMonitor(
        archive.path("seen_lines"),
        resolve_output_folder(spark, output, "unattended"),
        archive.watch,
    )
    inbox = create_scratch_folder(spark)
    for _ in deliver_batches(
        split_into_batches(archive.table("listing_pages"), "stored_at", DELIVERIES),
        inbox,
    ):
        monitor.follow(inbox)
    monitor.close_overdue()
    return monitor.journal()


def stream_daily_brand_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily brand sighting counts by sentiment, counting sightings over two days late separately."""
    return _replay_through_tracker(
        Archive(spark, data_dir), "stored_at", DailyCounts, output
    )


def stream_negative_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect three-day windows in which at least 25% of a brand's listed posts were negative."""
    return _replay_through_tracker(
        Archive(spark, data_dir), "stored_at", NegativeAlerts, output
    )


def stream_viral_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert when a branded post first crosses 1,000, 10,000 or 100,000 views."""
    return _replay_through_tracker(
        Archive(spark, data_dir), "run_id", ViralPosts, output
    )


def stream_buzz_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize negative sightings into episodes for each brand and board."""
    return _replay_through_tracker(
        Archive(spark, data_dir), "stored_at", BuzzEpisodes, output
    )


def stream_run_completeness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check whether all pages of each run arrived within an hour, using the page and run event streams."""
    archive = Archive(spark, data_dir)
    page_inbox = create_scratch_folder(spark)
    run_inbox = create_scratch_folder(spark)
    output = resolve_output_folder(spark, output, "completeness")
    # The job never reads page content, so drop it before writing to the inbox.
    page_batches = split_into_batches(
        archive.table("listing_pages").drop("html"), "stored_at", DELIVERIES
    )
    run_batches = split_into_batches(archive.table("crawl_runs"), "run_ts", DELIVERIES)
    for _ in zip(
        deliver_batches(page_batches, page_inbox),
        deliver_batches(run_batches, run_inbox),
    ):
        statuses = track_completeness(
            spark, page_inbox, run_inbox, output, archive.profile
        )
    return statuses


def _replay_through_tracker(
    archive: Archive, order_column: str, kind: type[Tracker], output: str | None
) -> DataFrame:
    inbox = create_scratch_folder(archive.spark)
    output = resolve_output_folder(archive.spark, output, kind.__name__)
    tracker = kind(
        output,
        archive.table("crawl_runs"),
        archive.brands,
        archive.sentiments,
        archive.profile,
    )
    for _ in deliver_batches(
        split_into_batches(archive.records, order_column, DELIVERIES), inbox
    ):
        tracker.follow(inbox)
    return tracker.read()
