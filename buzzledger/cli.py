"""Monitor forum listings for brand mentions. Paths may be local or on a cluster's file system or object store."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from buzzledger.analytics.layout_drift import (
    score_fallback_selectors,
    suggest_fallback_selectors,
)
from buzzledger.functions.text import decode_utf8
from buzzledger.jobs import monitor as monitors
from buzzledger.jobs.erasure import Publication
from buzzledger.jobs.export_audit import restore_monitor_exports
from buzzledger.jobs.ingest import PageStore, import_export_folder, import_exports
from buzzledger.jobs.monitor import Watch, run_incremental, run_snapshot
from buzzledger.jobs.repair import ReportedMentions
from buzzledger.jobs.reporting_state import ReportingState
from buzzledger.jobs.supplement import SupplementStore
from buzzledger.operators.ledger import merge_seen
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.records import with_post_number
from buzzledger.plans.archive import Archive
from buzzledger.plans.catalog import QUERIES
from buzzledger.profiles import INCREMENTAL, PROFILES, SNAPSHOT, Profile, ReportTemplate
from buzzledger.session import build_session
from buzzledger.sources import cosmetics, folders, schemas
from buzzledger.sources.csv_export import download_name
from buzzledger.sources.drop_folder import (
    HIDDEN_PATH_PATTERN,
    is_parquet_table,
    read_files,
)
from buzzledger.sources.ledger_text import load_seen, save_seen
from buzzledger.sources.pages import PAGE_FORMATS, scan_pages
from buzzledger.sources.tables import publish
from buzzledger.streaming.completeness import track_completeness
from buzzledger.streaming.monitor import run_continuous
from buzzledger.streaming.trackers import TRACKERS
from buzzledger.streaming.unattended import DEADLINE_MINUTES, UnattendedMonitor

Arguments = argparse.Namespace


def snapshot(spark: SparkSession, args: Arguments) -> None:
    """Report every mention in the pages."""
    watch = _build_monitor_config(spark, args, SNAPSHOT)
    run_snapshot(
        scan_pages(spark, args.pages, args.pages_format, watch.profile),
        args.output,
        watch,
    )


def incremental(spark: SparkSession, args: Arguments) -> None:
    """Report the mentions that were not reported before."""
    watch = _build_monitor_config(spark, args)
    run_incremental(
        scan_pages(spark, args.pages, args.pages_format, watch.profile),
        args.ledger,
        args.output,
        watch,
    )


def continuous(spark: SparkSession, args: Arguments) -> None:
    """Report the runs that have arrived in an inbox since the last call."""
    run_continuous(
        spark,
        args.inbox,
        args.ledger,
        args.output,
        _build_monitor_config(spark, args),
        args.save_ledger,
    )


def unattended(spark: SparkSession, args: Arguments) -> None:
    """Take in single pages from an inbox, and report the runs whose deadline has passed."""
    monitor = UnattendedMonitor(
        args.ledger,
        args.output,
        _build_monitor_config(spark, args),
        args.deadline_minutes,
    )
    monitor.follow(args.inbox)
    if args.close_before:
        monitor.close_overdue(args.close_before)
    monitor.journal().orderBy("closed_at", ascending=False).show(truncate=False)


def supplement(spark: SparkSession, args: Arguments) -> None:
    """Report what a monitor's finished runs missed on the pages, and enter it in the monitor's ledger."""
    watch = _build_monitor_config(spark, args)
    supplements = SupplementStore(args.output, watch)
    if not supplements.state.has_started():
        raise SystemExit(
            "A supplement needs the output folder of a monitor that keeps a ledger"
        )
    supplements.issue(scan_pages(spark, args.pages, args.pages_format, watch.profile))
    supplements.read().groupBy("cause").count().show()


def report_parts(spark: SparkSession, args: Arguments) -> None:
    """Write, in parts, the reports that a monitor listed as too large."""
    monitors.split_oversized_reports(args.output, _build_monitor_config(spark, args))


def restore_csv(spark: SparkSession, args: Arguments) -> None:
    """Compare a monitor's CSV files with its mention table, and write the missing, misdated and stale ones again."""
    audit = restore_monitor_exports(
        args.output, _build_monitor_config(spark, args), args.dry_run
    )
    audit.groupBy("finding").count().show()


def repair(spark: SparkSession, args: Arguments) -> None:
    """Correct a copy of a monitor's mentions and ledger by fallback selectors, by default those the pages suggest."""
    if folders.qualify_path(spark, args.output) == folders.qualify_path(
        spark, args.monitor
    ):
        raise SystemExit("A repair needs an output folder of its own")
    watch = _build_monitor_config(spark, args)
    profile = watch.profile
    pages = scan_pages(spark, args.pages, args.pages_format, watch.profile)
    if not args.fallback:
        fallbacks = suggest_fallback_selectors(score_fallback_selectors(pages, profile))
        print(f"Fallbacks suggested by the pages: {fallbacks}")
        profile = dataclasses.replace(
            profile, layout=profile.layout.with_fallbacks(fallbacks)
        )
    state = ReportingState(spark, args.monitor)
    reported = ReportedMentions(spark, args.output)
    if not reported.has_started():
        reported.start(state.mentions(), state.ledger().filter("run_id IS NULL"))
    reported.repair(pages, watch.brands, watch.sentiments, profile)
    reported.changes().groupBy("change").count().show()
    print(
        save_seen(
            merge_seen(state.ledger(), reported.ledger.read()),
            f"{args.output}/ledger_text",
        )
    )


def erase(spark: SparkSession, args: Arguments) -> None:
    """Erase further posts from the outputs that the query erase_vanished_posts has stored."""
    publication = Publication(args.output, _build_monitor_config(spark, args))
    if not publication.is_published() or not folders.exists(spark, args.posts):
        raise SystemExit(
            "Erasing needs the output folder of erase_vanished_posts and a file of post numbers"
        )
    publication.erase(
        with_post_number(load_seen(spark, args.posts)).select("post_number")
    )


def export_ledger(spark: SparkSession, args: Arguments) -> None:
    """Save a monitor's stored ledger as sorted text, and print where."""
    print(monitors.export_ledger(spark, args.output))


def track(spark: SparkSession, args: Arguments) -> None:
    """Update a live table from the records that have arrived in an inbox."""
    watch = _build_monitor_config(spark, args)
    tracker = TRACKERS[args.table](
        args.output, watch.runs, watch.brands, watch.sentiments, watch.profile
    )
    tracker.follow(args.inbox)
    tracker.read().show(truncate=False)


def completeness(spark: SparkSession, args: Arguments) -> None:
    """Update the status of the runs from an inbox of pages and one of run announcements."""
    track_completeness(
        spark, args.inbox, args.run_inbox, args.output, _build_profile(args)
    ).show(truncate=False)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load page files into a page store, and list the files that are not pages."""
    store = PageStore(spark, args.output)
    store.load(read_files(spark, args.files, schemas.PAGE_FILES), _build_profile(args))
    store.stray_files().show(truncate=False)


def import_csv(spark: SparkSession, args: Arguments) -> None:
    """Load dated CSV exports into a mention table."""
    if not is_parquet_table(args.files):
        import_export_folder(spark, args.files, args.output)
        return
    files = read_files(spark, args.files, schemas.EXPORT_FILES)
    visible = files.filter(~files.path.rlike(HIDDEN_PATH_PATTERN))
    import_exports(
        visible.select(download_name("path"), decode_utf8("content")).toDF(
            "path", "content"
        ),
        args.output,
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of tables, and show its first rows or store it as 'result'."""
    function = QUERIES[args.name]
    stores = "output" in inspect.signature(function).parameters
    result = (
        function(spark, args.data, args.output)
        if stores
        else function(spark, args.data)
    )
    if args.output:
        publish(result, args.output, "result")
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="buzzledger", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def options(*parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False, parents=parents)

    def command(
        run: Callable, *parents: argparse.ArgumentParser, **details
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents, **details
        )
        added.set_defaults(run=run)
        return added

    job = options()
    job.add_argument(
        "--output", required=True, help="folder for the job's tables, files and state"
    )
    site = options(job)
    site.add_argument(
        "--profile", choices=PROFILES, help="which aliases and labels to use"
    )
    site.add_argument(
        "--first-page", type=int, help="first page of a run to read (default 1)"
    )
    site.add_argument(
        "--last-page", type=int, help="last page of a run to read (default 20)"
    )
    watch = options(site)
    watch.add_argument(
        "--runs", required=True, help="Parquet table of run_id, run_ts and board"
    )
    watch.add_argument(
        "--keywords",
        help="folder of the three keyword tables (default: built-in cosmetics lists)",
    )
    monitor = options(watch)
    monitor.add_argument(
        "--strict",
        action="store_true",
        help="let an unreadable record fail its whole run",
    )
    monitor.add_argument(
        "--rows-per-mail",
        type=int,
        help="continue a report in a further part after so many rows",
    )
    monitor.add_argument(
        "--max-report-bytes",
        type=int,
        help="list a larger report instead of writing it",
    )
    monitor.add_argument(
        "--base-url", help="the site's origin, which is put before each href"
    )
    monitor.add_argument(
        "--template",
        type=_template,
        help="JSON file with the report's wording and styling",
    )
    monitor.add_argument(
        "--fallback",
        action="append",
        metavar="FIELD=SELECTOR",
        help="where else to look for a field, in order",
    )
    pages = options()
    pages.add_argument("--pages", required=True, help="the stored listing pages")
    pages.add_argument("--pages-format", choices=PAGE_FORMATS, default="parquet")
    ledger = options()
    ledger.add_argument(
        "--ledger", required=True, help="text ledger of reported ids; it need not exist"
    )
    inbox = options()
    inbox.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    files = options()
    files.add_argument(
        "--files",
        required=True,
        help="folder of files, or a .parquet table with a row for each",
    )

    command(snapshot, pages, monitor)
    command(incremental, pages, ledger, monitor)
    live = command(continuous, inbox, ledger, monitor)
    live.add_argument(
        "--save-ledger", action="store_true", help="also save the whole ledger as text"
    )
    alone = command(unattended, inbox, ledger, monitor)
    alone.add_argument(
        "--deadline-minutes",
        type=int,
        default=DEADLINE_MINUTES,
        help="from a run's first page on",
    )
    alone.add_argument(
        "--close-before",
        type=_utc_time,
        metavar="TIME",
        help="also close runs due before it, or 'now'",
    )
    command(supplement, pages, monitor)
    command(report_parts, monitor)
    command(restore_csv, watch).add_argument(
        "--dry-run", action="store_true", help="only store and show the findings"
    )
    command(repair, pages, monitor).add_argument(
        "--monitor", required=True, help="output folder of the monitor"
    )
    command(erase, monitor).add_argument(
        "--posts", required=True, help="text file with a post number on each line"
    )
    command(export_ledger, job)
    command(track, inbox, watch).add_argument("table", choices=TRACKERS)
    command(completeness, inbox, site).add_argument(
        "--run-inbox", required=True, help="inbox of run announcements"
    )
    command(ingest, files, site)
    command(import_csv, files, job)
    listing = "\n".join(
        f"  {name}\n      {function.__doc__}" for name, function in QUERIES.items()
    )
    queries = command(
        query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    queries.add_argument("name", choices=QUERIES, metavar="name")
    queries.add_argument("--data", required=True, help="folder of <table>.parquet")
    queries.add_argument(
        "--output", help="folder for the result and for what the query stores"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("buzzledger").setLevel(logging.INFO)
    args.run(build_session(dict(setting.split("=", 1) for setting in args.conf)), args)


def _template(path: str) -> ReportTemplate:
    return ReportTemplate(**json.loads(Path(path).read_text(encoding="utf-8")))


def _utc_time(text: str) -> datetime:
    """A time without a zone means UTC."""
    time = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _build_profile(args: Arguments, default: Profile = INCREMENTAL) -> Profile:
    given = {
        field.name: getattr(args, field.name, None)
        for field in dataclasses.fields(Profile)
    }
    overrides = {name: value for name, value in given.items() if value is not None}
    profile = PROFILES.get(args.profile, default)
    layout = profile.layout
    for fallback in getattr(args, "fallback", None) or []:
        name, _, selector = fallback.partition("=")
        layout = layout.with_fallbacks({name: [selector]})
    return dataclasses.replace(profile, layout=layout, **overrides)


def _build_monitor_config(
    spark: SparkSession, args: Arguments, default: Profile = INCREMENTAL
) -> Watch:
    profile = _build_profile(args, default)
    runs = spark.read.schema(schemas.CRAWL_RUNS).parquet(args.runs)
    if args.keywords:
        tables = Archive(spark, args.keywords, profile)
        return Watch(
            profile,
            tables.brands,
            tables.sentiments,
            tables.table("brand_display"),
            runs,
        )
    brands = Lexicon(cosmetics.build_brand_rules(spark, profile.aliases))
    return Watch(
        profile,
        brands,
        Lexicon(cosmetics.build_sentiment_rules(spark)),
        cosmetics.brand_display(spark),
        runs,
    )
