"""End-to-end monitor pipeline that turns listing pages into mentions, CSV files and reports.

The output folder contains ``mentions``, ``quarantine`` (malformed records with their rejection reason), ``csv``,
``reports`` and per-run ``outcomes``. The incremental monitor also keeps its state there.

Failures are isolated per run. Under a strict profile, a run with a quarantined record fails: it produces no mentions,
file or report and adds nothing to the ledger. A run whose report exceeds the profile's size limit produces every
output except the report.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzledger.jobs.reporting_state import OpenBatch, ReportingState
from buzzledger.jobs.together import run_concurrently
from buzzledger.operators.extract import explode_page_records
from buzzledger.operators.ledger import merge_seen
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.mentions import (
    MENTION_SCHEMA,
    select_sightings_and_rejects,
    select_mentions,
)
from buzzledger.operators.outcomes import (
    OUTCOME_SCHEMA,
    build_size_limited_mails,
    compute_report_outcomes,
)
from buzzledger.operators.records import filter_page_range, select_rejects, filter_valid
from buzzledger.operators.report import render_report_mails
from buzzledger.operators.runs import get_report_dates
from buzzledger.operators.skew import lookup_join
from buzzledger.profiles import Profile
from buzzledger.sources.csv_export import export_csv
from buzzledger.sources.folders import scratch_scope
from buzzledger.sources.ledger_text import fingerprint_ledger, load_seen, save_seen
from buzzledger.sources.run_tables import RunRanges
from buzzledger.sources.tables import materialize, publish, read_folders

log = logging.getLogger(__name__)

# Callback that writes a DataFrame to the named output table and returns the stored rows.
StoreTable = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class Watch:
    """Matching and reporting settings for a monitor. ``runs`` provides run dates; ``display`` sets the brand order."""

    profile: Profile
    brands: Lexicon
    sentiments: Lexicon
    display: DataFrame
    runs: DataFrame

    def read(self, pages: DataFrame, page_keys: DataFrame) -> list[DataFrame]:
        """Materialize and return the pages' sightings and rejected records, and the report dates of their runs."""
        records = explode_page_records(
            filter_page_range(pages, self.profile), self.profile.layout
        )
        return run_concurrently(
            pages.sparkSession,
            lambda: materialize(
                select_sightings_and_rejects(records, self.brands, self.profile)
            ),
            lambda: materialize(get_report_dates(page_keys, self.runs, self.profile)),
        )

    def passing(self, report_dates: DataFrame, rejects: DataFrame) -> DataFrame:
        """Return ``report_dates``, excluding runs with rejected records if the profile is strict."""
        failed_runs = rejects.select("run_id").distinct()
        return (
            report_dates.join(failed_runs, "run_id", "left_anti")
            if self.profile.strict
            else report_dates
        )

    def write_outputs(
        self,
        mentions: DataFrame,
        rejects: DataFrame,
        report_dates: DataFrame,
        output: str,
        store: StoreTable,
    ) -> DataFrame:
        """Write the outcomes, reports, quarantine and CSV files for the given runs, and return the outcomes."""
        return run_concurrently(
            mentions.sparkSession,
            lambda: self.write_reports(mentions, rejects, report_dates, store),
            lambda: store("quarantine", rejects),
            lambda: export_csv(
                mentions,
                self.passing(report_dates, rejects),
                f"{output}/csv",
                replacing=report_dates,
            ),
        )[0]

    def write_reports(
        self,
        mentions: DataFrame,
        rejects: DataFrame,
        report_dates: DataFrame,
        store: StoreTable,
    ) -> DataFrame:
        """Write and return the runs' outcomes, and write their reports, skipping failed runs and oversized reports."""
        profile = self.profile
        outcomes = store(
            "outcomes",
            compute_report_outcomes(
                mentions, rejects, report_dates, self.display, profile
            ),
        )
        skipped_runs = outcomes.filter("report != 'written'").select("run_id")
        if skipped_count := skipped_runs.count():
            log.error(
                "%d runs failed or have a report that is too large; see the outcomes",
                skipped_count,
            )
            mentions = lookup_join(mentions, skipped_runs, "run_id", "left_anti")
            report_dates = report_dates.join(skipped_runs, "run_id", "left_anti")
        store(
            "reports",
            render_report_mails(
                mentions,
                report_dates,
                self.display,
                profile.template,
                profile.rows_per_mail,
            ),
        )
        return outcomes


def run_snapshot(pages: DataFrame, output: str, config: Watch) -> DataFrame:
    """Report and return every mention in the pages, whether or not it was reported before.

    A rerun overwrites the outputs of the runs in ``pages`` and leaves other runs untouched. If a run fails on the
    rerun, only its quarantined records and outcome remain.
    """
    spark = pages.sparkSession
    with scratch_scope(spark):
        (records, report_dates), run_ranges = run_concurrently(
            spark, lambda: config.read(pages, pages), lambda: RunRanges(pages)
        )

        def store_table(name: str, df: DataFrame) -> DataFrame:
            return run_ranges.replace(df, f"{output}/{name}")

        rejects, sightings = select_rejects(records).distinct(), filter_valid(records)
        if config.profile.strict:
            sightings = lookup_join(
                sightings, rejects.select("run_id").distinct(), "run_id", "left_anti"
            )
        mentions = store_table(
            "mentions", select_mentions(sightings, config.sentiments)
        )
        config.write_outputs(mentions, rejects, report_dates, output, store_table)
    return mentions


def process_new_runs(
    pages: DataFrame, seen: DataFrame | None, output: str, config: Watch
) -> bool:
    """Process the runs in ``pages`` that are not yet marked finished in ``output``, and return whether there were any.

    If there were, the ids in ``seen`` are merged into the ledger. Each post is reported in only one run, and the cost
    scales with the new runs.
    """
    spark = config.runs.sparkSession
    with scratch_scope(spark):
        batch = ReportingState(spark, output).begin(pages, seen)
        if batch is None:
            return False
        records, report_dates = config.read(batch.rows, batch.pages)
        write_batch_outputs(
            batch, batch.unseen(records, config.profile.strict), report_dates, config
        )
        batch.save_ledger()
    return True


def write_batch_outputs(
    batch: OpenBatch, unseen: DataFrame, report_dates: DataFrame, config: Watch
) -> DataFrame:
    """Write the files and stage the table rows for a batch's runs, and return their outcomes."""
    state = batch.state
    tables = {
        "quarantine": state.quarantine_log,
        "reports": state.report_log,
        "outcomes": state.outcome_log,
    }

    def stage_table(name: str, df: DataFrame) -> DataFrame:
        return tables[name].draft(df, batch.number)

    mentions = batch.write_mentions(unseen, config.sentiments)
    return config.write_outputs(
        mentions, select_rejects(unseen), report_dates, state.folder, stage_table
    )


def export_ledger(
    spark: SparkSession, output: str, seen: DataFrame | None = None
) -> str:
    """Save the stored ledger, merged with ``seen``, as the next version of ``ledger_text`` and return its path."""
    state = ReportingState(spark, output)
    stored_ledger = state.ledger()
    saved_path = save_seen(
        merge_seen(stored_ledger.limit(0) if seen is None else seen, stored_ledger),
        f"{output}/ledger_text",
    )
    if seen is None:
        state.record_import(fingerprint_ledger(spark, saved_path))
    return saved_path


def run_incremental(
    pages: DataFrame, ledger: str, output: str, config: Watch
) -> DataFrame:
    """Report the mentions that are in neither the text ledger nor an earlier run, and return the mention table.

    As the last step, the next text ledger is saved to ``ledger_text`` under the output folder. If interrupted, the
    same call resumes where the job left off. A text ledger is read only until it has been imported into the stored
    ledger, and again if it is edited. A text ledger saved by this job is never read.
    """
    spark = pages.sparkSession
    state = ReportingState(spark, output)
    fingerprint = fingerprint_ledger(spark, ledger)
    seen = None if state.has_imported(fingerprint) else load_seen(spark, ledger)
    if process_new_runs(pages, seen, output, config) and seen is not None:
        state.record_import(fingerprint)
        seen = None
    export_ledger(spark, output, seen)
    return state.mentions()


def read_mentions(spark: SparkSession, output: str) -> DataFrame:
    """Read the mention table from any monitor's output folder."""
    return read_folders(spark, MENTION_SCHEMA, [f"{output}/mentions"])


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the per-run outcomes from any monitor's output folder."""
    return read_folders(spark, OUTCOME_SCHEMA, [f"{output}/outcomes"])


def split_oversized_reports(output: str, config: Watch) -> DataFrame:
    """Split reports flagged as too large into emails within the size limit; publish and return ``report_parts``."""
    spark = config.runs.sparkSession
    report_dates = get_report_dates(
        read_outcomes(spark, output).filter("report = 'too_large'"),
        config.runs,
        config.profile,
    )
    mails = build_size_limited_mails(
        read_mentions(spark, output), report_dates, config.display, config.profile
    )
    return publish(mails, output, "report_parts")
