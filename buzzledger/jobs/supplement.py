"""Backfill the posts that a live monitor's finished runs missed.

A finished run is never reopened, because its report has been sent and later runs depend on it. A post is therefore
missed if it appeared only on a late-arriving page, in a failed run, or in cells that the site had renamed. A
supplement reports these posts and adds them to the monitor's ledger so that later runs do not report them again.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from buzzledger.functions.columns import collect_aggregate_literals
from buzzledger.jobs.monitor import Watch
from buzzledger.jobs.reporting_state import ReportingState, in_blocks
from buzzledger.jobs.together import run_concurrently
from buzzledger.operators.extract import PAGE_KEY, explode_page_records
from buzzledger.operators.ledger import select_new_sightings
from buzzledger.operators.mentions import (
    MENTION_COLUMNS,
    MENTION_SCHEMA,
    SIGHTING_COLUMNS,
    select_mentions,
    sightings,
)
from buzzledger.operators.outcomes import OUTCOME_SCHEMA
from buzzledger.operators.records import POSITION_COLUMNS, filter_page_range
from buzzledger.operators.report import MAIL_SCHEMA
from buzzledger.operators.runs import join_runs, get_report_dates
from buzzledger.operators.skew import lookup_join_on
from buzzledger.sources.csv_export import export_csv
from buzzledger.sources.folders import scratch_scope
from buzzledger.sources.state import BatchLog
from buzzledger.sources.tables import materialize

TABLE_SCHEMAS = {
    "mentions": f"{MENTION_SCHEMA}, cause string",
    "reports": MAIL_SCHEMA,
    "outcomes": OUTCOME_SCHEMA,
}
CAUSE_EXPR = """CASE WHEN was_read IS NULL THEN 'late_page' WHEN status = 'failed' THEN 'failed_run'
                ELSE 'changed_rules' END AS cause"""


class SupplementStore:
    """Numbered supplements in the ``supplements`` folder of an incremental, continuous or unattended monitor.

    Like a monitor batch, each has ``mentions``, ``reports`` and ``outcomes``, plus its own CSV files. Writing its
    ledger entries commits it. The monitor's existing output is never modified.
    """

    def __init__(self, output: str, config: Watch):
        self.spark = config.runs.sparkSession
        self.folder = f"{output}/supplements"
        self.watch = config
        self.state = ReportingState(self.spark, output)
        self._tables = {
            name: BatchLog(self.spark, f"{self.folder}/{name}", schema)
            for name, schema in TABLE_SCHEMAS.items()
        }

    def read(self, table: str = "mentions") -> DataFrame:
        """Read a table across all committed supplements. A mention's ``cause`` is the first of these that applies:

        - 'late_page': the page arrived after its run had finished.
        - 'failed_run': the run failed because of a malformed record.
        - 'changed_rules': the monitor parsed the page with different selectors or aliases.
        """
        return self._tables[table].read(before=self._publish())

    def issue(self, pages: DataFrame) -> bool:
        """Write a supplement for unreported posts on the pages of finished runs, and return whether there were any.

        Each post is assigned to the lowest of these runs that contains it. Malformed records are skipped, even under a
        strict profile. The call is idempotent: a rerun finds nothing, and a retry after a crash rewrites the same
        supplement.
        """
        config, batch_id = self.watch, self._publish()

        def stage_table(name: str, df: DataFrame) -> DataFrame:
            return self._tables[name].draft(df, batch_id)

        with scratch_scope(self.spark):
            missed = materialize(self._missed(pages))
            if missed.isEmpty():
                return False
            mentions = missed.drop("cause")
            report_dates = materialize(
                get_report_dates(missed, config.runs, config.profile)
            )
            csv_path = f"{self.folder}/csv/batch={batch_id}"
            finished_runs = self.state.finished_runs()
            run_concurrently(
                self.spark,
                lambda: stage_table("mentions", missed),
                lambda: config.write_reports(
                    mentions, mentions.limit(0), report_dates, stage_table
                ),
                lambda: export_csv(
                    mentions, report_dates, csv_path, replacing=finished_runs
                ),
            )
            new_entries = (
                mentions.filter("post_no != ''").select("post_no", "run_id").distinct()
            )
            self.state.supplement_log.write(in_blocks(new_entries), batch_id)
        self._publish()
        return True

    def _missed(self, pages: DataFrame) -> DataFrame:
        """Find unreported mentions, reading only the history in the pages' run range and their ids' ledger blocks."""
        state = self.state
        config = self.watch
        profile = self.watch.profile
        in_run_range = col("run_id").between(
            *collect_aggregate_literals(pages, "min(run_id)", "max(run_id)")
        )
        statuses = (
            state.committed(state.outcome_log)
            .filter(in_run_range)
            .select("run_id", "status")
        )
        parsed = sightings(
            explode_page_records(filter_page_range(pages, profile), profile.layout),
            config.brands,
            profile,
        )
        candidates = materialize(
            join_runs(
                parsed.select(*SIGHTING_COLUMNS), statuses, "left_semi", probe=pages
            )
        )

        new_sightings = select_new_sightings(
            candidates, state.ledger_near(candidates, state.publish()).select("post_no")
        )
        # Empty ids are never stored in the ledger, so those rows are deduplicated by position instead.
        reported = (
            state.mentions()
            .unionByName(self.read().drop("cause"))
            .filter(in_run_range)
            .filter("post_no = ''")
        )
        mentions = select_mentions(
            new_sightings.join(reported, list(POSITION_COLUMNS), "left_anti"),
            config.sentiments,
        )

        processed_pages = (
            state.committed(state.page_log)
            .filter(in_run_range)
            .withColumn("was_read", lit(True))
        )
        enriched = lookup_join_on(
            join_runs(mentions, statuses, probe=candidates),
            processed_pages,
            PAGE_KEY,
            "left",
            probe=candidates,
        )
        return enriched.selectExpr(*MENTION_COLUMNS, CAUSE_EXPR)

    def _publish(self) -> int:
        """Publish the last committed supplement, which a crash may have left staged, and return the next batch id."""
        batch_id = self.state.supplement_log.next_batch()
        for table in self._tables.values():
            table.publish(batch_id - 1)
        return batch_id
