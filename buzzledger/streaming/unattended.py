"""Incremental monitor that handles partially delivered runs, duplicate pages and late pages.

There is no completion signal, so a run closes at a deadline measured from when its first page was stored. Until then
its pages and their parsed records are buffered in the output folder, where they survive restarts.

Event time is the latest ``stored_at`` in a delivery. A watermark would lag one batch behind that, and would drop late
pages instead of recording them.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from buzzledger.functions.clock import to_epoch_seconds
from buzzledger.functions.columns import collect_aggregate_literals
from buzzledger.jobs.monitor import Watch, export_ledger, write_batch_outputs
from buzzledger.jobs.reporting_state import PAGE_KEY_SCHEMA, OpenBatch, ReportingState
from buzzledger.jobs.together import run_concurrently
from buzzledger.operators.extract import PAGE_KEY, explode_page_records
from buzzledger.operators.mentions import select_sightings_and_rejects
from buzzledger.operators.ordering import plan_ordering
from buzzledger.operators.records import filter_page_range
from buzzledger.operators.runs import get_report_dates
from buzzledger.operators.skew import lookup_join
from buzzledger.sources import schemas
from buzzledger.sources.folders import scratch_scope
from buzzledger.sources.ledger_text import load_seen
from buzzledger.sources.state import BatchFolders
from buzzledger.sources.tables import materialize, read_folders
from buzzledger.streaming.inbox import process_available_batches, read_inbox

DEADLINE_MINUTES = 60
STORED_PAGE_KEY = [*PAGE_KEY, "stored_at"]
FINDING_SCHEMA = f"{schemas.LISTING_RECORDS}, views bigint, replies bigint, link string, reject_reason string, brand string"


class UnattendedMonitor:
    """Report runs in the order they close and record them in a ``journal``.

    As long as pages arrive in ``stored_at`` order, the output is unaffected by delivery boundaries, duplicates and
    restarts. ``ledger`` is the text ledger used to seed the stored ledger.
    """

    def __init__(
        self,
        ledger: str,
        output: str,
        config: Watch,
        deadline_minutes: int = DEADLINE_MINUTES,
    ):
        self.spark = config.runs.sparkSession
        self.ledger = ledger
        self.output = output
        self.watch = config
        self.deadline_minutes = deadline_minutes
        self.state = ReportingState(self.spark, output)
        self._open_pages = BatchFolders(
            self.spark,
            f"{output}/open_pages",
            f"{PAGE_KEY_SCHEMA}, stored_at timestamp_ntz",
        )
        self._open_findings = BatchFolders(
            self.spark, f"{output}/open_findings", FINDING_SCHEMA
        )

    def follow(self, inbox: str) -> None:
        """Process the pages received since the last call, and close runs whose deadline has passed in event time."""
        pages = read_inbox(self.spark, inbox, schemas.LISTING_PAGES)
        process_available_batches(
            pages, lambda incoming, _batch_id: self._advance(incoming), self.output
        )

    def close_overdue(self, now: datetime = datetime.max) -> None:
        """Close runs with a deadline before ``now`` (UTC) without waiting for later pages. Defaults to all runs."""
        with scratch_scope(self.spark):
            empty_df = read_folders(self.spark, schemas.LISTING_PAGES, [])
            self._advance(empty_df, lit(now.isoformat()).cast("timestamp_ntz"))

    def journal(self) -> DataFrame:
        """Return each closed run's accepted and late page counts so far, its outcome and the resulting ledger size."""
        late_counts = self.state.refused_pages.read().groupBy("run_id").count()
        runs = self.state.committed(self.state.journal_log).join(
            late_counts, "run_id", "left"
        )
        return runs.withColumn("late_pages", zeroifnull("count")).select(
            "run_id",
            "closed_at",
            "pages",
            "late_pages",
            "status",
            "rejects",
            "mentions",
            "ledger_size",
        )

    def open_pages(self) -> DataFrame:
        """Return the pages of runs that are still open."""
        return self._waiting(self._open_pages)

    def _waiting(self, table: BatchFolders) -> DataFrame:
        """Read the buffered rows. Each batch stores the full buffer, which spans at most one deadline interval."""
        return table.read_batches(range(self.state.ledger_log.next_batch())[-1:]).drop(
            "batch"
        )

    def _advance(self, incoming: DataFrame, now: Column | None = None) -> None:
        """Process one batch. Buffered rows share its batch id, so saving the ledger commits everything atomically."""
        state = self.state
        config = self.watch
        batch_id = self.state.publish()
        records = explode_page_records(
            filter_page_range(incoming, config.profile),
            config.profile.layout,
            STORED_PAGE_KEY,
        )
        parsed = select_sightings_and_rejects(
            records, config.brands, config.profile
        ).unionByName(self._waiting(self._open_findings), True)
        pages, findings = run_concurrently(
            self.spark,
            lambda: materialize(self._fates(incoming, now, batch_id)),
            lambda: materialize(parsed),
        )
        findings = findings.join(pages.drop("closed_at"), STORED_PAGE_KEY)
        accepted, late = (
            pages.filter(f"fate = '{status}'") for status in ("accepted", "late")
        )
        seed_ids = None if state.has_started() else load_seen(self.spark, self.ledger)
        batch, closing_runs, *_ = run_concurrently(
            self.spark,
            lambda: state.open_batch(
                batch_id,
                findings.filter("fate = 'accepted'"),
                accepted.select(*PAGE_KEY),
                seed_ids,
            ),
            lambda: materialize(_rank_closing_runs(accepted)),
            lambda: state.refused_pages.write(
                late.select(*PAGE_KEY), state.refused_pages.next_batch()
            ),
            lambda: self._open_pages.write(
                pages.filter("fate = 'open'").select(STORED_PAGE_KEY), batch_id
            ),
            lambda: self._open_findings.write(
                findings.filter("fate = 'open'").drop("fate"), batch_id
            ),
        )

        ranked_rows = lookup_join(
            batch.rows, closing_runs.select("run_id", "turn"), "run_id"
        )
        unseen = batch.unseen(
            materialize(ranked_rows), config.profile.strict, order="turn"
        )
        outcomes = write_batch_outputs(
            batch,
            unseen,
            get_report_dates(closing_runs, config.runs, config.profile),
            config,
        )
        state.journal_log.draft(
            _with_ledger_size(closing_runs, batch).join(
                outcomes.drop("report"), "run_id"
            ),
            batch_id,
        )
        batch.save_ledger()
        export_ledger(self.spark, self.output)

    def _fates(
        self, incoming: DataFrame, now: Column | None, batch_id: int
    ) -> DataFrame:
        """Classify unresolved incoming and buffered pages, adding ``fate`` and their run's ``closed_at``."""
        candidates = incoming.selectExpr(
            *STORED_PAGE_KEY, "stored_at AS arrived_at"
        ).unionByName(self.open_pages(), True)
        min_run_id, max_run_id, event_time = collect_aggregate_literals(
            candidates, "min(run_id)", "max(run_id)", "max(arrived_at)"
        )
        accepted = self.state.page_log.read(before=batch_id).selectExpr(
            "*", "'accepted' AS fate"
        )
        resolved = accepted.union(
            self.state.refused_pages.read().selectExpr("*", "'late'")
        )
        resolved_in_range = resolved.filter(
            col("run_id").between(min_run_id, max_run_id)
        )
        by_page = (
            filter_page_range(candidates, self.watch.profile)
            .unionByName(resolved_in_range, True)
            .groupBy(*PAGE_KEY)
        )
        # Window partitions are bounded: a run has at most one row per page in the page range.
        pages = by_page.agg(
            expr("min(stored_at) AS stored_at"), expr("min(fate) AS fate")
        ).selectExpr(
            "*",
            f"min(stored_at) OVER (PARTITION BY run_id) + INTERVAL {self.deadline_minutes} MINUTES AS closed_at",
            "any(fate = 'accepted') OVER (PARTITION BY run_id) AS is_finished",
        )
        # A page stored exactly at the deadline is still on time, and may arrive in the next delivery.
        is_overdue = col("closed_at") < (event_time if now is None else now)
        status_on_close = expr("if(stored_at <= closed_at, 'accepted', 'late')")
        status = (
            when(col("is_finished"), "late")
            .when(is_overdue, status_on_close)
            .otherwise("open")
        )
        return pages.filter("fate IS NULL").select(
            *STORED_PAGE_KEY, "closed_at", status.alias("fate")
        )


def _rank_closing_runs(accepted_pages: DataFrame) -> DataFrame:
    """Return each closing run with its page count and ``turn``, its rank in the order of ledger updates."""
    runs = accepted_pages.groupBy("run_id", "closed_at").agg(expr("count(*) AS pages"))
    with_seconds = runs.withColumn("seconds", to_epoch_seconds("closed_at"))
    return (
        plan_ordering(with_seconds, [], ["seconds", "run_id"])
        .number(with_seconds, "turn")
        .drop("seconds")
    )


def _with_ledger_size(closing_runs: DataFrame, batch: OpenBatch) -> DataFrame:
    additions = batch.additions()
    size_before = (
        batch.state.ledger()
        .union(additions.filter("run_id IS NULL"))
        .selectExpr("count(*)")
        .scalar()
    )
    run_counts = closing_runs.join(
        additions.groupBy("run_id").count(), "run_id", "left"
    )
    running_totals = plan_ordering(closing_runs, [], ["turn"]).running_total(
        run_counts, zeroifnull("count"), "added"
    )
    return running_totals.select(
        "run_id",
        "closed_at",
        "pages",
        (col("added") + size_before).alias("ledger_size"),
    )
