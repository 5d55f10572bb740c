"""State that the incremental jobs persist between invocations.

Each invocation processes all unfinished runs as one numbered batch. Its final write saves the new ledger entries and
commits the batch. Until then its outputs are only staged, and the next invocation rewrites the same batch.
"""

import hashlib
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from buzzledger.operators.extract import PAGE_KEY
from buzzledger.operators.ledger import REPORTING_RUN_EXPR, LEDGER_SCHEMA, filter_unseen
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.mentions import (
    MENTION_SCHEMA,
    SIGHTING_COLUMNS,
    tag_sentiment,
)
from buzzledger.operators.ordering import plan_ordering
from buzzledger.operators.outcomes import OUTCOME_SCHEMA
from buzzledger.operators.records import (
    POSITION_COLUMNS,
    REJECT_SCHEMA,
    select_rejects,
    filter_valid,
)
from buzzledger.operators.report import MAIL_SCHEMA
from buzzledger.operators.skew import lookup_join, cluster_by_column
from buzzledger.operators.strict import find_failed_runs
from buzzledger.sources import folders
from buzzledger.sources.state import BatchLog
from buzzledger.sources.tables import materialize

log = logging.getLogger(__name__)

PAGE_KEY_SCHEMA = "run_id bigint, page_no bigint"
JOURNAL_SCHEMA = (
    "run_id bigint, closed_at timestamp_ntz, pages bigint, status string, "
    "rejects bigint, mentions bigint, ledger_size bigint"
)
# Ids that differ only in their last three characters share a block. Post numbers are sequential, so a day spans few.
ID_BLOCK_EXPR = "hash(left(post_no, length(post_no) - 3)) AS id_block"
MAX_PUSHED_BLOCKS = 20_000


def in_blocks(entries: DataFrame) -> DataFrame:
    """Prepare ledger entries for storage by adding ``id_block`` and clustering on it."""
    return cluster_by_column(
        entries.selectExpr("post_no", "run_id", ID_BLOCK_EXPR), "id_block"
    )


class ReportingState:
    """State store for the ledger and the page keys, mentions, rejects, reports and outcomes of finished runs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.ledger_log = BatchLog(
            spark, f"{folder}/ledger", f"{LEDGER_SCHEMA}, id_block int", in_blocks
        )
        self.supplement_log = BatchLog(
            spark, f"{folder}/supplements/ledger", self.ledger_log.schema, in_blocks
        )
        self.page_log = BatchLog(spark, f"{folder}/handled_pages", PAGE_KEY_SCHEMA)
        self.refused_pages = BatchLog(spark, f"{folder}/refused_pages", PAGE_KEY_SCHEMA)
        self.mention_log = BatchLog(spark, f"{folder}/mentions", MENTION_SCHEMA)
        self.quarantine_log = BatchLog(spark, f"{folder}/quarantine", REJECT_SCHEMA)
        self.report_log = BatchLog(spark, f"{folder}/reports", MAIL_SCHEMA)
        self.outcome_log = BatchLog(spark, f"{folder}/outcomes", OUTCOME_SCHEMA)
        self.journal_log = BatchLog(spark, f"{folder}/journal", JOURNAL_SCHEMA)

    def has_started(self) -> bool:
        return self.ledger_log.has(0)

    def ledger(self) -> DataFrame:
        """Return each known id with the run that reported it, or a null run if it came from a seed ledger."""
        return self._stored_entries().drop("id_block")

    def ledger_near(self, ids: DataFrame, before: int) -> DataFrame:
        """Return the ledger rows in the same blocks as ``ids``, or all rows if there are too many blocks to push down.

        Files are sorted by block, so the scan skips the data pages of other blocks, and any remaining rows from those
        blocks are filtered out before a join.
        """
        stored = self._stored_entries(before)
        blocks = (
            ids.selectExpr(ID_BLOCK_EXPR).distinct().take(MAX_PUSHED_BLOCKS + 1)
            if before > 0
            else []
        )
        if len(blocks) > MAX_PUSHED_BLOCKS:
            return stored
        return stored.filter(
            f"id_block IN ({', '.join(str(block) for (block,) in blocks)})"
            if blocks
            else "false"
        )

    def _stored_entries(self, before: int | None = None) -> DataFrame:
        """Read the ledger entries of the batches preceding ``before`` (all by default) and of any supplements."""
        stored = self.ledger_log.read(before=before)
        return (
            stored.union(self.supplement_log.read())
            if self.supplement_log.has(0)
            else stored
        )

    def has_imported(self, fingerprint: str) -> bool:
        """Return whether the text ledger with this fingerprint is known to be fully imported."""
        return folders.exists(self.spark, self._import_note(fingerprint))

    def record_import(self, fingerprint: str) -> None:
        folders.write_text_file(self.spark, self._import_note(fingerprint), fingerprint)

    def _import_note(self, fingerprint: str) -> str:
        return f"{self.folder}/imported_ledgers/{hashlib.sha256(fingerprint.encode()).hexdigest()}.json"

    def mentions(self) -> DataFrame:
        return self.committed(self.mention_log)

    def committed(self, table: BatchLog) -> DataFrame:
        """Read the rows of committed batches, meaning those whose ledger entries were saved."""
        return table.read(before=self.publish())

    def finished_runs(self) -> DataFrame:
        return self.committed(self.page_log).select("run_id").distinct()

    def publish(self) -> int:
        """Publish the last committed batch, which a crash may have left staged, and return the next batch id."""
        batch_id = self.ledger_log.next_batch()
        for table in (
            self.mention_log,
            self.quarantine_log,
            self.report_log,
            self.outcome_log,
            self.journal_log,
        ):
            table.publish(batch_id - 1)
        return batch_id

    def begin(
        self, df: DataFrame, seen_ids: DataFrame | None = None
    ) -> "OpenBatch | None":
        """Open a batch for the unfinished runs among these pages or records, or return None if there are none."""
        batch_id = self.publish()
        first_run, last_run = df.selectExpr("min(run_id)", "max(run_id)").first()
        if first_run is None:
            return None
        page_keys = df.selectExpr(*PAGE_KEY).distinct()
        # The range filter lets the scan skip other days' files. Usually nothing matches and all runs are new.
        processed_pages = self.page_log.read(before=batch_id).filter(
            col("run_id").between(first_run, last_run)
        )
        if batch_id > 0 and processed_pages.count():
            finished_runs = processed_pages.selectExpr(
                "run_id", "true AS is_finished"
            ).distinct()
            flagged_pages = materialize(page_keys.join(finished_runs, "run_id", "left"))
            self._refuse(
                flagged_pages.filter("is_finished").drop("is_finished"), processed_pages
            )
            page_keys = flagged_pages.filter("is_finished IS NULL").drop("is_finished")
            (first_open_run,) = page_keys.selectExpr("min(run_id)").first()
            if first_open_run is None:
                return None
            df = lookup_join(
                df.filter(col("run_id") >= first_open_run),
                finished_runs,
                "run_id",
                "left_anti",
            )
        return self.open_batch(batch_id, df, page_keys, seen_ids)

    def open_batch(
        self,
        batch_id: int,
        df: DataFrame,
        page_keys: DataFrame,
        seen_ids: DataFrame | None,
    ) -> "OpenBatch":
        """Open the next batch for whole runs that are known to be unfinished, given their distinct page keys."""
        return OpenBatch(
            self, batch_id, df, self.page_log.write(page_keys, batch_id), seen_ids
        )

    def _refuse(
        self, finished_run_pages: DataFrame, processed_pages: DataFrame
    ) -> None:
        """Record late-arriving pages as refused: their run's report has been sent, and later runs depend on it."""
        late_pages = finished_run_pages.join(
            processed_pages.union(self.refused_pages.read()),
            list(PAGE_KEY),
            "left_anti",
        )
        if count := late_pages.count():
            self.refused_pages.write(late_pages, self.refused_pages.next_batch())
            log.warning(
                "Refused %d new pages of finished runs; see %s",
                count,
                self.refused_pages.path,
            )

    def account(self) -> DataFrame:
        """Return the mention count, number of ids added and resulting ledger size for each finished run."""
        entries = self.ledger()
        events = (
            self.committed(self.page_log)
            .selectExpr("run_id", "0 AS mentions", "0 AS ids_added")
            .union(self.mentions().selectExpr("run_id", "1", "0"))
            .union(entries.filter("run_id IS NOT NULL").selectExpr("run_id", "0", "1"))
        )
        run_totals = events.groupBy("run_id").agg(
            expr("sum(mentions) AS mentions"), expr("sum(ids_added) AS ids_added")
        )
        cumulative = plan_ordering(self.finished_runs(), [], ["run_id"]).running_total(
            run_totals, col("ids_added"), "ledger_size"
        )
        seed_count = entries.filter("run_id IS NULL").selectExpr("count(*)").scalar()
        return cumulative.withColumn("ledger_size", col("ledger_size") + seed_count)


@dataclass
class OpenBatch:
    """An uncommitted batch. ``rows`` holds the input of its runs, and ``pages`` holds their page keys."""

    state: ReportingState
    number: int
    rows: DataFrame
    pages: DataFrame
    seen: DataFrame | None
    _entries: DataFrame = field(init=False)

    def unseen(
        self, findings: DataFrame, strict: bool = False, order: str = "run_id"
    ) -> DataFrame:
        """Return the distinct findings that no earlier run had seen. This is the batch's only ledger lookup.

        Runs are ordered by the column ``order``, a number that is unique per run. If ``strict``, a run that still has
        a malformed record after deduplication fails, and only its malformed records are returned.
        """
        # The ledger operators order by ``run_id``, so temporarily replace it with the ordering column.
        findings = findings.selectExpr(
            "* EXCEPT (run_id)", "run_id AS own_run_id", f"{order} AS run_id"
        )
        known_ids = self._known_ids(findings)
        if strict:
            known_ids = materialize(known_ids)
            failed_runs = materialize(
                find_failed_runs(
                    select_rejects(findings),
                    filter_valid(findings),
                    known_ids.select("post_no").distinct(),
                )
            )
            passing_rows = lookup_join(
                filter_valid(findings), failed_runs, "run_id", "left_anti"
            )
            findings = passing_rows.unionByName(
                findings.filter("reject_reason IS NOT NULL")
            )
        candidates = (
            filter_valid(findings)
            .filter("post_no != ''")
            .selectExpr("*", "false AS is_stored")
        )
        by_post = candidates.unionByName(known_ids, allowMissingColumns=True).groupBy(
            "post_no"
        )
        reporting_run = expr("min_by(own_run_id, run_id) AS own_run_id")
        self._entries = materialize(
            by_post.agg(
                expr(REPORTING_RUN_EXPR),
                reporting_run,
                expr("any(is_stored) AS is_stored"),
            )
        )
        unseen = (
            filter_unseen(findings, self._entries)
            .drop("run_id")
            .withColumnRenamed("own_run_id", "run_id")
        )
        return materialize(unseen.distinct().sortWithinPartitions(*POSITION_COLUMNS))

    def write_mentions(self, unseen: DataFrame, sentiments: Lexicon) -> DataFrame:
        """Stage and return the mentions in the result of :meth:`unseen`."""
        mentions = tag_sentiment(
            filter_valid(unseen).selectExpr(*SIGHTING_COLUMNS), sentiments
        )
        return self.state.mention_log.draft(mentions, self.number)

    def additions(self) -> DataFrame:
        """Return the new ledger entries: mention ids with their ``run_id``, and new seed ids with a null one."""
        new_entries = self._entries.filter("NOT is_stored")
        return new_entries.selectExpr(
            "post_no", "if(run_id IS NULL, NULL, own_run_id) AS run_id"
        )

    def save_ledger(self) -> None:
        """Commit the batch by writing its new ledger entries."""
        self.state.ledger_log.write(in_blocks(self.additions()), self.number)
        self.state.publish()

    def _known_ids(self, findings: DataFrame) -> DataFrame:
        """Return the seed ids plus the ledger ids matching a seed or finding, to avoid shuffling the whole ledger."""
        seed_ids = (
            findings.select("post_no").limit(0)
            if self.seen is None
            else self.seen.select("post_no")
        )
        lookup_ids = findings.select("post_no").union(seed_ids).distinct()
        stored = self.state.ledger_near(lookup_ids, self.number).join(
            lookup_ids, "post_no", "left_semi"
        )
        return stored.selectExpr("post_no", "true AS is_stored").union(
            seed_ids.selectExpr("post_no", "false")
        )
