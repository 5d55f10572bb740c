"""Backfill mentions that were missed while the site used different class names, and correct the stored tables.

A record with a renamed cell is incomplete and is silently dropped. Its post is then either never reported or
attributed to a later run. Re-parsing the same pages with fallback selectors recovers those records.
"""

from pyspark.sql import DataFrame, SparkSession

from buzzledger.jobs.post_tables import open_mention_table
from buzzledger.operators.extract import explode_page_records
from buzzledger.operators.ledger import (
    LEDGER_SCHEMA,
    find_new_ledger_entries,
    build_ledger_entries,
    select_new_sightings,
)
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.mentions import (
    MENTION_COLUMNS,
    MENTION_FIELDS,
    SIGHTING_COLUMNS,
    sightings,
    tag_sentiment,
)
from buzzledger.operators.records import POSITION_COLUMNS, filter_page_range
from buzzledger.operators.skew import lookup_join
from buzzledger.profiles import Profile
from buzzledger.sources.folders import scratch_scope
from buzzledger.sources.state import UpsertTable
from buzzledger.sources.tables import materialize


class ReportedMentions:
    """Upsert tables for the reported ``mentions`` and the ``ledger``, which records each id's first run.

    A repair writes only changed rows, and earlier versions of both tables remain readable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.mentions = open_mention_table(spark, folder)
        self.ledger = UpsertTable(spark, f"{folder}/ledger", LEDGER_SCHEMA, ["post_no"])

    def has_started(self) -> bool:
        return self.ledger.next_batch() > 0

    def start(self, mentions: DataFrame, seen_ids: DataFrame) -> None:
        """Initialize both tables from the mentions of a monitor whose ledger was seeded with ``seen_ids``."""
        self.mentions.apply(mentions, batch=0)
        self.ledger.apply(build_ledger_entries(self.mentions.read(), seen_ids), batch=0)

    def repair(
        self, pages: DataFrame, brands: Lexicon, sentiments: Lexicon, profile: Profile
    ) -> None:
        """Re-parse the pages with the profile's layout and assign each post to the lowest run that now contains it.

        Fallback selectors only add sightings, and the stored mentions represent all previous ones, so ``pages`` only
        needs to cover the runs affected by layout drift. Each table is diffed against its expected contents, which
        makes the repair idempotent and safe to retry after a failure between the two writes.
        """
        with scratch_scope(self.spark):
            stored = self.mentions.read()
            ledger_entries = self.ledger.read()
            seen_ids = ledger_entries.filter("run_id IS NULL").select("post_no")
            parsed = sightings(
                explode_page_records(filter_page_range(pages, profile), profile.layout),
                brands,
                profile,
            )
            candidates = (
                parsed.select(*SIGHTING_COLUMNS)
                .distinct()
                .join(stored, list(POSITION_COLUMNS), "left_anti")
            )
            # At this point only the stored rows have a sentiment.
            expected = materialize(
                select_new_sightings(
                    materialize(stored.unionByName(candidates, True)), seen_ids
                )
            )

            inserts = expected.filter("sentiment IS NULL").select(*SIGHTING_COLUMNS)
            if not inserts.isEmpty():
                deletes = stored.join(expected, list(POSITION_COLUMNS), "left_anti")
                self.mentions.apply(
                    tag_sentiment(inserts, sentiments),
                    self.mentions.next_batch(),
                    replacing=deletes,
                )
            ledger_updates = materialize(
                find_new_ledger_entries(expected, seen_ids).join(
                    ledger_entries, ["post_no", "run_id"], "left_anti"
                )
            )
            if not ledger_updates.isEmpty():
                self.ledger.apply(ledger_updates, self.ledger.next_batch())

    def changes(self) -> DataFrame:
        """Return every mention from before or after the repairs, with its ``change`` type.

        An original mention is 'kept' or 'withdrawn'. A new mention is 'moved' if a later run had reported its post,
        and 'recovered' otherwise.
        """
        original = self.mentions.read(before=1)
        fields_expr = f"struct({', '.join(MENTION_FIELDS)})"
        repaired = self.mentions.read().selectExpr(
            *POSITION_COLUMNS, f"{fields_expr} AS new"
        )
        joined = original.selectExpr(*POSITION_COLUMNS, f"{fields_expr} AS old").join(
            repaired, list(POSITION_COLUMNS), "full"
        )
        merged = joined.selectExpr("*", "inline(array(coalesce(new, old)))")
        reported_ids = (
            original.filter("post_no != ''")
            .selectExpr("post_no", "true AS was_reported")
            .distinct()
        )
        return lookup_join(
            merged, reported_ids, "post_no", "left", probe=self.mentions.read()
        ).selectExpr(
            *MENTION_COLUMNS,
            """CASE WHEN new IS NULL THEN 'withdrawn' WHEN old IS NOT NULL THEN 'kept'
                    WHEN was_reported THEN 'moved' ELSE 'recovered' END AS change""",
        )
