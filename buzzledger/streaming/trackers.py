"""Incrementally maintained tables over a stream of listing records.

Each tracker stores its history in Parquet and updates only the days or posts affected by a batch. It reads its
tables as of the start of the batch and writes under the batch id, so reprocessing a batch is idempotent.
Records may be duplicated and may arrive before their run is registered.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from buzzledger.functions.clock import to_epoch_seconds
from buzzledger.functions.columns import collect_aggregate_literals
from buzzledger.jobs.together import run_concurrently
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.mentions import sightings, tag_sentiment
from buzzledger.operators.records import POSITION_COLUMNS, filter_numbered_posts
from buzzledger.operators.runs import with_local_time
from buzzledger.operators.skew import lookup_join, lookup_join_on
from buzzledger.profiles import NEGATIVE, POSITIVE, Profile
from buzzledger.sources import schemas
from buzzledger.sources.folders import scratch_scope
from buzzledger.sources.state import BatchFolders, BatchLog, UpsertTable
from buzzledger.sources.tables import materialize
from buzzledger.streaming.inbox import process_available_batches, read_inbox

POSITION_SCHEMA = "run_id bigint, page_no bigint, row_pos int"


@dataclass
class Tracker(ABC):
    """Base class for maintaining a table in ``output`` from the brand sightings in incoming records."""

    output: str
    runs: DataFrame
    brands: Lexicon
    sentiments: Lexicon
    profile: Profile

    def follow(self, inbox: str) -> None:
        """Process the records that have arrived in the inbox since the last call."""

        def process_batch(records: DataFrame, batch_id: int) -> None:
            self.update(sightings(records, self.brands, self.profile), batch_id)

        process_available_batches(
            read_inbox(self.runs.sparkSession, inbox, schemas.LISTING_RECORDS),
            process_batch,
            self.output,
        )

    @abstractmethod
    def update(self, sightings_df: DataFrame, batch_id: int) -> None:
        """Process one batch of sightings."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def _log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.runs.sparkSession, f"{self.output}/{name}", schema)

    def _table(self, name: str, schema: str, keys: Sequence[str]) -> UpsertTable:
        return UpsertTable(
            self.runs.sparkSession, f"{self.output}/{name}", schema, keys
        )


class RunAwareTracker(Tracker):
    """A tracker that needs the timestamp and board of each record's run.

    Sightings from unregistered runs are buffered in the ``pending`` table and retried in every batch. Writing that
    table commits a batch, so it also supplies the batch ids: a call may create a batch even without new input.
    """

    def follow(self, inbox: str) -> None:
        spark = self.runs.sparkSession
        registered_runs = self.runs.select("run_id")
        pending = BatchFolders(spark, f"{self.output}/pending", schemas.LISTING_RECORDS)

        def read_pending(batch_id: int) -> DataFrame:
            return pending.read_batches(range(batch_id)[-1:]).drop("batch")

        def process_batch(incoming: DataFrame) -> None:
            batch_id = pending.next_batch()
            records = incoming.unionByName(read_pending(batch_id))
            sightings_df = materialize(sightings(records, self.brands, self.profile))
            self.update(sightings_df, batch_id)
            unregistered = lookup_join(
                sightings_df.select(records.columns),
                registered_runs,
                "run_id",
                "left_anti",
            )
            pending.write(unregistered.distinct(), batch_id)

        start_batch = pending.next_batch()
        process_available_batches(
            read_inbox(spark, inbox, schemas.LISTING_RECORDS),
            lambda df, _: process_batch(df),
            self.output,
        )
        if (
            pending.next_batch() == start_batch
            and not read_pending(start_batch)
            .join(registered_runs, "run_id", "left_semi")
            .isEmpty()
        ):
            with scratch_scope(spark):
                process_batch(read_pending(0))

    def _dated_mentions(self, sightings_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Deduplicate on position, post, brand, sentiment and ``extra_cols``, then join to the registered runs."""
        mentions = tag_sentiment(sightings_df, self.sentiments)
        deduplicated = mentions.selectExpr(
            *POSITION_COLUMNS, "post_no", "brand", "sentiment", *extra_cols
        ).distinct()
        return lookup_join(
            deduplicated,
            with_local_time(self.runs, self.profile),
            "run_id",
            probe=sightings_df,
        )


def _append_new_rows(log: BatchLog, df: DataFrame, batch_id: int) -> DataFrame:
    """Append and return the rows whose positions do not appear in any earlier batch."""
    if batch_id > 0:
        df = materialize(df)
        min_run_id, max_run_id = collect_aggregate_literals(
            df, "min(run_id)", "max(run_id)"
        )
        existing = log.read(before=batch_id).filter(
            col("run_id").between(min_run_id, max_run_id)
        )
        df = df.join(existing, list(POSITION_COLUMNS), "left_anti")
    return log.write(df, batch_id)


@dataclass
class DailyCounts(RunAwareTracker):
    """Count sightings per local day and brand. Late sightings are counted and logged separately."""

    KEYS = ("local_day", "brand")
    COUNTS = ("sightings", "positive", "negative", "late")

    late_hours: int = 48

    def __post_init__(self) -> None:
        sighting_schema = f"{POSITION_SCHEMA}, post_no string, local_day date, brand string, sentiment string, is_late boolean"
        counts_schema = "local_day date, brand string, " + ", ".join(
            f"{name} bigint" for name in self.COUNTS
        )
        self.sightings = self._log("sightings", sighting_schema)
        self.late_sightings = self._log("late_sightings", sighting_schema)
        self.counts = self._table("daily_counts", counts_schema, self.KEYS)

    def update(self, sightings_df: DataFrame, batch_id: int) -> None:
        is_late = f"stored_at > run_ts + INTERVAL {self.late_hours} HOURS AS is_late"
        mentions = self._dated_mentions(sightings_df, "stored_at")
        incoming = mentions.selectExpr(
            *POSITION_COLUMNS, "post_no", *self.KEYS, "sentiment", is_late
        )
        new_sightings = _append_new_rows(self.sightings, incoming, batch_id)
        self.late_sightings.write(new_sightings.filter("is_late"), batch_id)

        deltas = new_sightings.selectExpr(
            *self.KEYS,
            "bigint(NOT is_late) AS sightings",
            f"bigint(NOT is_late AND sentiment = '{POSITIVE}') AS positive",
            f"bigint(NOT is_late AND sentiment = '{NEGATIVE}') AS negative",
            "bigint(is_late) AS late",
            "true AS touched",
        )
        grouped = deltas.unionByName(
            self.counts.read(before=batch_id), allowMissingColumns=True
        ).groupBy(*self.KEYS)
        totals = grouped.agg(
            expr("any(touched) AS touched"),
            *(F.sum(name).alias(name) for name in self.COUNTS),
        )
        self.counts.apply(totals.filter("touched").drop("touched"), batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()


@dataclass
class NegativeAlerts(RunAwareTracker):
    """Alert on sliding windows of local days in which a brand's negative posts meet the count and share thresholds.

    An alert is retracted if later rows bring the negative share below the threshold.
    """

    days: int = 3
    min_posts: int = 5
    min_share: float = 0.25

    def __post_init__(self) -> None:
        post_schema = (
            "local_day date, brand string, post_no string, is_negative boolean"
        )
        alert_schema = "window_start date, brand string, posts bigint, negative_posts bigint, negative_share double"
        self.listed_posts = self._log("listed_posts", post_schema)
        self.alerts = self._table("alerts", alert_schema, ["window_start", "brand"])

    def update(self, sightings_df: DataFrame, batch_id: int) -> None:
        mentions = self._dated_mentions(filter_numbered_posts(sightings_df))
        is_negative = f"sentiment = '{NEGATIVE}' AS is_negative"
        incoming = self.listed_posts.write(
            mentions.selectExpr("local_day", "brand", "post_no", is_negative), batch_id
        )

        max_offset = self.days - 1
        first_day, last_day = collect_aggregate_literals(
            incoming, "min(local_day)", "max(local_day)"
        )
        is_affected = col("window_start").between(first_day - max_offset, last_day)
        alerts = (
            self.listed_posts.read()
            .filter(
                col("local_day").between(first_day - max_offset, last_day + max_offset)
            )
            .selectExpr("*", f"explode(sequence(0, {max_offset})) AS days_in")
            .withColumn("window_start", expr("local_day - days_in"))
            .filter(is_affected)
            .groupBy("window_start", "brand", "post_no")
            .agg(expr("any(is_negative) AS is_negative"))
            .groupBy("window_start", "brand")
            .agg(
                expr("count(*) AS posts"),
                expr("count_if(is_negative) AS negative_posts"),
            )
            .filter(
                f"negative_posts >= {self.min_posts} AND negative_posts >= {self.min_share} * posts"
            )
            .selectExpr("*", "negative_posts / posts AS negative_share")
        )
        self.alerts.apply(
            materialize(alerts),
            batch_id,
            replacing=self.alerts.read(before=batch_id).filter(is_affected),
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


@dataclass
class ViralPosts(Tracker):
    """Emit one announcement for each view milestone a post reaches. Runs must arrive complete and in order."""

    milestones: tuple[int, ...] = (1000, 10_000, 100_000)

    def __post_init__(self) -> None:
        progress_schema = f"post_no string, best_views bigint, latest struct<{POSITION_SCHEMA}, views bigint>"
        announcement_schema = (
            "post_no string, milestone bigint, run_id bigint, brand string, sentiment string, "
            "views bigint, previous_views bigint"
        )
        self.progress = self._table("progress", progress_schema, ["post_no"])
        self.announcements = self._log("announcements", announcement_schema)

    def update(self, sightings_df: DataFrame, batch_id: int) -> None:
        reading_sql = f"struct({', '.join(POSITION_COLUMNS)}, views) AS reading"
        incoming = materialize(
            filter_numbered_posts(sightings_df).selectExpr(
                "post_no", reading_sql, "brand", "title"
            )
        )
        previous_progress = self.progress.read(before=batch_id)
        batch_max = incoming.groupBy("post_no").agg(
            expr("max(reading.views) AS most"), expr("max(reading) AS last")
        )
        progress = batch_max.join(previous_progress, "post_no", "left").selectExpr(
            "post_no",
            "greatest(most, best_views) AS best_views",
            "greatest(last, latest) AS latest",
        )
        run_concurrently(
            sightings_df.sparkSession,
            lambda: self.announcements.write(
                self._announce(incoming, previous_progress), batch_id
            ),
            lambda: self.progress.apply(progress, batch_id),
        )

    def _announce(self, incoming: DataFrame, previous_progress: DataFrame) -> DataFrame:
        """Find new milestone crossings and their preceding sightings. Aggregation avoids sorting a post in one task."""
        milestones_sql = ", ".join(f"{milestone}L" for milestone in self.milestones)
        crossings = (
            incoming.selectExpr("*", f"explode(array({milestones_sql})) AS milestone")
            .filter("reading.views >= milestone")
            .groupBy("post_no", "milestone")
            .agg(expr("min(struct(reading, brand, title)) AS crossing"))
            .join(previous_progress, "post_no", "left")
            .filter("best_views IS NULL OR best_views < milestone")
        )
        candidates = lookup_join(
            incoming.select("post_no", "reading"), crossings, "post_no"
        )
        prev_reading = expr(
            "max(greatest(latest, if(reading < crossing.reading, reading, NULL))) AS earlier"
        )
        events = (
            candidates.groupBy("post_no", "milestone", "crossing")
            .agg(prev_reading)
            .selectExpr("*", "crossing.*")
        )
        return tag_sentiment(events, self.sentiments).selectExpr(
            "post_no",
            "milestone",
            "reading.run_id",
            "brand",
            "sentiment",
            "reading.views",
            "earlier.views AS previous_views",
        )

    def read(self) -> DataFrame:
        return self.announcements.read()


@dataclass
class BuzzEpisodes(RunAwareTracker):
    """Sessionize negative sightings into episodes per board and brand. A late row can merge two episodes."""

    PAIR = ("board", "brand")

    gap_hours: int = 36

    def __post_init__(self) -> None:
        sighting_schema = f"{POSITION_SCHEMA}, board string, brand string, run_ts timestamp_ntz, post_no string, views bigint"
        episode_schema = (
            "board string, brand string, first_ts timestamp_ntz, last_ts timestamp_ntz, "
            "sightings bigint, posts bigint, max_views bigint"
        )
        self.sightings = self._log("negative_sightings", sighting_schema)
        self.episodes = self._table(
            "episodes", episode_schema, [*self.PAIR, "first_ts"]
        )

    def update(self, sightings_df: DataFrame, batch_id: int) -> None:
        keys = list(self.PAIR)
        negative = self._dated_mentions(
            filter_numbered_posts(sightings_df), "views"
        ).filter(f"sentiment = '{NEGATIVE}'")
        incoming = negative.selectExpr(
            *POSITION_COLUMNS, *keys, "run_ts", "post_no", "views"
        )
        new_sightings = _append_new_rows(self.sightings, incoming, batch_id)

        # Episodes that ended more than gap_hours before their key's earliest new sighting are unaffected.
        earliest = new_sightings.groupBy(keys).agg(expr("min(run_ts) AS since"))
        existing = self.episodes.read(before=batch_id).join(earliest, keys)
        reopened = existing.filter(
            f"last_ts + INTERVAL {self.gap_hours} HOURS >= since"
        )
        cutoffs = (
            earliest.union(reopened.select(*keys, "first_ts"))
            .groupBy(keys)
            .agg(expr("min(since) AS since"))
        )
        cutoffs = materialize(cutoffs)
        recent = self.sightings.read().filter(
            col("run_ts") >= collect_aggregate_literals(cutoffs, "min(since)")[0]
        )
        episodes = self._episodes(
            lookup_join_on(recent, cutoffs, keys).filter("run_ts >= since")
        )
        self.episodes.apply(materialize(episodes), batch_id, replacing=reopened)

    def _episodes(self, sightings_df: DataFrame) -> DataFrame:
        """Sessionize sightings using time buckets of ``gap_hours``.

        All sightings in a bucket belong to the same episode, so the window functions need only one row per bucket.
        """
        bucket_keys = [*self.PAIR, "slot"]
        bucketed = sightings_df.withColumn(
            "slot",
            floor(to_epoch_seconds("run_ts") / (3600 * self.gap_hours)).cast("bigint"),
        )
        bounds = bucketed.groupBy(bucket_keys).agg(
            expr("min(run_ts) AS opens"), expr("max(run_ts) AS closes")
        )
        window_sql = "OVER (PARTITION BY board, brand ORDER BY slot)"
        is_within_gap = (
            f"opens <= lag(closes) {window_sql} + INTERVAL {self.gap_hours} HOURS"
        )
        starts = bounds.selectExpr(
            *bucket_keys, f"if({is_within_gap}, NULL, opens) AS start"
        )
        sessionized = lookup_join_on(
            bucketed,
            starts.selectExpr(*bucket_keys, f"max(start) {window_sql} AS first_ts"),
            bucket_keys,
        )
        return sessionized.groupBy(*self.PAIR, "first_ts").agg(
            expr("max(run_ts) AS last_ts"),
            expr("count(*) AS sightings"),
            expr("count(DISTINCT post_no) AS posts"),
            expr("max(views) AS max_views"),
        )

    def read(self) -> DataFrame:
        return self.episodes.read()


TRACKERS = {
    "counts": DailyCounts,
    "alerts": NegativeAlerts,
    "viral": ViralPosts,
    "episodes": BuzzEpisodes,
}
