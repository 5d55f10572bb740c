"""Effects of ledger-based deduplication on reports: suppressed records, stale counts, wrong dates and missing ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, explode, expr, floor, lit, when

from buzzledger.functions.clock import seconds_between
from buzzledger.functions.text import is_digits
from buzzledger.operators.ledger import build_ledger_entries, parse_line_ids, mark_seen
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.mentions import tag_brand
from buzzledger.operators.posts import POSITION_ORDER_EXPR
from buzzledger.operators.records import (
    POSITION_COLUMNS,
    is_complete,
    is_in_page_range,
    normalize_posts,
    filter_numbered_posts,
    filter_valid,
)
from buzzledger.operators.skew import lookup_join
from buzzledger.profiles import Profile
from buzzledger.sources.tables import materialize


def build_record_funnel(
    records: DataFrame, seen_ids: DataFrame, brands: Lexicon, profile: Profile
) -> DataFrame:
    """Count each run's records by the first filter they fail. Records that pass every filter count as ``reported``.

    ``records`` may include pages outside the page range. A run with no records in range gets a row of zeros.
    """
    outcome = (
        when(~is_in_page_range(profile), "outside")
        .when(~is_complete(), "incomplete")
        .when(expr("reject_reason IS NOT NULL"), "rejected")
        .when(expr("brand IS NULL"), "unbranded")
        .otherwise("reported")
    )
    classified = tag_brand(
        normalize_posts(records, profile.base_url), brands
    ).withColumn("kind", outcome)
    deduplicated = classified.selectExpr(
        *POSITION_COLUMNS, "post_no", "kind"
    ).distinct()
    counts = materialize(deduplicated.groupBy("run_id", "post_no", "kind").count())

    flagged = mark_seen(
        counts, build_ledger_entries(counts.filter("kind = 'reported'"), seen_ids)
    )
    outcomes = flagged.withColumn(
        "kind",
        expr("if(is_seen AND kind NOT IN ('outside', 'incomplete'), 'seen', kind)"),
    )
    funnel_stages = ("incomplete", "seen", "rejected", "unbranded", "reported")
    return outcomes.groupBy("run_id").agg(
        expr("sum(if(kind != 'outside', count, 0)) AS records"),
        *(
            expr(f"sum(if(kind = '{stage}', count, 0)) AS {stage}")
            for stage in funnel_stages
        ),
        expr("sum(if(kind = 'reported' AND post_no != '', count - 1, 0)) AS repeats"),
    )


def compare_reported_and_latest_counts(
    typed_records: DataFrame, seen_ids: DataFrame, brands: Lexicon
) -> DataFrame:
    """Compare each post's views and replies at the time it was reported with those in its latest valid record.

    The latest record is used even if its title no longer matches a brand.
    """
    tagged = tag_brand(filter_numbered_posts(filter_valid(typed_records)), brands)
    posts = tagged.groupBy("post_no").agg(
        expr(
            f"min_by(struct(brand, run_id, views, replies), if(brand IS NULL, NULL, {POSITION_ORDER_EXPR})) AS reported"
        ),
        expr(
            f"max_by(struct(run_id, views, replies), {POSITION_ORDER_EXPR}) AS latest"
        ),
    )
    reported = posts.filter("reported IS NOT NULL").join(
        seen_ids, "post_no", "left_anti"
    )
    fields = ("run_id", "views", "replies")
    return reported.selectExpr(
        "post_no",
        "reported.brand",
        *(
            f"{snapshot}.{field} AS {snapshot}_{field}"
            for snapshot in ("reported", "latest")
            for field in fields
        ),
        "try_subtract(latest.views, reported.views) AS views_gained",
    )


def find_misdated_reports(sightings: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Find posts that were reported by a later run because the earlier run's page arrived late in storage."""
    by_post = sightings.filter("post_no != ''").groupBy("post_no")
    first_sightings = by_post.agg(
        expr("min(struct(run_id, stored_at)) AS due"),
        expr("min(struct(stored_at, run_id)) AS reported"),
    )
    late_seconds = floor(seconds_between("reported.stored_at", "due.stored_at")).cast(
        "bigint"
    )
    return (
        first_sightings.filter("due.run_id != reported.run_id")
        .join(seen_ids, "post_no", "left_anti")
        .withColumn("late_seconds", late_seconds)
        .selectExpr(
            "post_no",
            "due.run_id AS due_run_id",
            "reported.run_id AS reported_run_id",
            "late_seconds",
        )
    )


def find_unreported_notices(sightings: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Find branded notices that were never reported because another notice had added the same label to the ledger."""
    notice_sightings = sightings.filter((col("post_no") != "") & ~is_digits("post_no"))
    deduplicated = notice_sightings.selectExpr(
        *POSITION_COLUMNS, "post_no", "title", "brand"
    ).distinct()
    notices = materialize(
        deduplicated.groupBy("post_no", "title", "brand").agg(
            expr("count(*) AS sightings"),
            expr("min(run_id) AS first_run_id"),
            expr("max(run_id) AS last_run_id"),
        )
    )
    ledger_entries = build_ledger_entries(
        notices.selectExpr("post_no", "first_run_id AS run_id"), seen_ids
    )
    suppressed = lookup_join(notices, ledger_entries, "post_no").filter(
        "run_id IS NULL OR run_id < first_run_id"
    )
    return suppressed.selectExpr(
        *notices.columns, "if(run_id IS NULL, 'ledger', 'earlier_run') AS hidden_by"
    )


def count_duplicates_by_retention(
    sightings: DataFrame,
    runs: DataFrame,
    seen_ids: DataFrame,
    retention_days: Sequence[int] = (1, 2, 3, 7, 14, 28),
) -> DataFrame:
    """For each board and retention period, count the ledger ids that were still listed after they would have expired.

    The ledger is append-only. The shortest retention period without duplicates shows which ids are still needed.
    Notice labels also count as ids. Each id is assigned to the board of its first registered run, or to a null board
    if it has none.

    ``reported`` counts the ids added by these sightings, and ``repeated`` those still listed after expiry.
    ``undated`` counts the ids reported by an unregistered run, whose age is measured from their first registered run.
    ``starting_listed`` and ``starting_repeated`` are the equivalent counts for ``seen_ids``, whose age is measured
    from the day of the earliest run.
    """
    with_runs = lookup_join(
        sightings.filter("post_no != ''").select("post_no", "run_id"),
        runs,
        "run_id",
        "left",
    )
    ids = with_runs.groupBy("post_no").agg(
        expr("min(run_id) AS reporting_run_id"),
        expr("min(if(board IS NULL, NULL, struct(run_id, board, local_day))) AS first"),
        expr("max(local_day) AS last_day"),
    )
    flagged = ids.join(
        seen_ids.selectExpr("post_no", "true AS is_starting"), "post_no", "left"
    ).fillna(False)
    earliest_day = runs.selectExpr("min(local_day)").scalar()
    age = datediff(
        "last_day",
        when(col("is_starting"), earliest_day).otherwise(col("first.local_day")),
    )
    scenarios = flagged.withColumn("age", age).withColumn(
        "retention_days", explode(lit(list(retention_days)))
    )
    counts = scenarios.groupBy("first.board", "retention_days").agg(
        expr("count_if(NOT is_starting) AS reported"),
        expr(
            "count_if(NOT is_starting AND first.run_id IS DISTINCT FROM reporting_run_id) AS undated"
        ),
        expr("count_if(NOT is_starting AND age > retention_days) AS repeated"),
        expr("count_if(is_starting) AS starting_listed"),
        expr("count_if(is_starting AND age > retention_days) AS starting_repeated"),
    )
    return counts.selectExpr(
        "*",
        "(repeated + starting_repeated) / (reported + starting_listed) AS repeated_share",
    )


def reconcile_ledger_with_exports(
    ledger_lines: DataFrame, exported_records: DataFrame
) -> DataFrame:
    """Classify each id by whether it appears in the ledger, the exported records, or both."""
    export_ids = exported_records.filter("ok AND post_no != ''").selectExpr(
        "post_no", "false AS in_ledger", "export_date"
    )
    all_ids = export_ids.union(
        parse_line_ids(ledger_lines).selectExpr("post_no", "true", "NULL")
    )
    status = "CASE WHEN every(in_ledger) THEN 'never_exported' WHEN any(in_ledger) THEN 'both' ELSE 'not_in_ledger' END"
    return all_ids.groupBy("post_no").agg(
        expr(f"{status} AS status"),
        expr("count_if(in_ledger) AS ledger_lines"),
        expr("count_if(NOT in_ledger) AS export_records"),
        expr("min(export_date) AS first_export"),
    )
