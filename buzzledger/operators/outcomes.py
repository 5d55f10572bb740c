"""Determine each run's outcome from counts and sizes, before any report is rendered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from buzzledger.operators.report import (
    ROWS_PER_MAIL,
    compute_header_sizes,
    render_report_mails,
    compute_section_sizes,
)
from buzzledger.operators.skew import lookup_join
from buzzledger.profiles import Profile

OUTCOME_SCHEMA = "run_id bigint, status string, rejects bigint, mentions bigint, report string, report_bytes bigint"


def compute_report_outcomes(
    mentions: DataFrame,
    rejects: DataFrame,
    report_dates: DataFrame,
    display_ranks: DataFrame,
    profile: Profile,
) -> DataFrame:
    """Return the ``status``, reject and mention counts, and ``report`` outcome of each run in ``report_dates``.

    Under a strict profile, a run with any reject is 'failed' and its report is 'none'. Every other run is 'ok' and has the
    exact ``report_bytes`` of its full report, which is 'too_large' if it exceeds the profile's limit and 'written' otherwise.
    """
    metrics = compute_header_sizes(report_dates, profile.template).unionByName(
        rejects.selectExpr("run_id", "1 AS rejects"), True
    )
    metrics = metrics.unionByName(
        compute_section_sizes(mentions, display_ranks, profile.template), True
    ).fillna(0)
    run_totals = metrics.groupBy("run_id").agg(
        expr("sum(rejects) AS rejects"),
        expr("sum(mentions) AS mentions"),
        expr("sum(header_bytes + rows_bytes + frame_bytes) AS size"),
    )
    is_ok = col("rejects") == 0 if profile.strict else lit(True)
    report_bytes = when(col("mentions") > 0, col("size")).otherwise(
        len(profile.template.no_mentions.encode())
    )
    is_within_limit = (
        lit(True) if profile.rows_per_mail else report_bytes <= profile.max_report_bytes
    )
    return run_totals.select(
        "run_id",
        when(is_ok, "ok").otherwise("failed").alias("status"),
        "rejects",
        "mentions",
        when(~is_ok, "none")
        .when(is_within_limit, "written")
        .otherwise("too_large")
        .alias("report"),
        when(is_ok, report_bytes).alias("report_bytes"),
    )


def build_size_limited_mails(
    mentions: DataFrame,
    report_dates: DataFrame,
    display_ranks: DataFrame,
    profile: Profile,
) -> DataFrame:
    """Split each run's report into parts of at most ``max_report_bytes``. A row that alone exceeds it gets its own part.

    All parts of a run use the same row limit, so a row's part follows from its row number and no task has to scan the
    whole run. The limit is how many copies of the run's longest row fit, counting either the markup of all sections
    once or each row's own section markup per row.
    """
    mentions = lookup_join(mentions, report_dates, "run_id", "left_semi")
    run_sizes = (
        compute_section_sizes(mentions, display_ranks, profile.template)
        .groupBy("run_id")
        .agg(
            expr("max(longest_row) AS bare_row"),
            expr("max(longest_row + frame_bytes) AS framed_row"),
            expr("sum(frame_bytes) AS frames"),
        )
    )
    max_rows = profile.rows_per_mail or ROWS_PER_MAIL
    part_limits = run_sizes.join(
        compute_header_sizes(report_dates, profile.template), "run_id"
    ).selectExpr(
        "run_id",
        f"{profile.max_report_bytes} - header_bytes AS room",
        f"least(greatest((room - frames) DIV bare_row, room DIV framed_row, 1), {max_rows}) AS part_rows",
    )
    return render_report_mails(
        lookup_join(mentions, part_limits, "run_id"),
        report_dates,
        display_ranks,
        profile.template,
        "part_rows",
    )
