"""Deduplicate posts that are listed in multiple runs to one row per post."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from buzzledger.operators.records import POSITION_COLUMNS, filter_numbered_posts
from buzzledger.operators.runs import join_runs
from buzzledger.operators.skew import first_row_per_key, last_row_per_key

POSITION_ORDER_EXPR = f"struct({', '.join(POSITION_COLUMNS)})"


def get_first_sightings(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the earliest record of each numbered post."""
    return first_row_per_key(
        filter_numbered_posts(records), ["post_no"], POSITION_COLUMNS, columns
    )


def get_latest_sightings(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest record of each numbered post."""
    return last_row_per_key(
        filter_numbered_posts(records), ["post_no"], POSITION_COLUMNS, columns
    )


def get_first_titles(records: DataFrame) -> DataFrame:
    """Return the first non-null title of each numbered post, whether or not that record is valid."""
    return get_first_sightings(records.filter("title IS NOT NULL"), "title")


def with_posted_time(records: DataFrame) -> DataFrame:
    """Parse ``posted_text`` relative to the run's ``local_ts``, adding ``posted_local`` and its ``grain``.

    The forum shows 'HH:MM' within a day, then 'MM.DD', and 'YY.MM.DD' for old notices. The first two resolve to
    the latest matching time that is not after the run. Other text and invalid dates give null and grain 'none'.
    """

    def matches_format(pattern: str) -> Column:
        return col("posted_text").rlike(rf"\A{pattern}\z")

    def make_midnight_ts(year: str, month: str, day: str) -> Column:
        return expr(f"try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0)")

    part1, part2, part3 = (
        f"try_cast(substring(posted_text, {pos}, 2) AS INT)" for pos in (1, 4, 7)
    )
    run_date = "date(local_ts)"
    same_day_ts = (
        f"CAST({run_date} AS TIMESTAMP_NTZ) + make_dt_interval(0, {part1}, {part2})"
    )
    is_after_run_date = (
        f"{part1} * 100 + {part2} > month({run_date}) * 100 + day({run_date})"
    )
    posted_local = (
        when(
            matches_format(r"([01]\d|2[0-3]):[0-5]\d"),
            expr(f"{same_day_ts} - make_dt_interval(int({same_day_ts} > local_ts))"),
        )
        .when(
            matches_format(r"\d\d\.\d\d"),
            make_midnight_ts(
                f"year({run_date}) - int({is_after_run_date})", part1, part2
            ),
        )
        .when(
            matches_format(r"\d\d\.\d\d\.\d\d"),
            make_midnight_ts(f"2000 + {part1}", part2, part3),
        )
    )
    grain = "CASE WHEN posted_local IS NULL THEN 'none' WHEN contains(posted_text, ':') THEN 'minute' ELSE 'day' END"
    return records.withColumn("posted_local", posted_local).withColumn(
        "grain", expr(grain)
    )


def resolve_posted_times(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one local posting time per numbered post: its first minute-grain time, or else its first valid date."""
    parsed_df = with_posted_time(join_runs(filter_numbered_posts(records), runs))
    grain_priority = "array_position(array('minute', 'day', 'none'), grain)"
    return first_row_per_key(
        parsed_df,
        ["post_no"],
        [grain_priority, *POSITION_COLUMNS],
        ["posted_local", "grain"],
    )
