"""Derive a run's dates and labels from its single timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, concat_ws, lit, replace

from buzzledger.functions.clock import to_local_time, format_to_minute
from buzzledger.operators.skew import fits_broadcast, is_auto_broadcast, lookup_join
from buzzledger.profiles import Profile

UNKNOWN_DATE = "unknown"


def with_local_time(runs: DataFrame, profile: Profile) -> DataFrame:
    """Add each run's start time in the forum's time zone, as ``local_ts`` and ``local_day``."""
    local_ts = to_local_time("run_ts", profile.utc_offset_hours)
    return runs.withColumns({"local_ts": local_ts, "local_day": local_ts.cast("date")})


def join_runs(
    df: DataFrame, runs: DataFrame, how: str = "inner", probe: DataFrame | None = None
) -> DataFrame:
    """Join ``df`` to a table with one row per ``run_id``.

    That table grows with the data. Once it is too large to broadcast, the rows of oversized runs are salted.
    """
    return (
        df.join(runs, "run_id", how)
        if is_auto_broadcast(runs)
        else lookup_join(df, runs, "run_id", how, probe)
    )


def filter_registered_runs(
    df: DataFrame, runs: DataFrame, unregistered_runs: DataFrame, probe: DataFrame
) -> DataFrame:
    """Keep the rows whose run is in ``runs``. ``unregistered_runs`` must list every other ``run_id`` in ``df``.

    That list is usually small, so a broadcast anti join avoids a shuffle even when ``runs`` is too large to broadcast.
    """
    if not is_auto_broadcast(runs) and fits_broadcast(unregistered_runs):
        return df.filter("run_id IS NOT NULL").join(
            broadcast(unregistered_runs), "run_id", "left_anti"
        )
    return join_runs(df, runs, "left_semi", probe)


def stamp_runs(runs: DataFrame, profile: Profile, as_of: str = "as_of") -> DataFrame:
    """Add the ``date_key`` for file names, the ``report_date`` and the as-of label."""
    local_ts = to_local_time("run_ts", profile.utc_offset_hours)
    report_date = local_ts.cast("date").cast("string")
    as_of_label = concat_ws(" ", format_to_minute(local_ts), lit(profile.as_of_suffix))
    return runs.withColumns(
        {
            "date_key": replace(report_date, lit("-")),
            "report_date": report_date,
            as_of: as_of_label,
        }
    )


def get_report_dates(df: DataFrame, runs: DataFrame, profile: Profile) -> DataFrame:
    """Return the report dates for each distinct run in ``df``, using 'unknown' for runs missing from ``runs``."""
    report_dates = stamp_runs(runs, profile).selectExpr(
        "run_id", "date_key", "report_date", "as_of"
    )
    return (
        df.select("run_id")
        .distinct()
        .join(report_dates, "run_id", "left")
        .fillna(UNKNOWN_DATE)
    )
