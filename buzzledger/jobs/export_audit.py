"""Reconcile the exported CSV files with the mention table, and re-export those that no longer match.

Files can be edited by hand, lost or made stale by an alias change, and a run may be registered only after it was
exported without a date. Reading the files back detects all of these cases and is far cheaper than a full re-export.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, sha2, substring, unhex

from buzzledger.functions.csv_text import join_fields
from buzzledger.jobs.monitor import Watch, read_mentions, read_outcomes
from buzzledger.operators.mentions import MENTION_FIELDS
from buzzledger.operators.ordering import plan_listing_order
from buzzledger.operators.records import POSITION_COLUMNS
from buzzledger.operators.runs import get_report_dates
from buzzledger.operators.skew import fits_broadcast, lookup_join
from buzzledger.sources.csv_export import (
    CSV_HEADER,
    PARTITION_COLUMNS,
    export_csv,
    read_exported_records,
)
from buzzledger.sources.tables import publish


def audit_exports(mentions: DataFrame, report_dates: DataFrame, path: str) -> DataFrame:
    """Return one row per run in ``report_dates`` or with a file under ``path``, with the first matching ``finding``:

    - 'missing': the run has no file, or an empty one.
    - 'unexpected': the run has a file but is not in ``report_dates``.
    - 'misdated': the run has a file under a date other than its ``date_key``.
    - 'stale': the file differs from a fresh export, starting at record ``first_difference``. The header is record 0.
    - 'sound': the file matches a fresh export exactly.

    ``mentions`` and ``records`` are the expected and actual record counts. Records are joined on their position in
    the file, so the comparison is spread across tasks even for a very large run. Only record hashes are shuffled.
    """
    hashes = mentions.select(
        *POSITION_COLUMNS, _hash_record(join_fields(MENTION_FIELDS)).alias("due")
    )
    numbered = (
        plan_listing_order(mentions)
        .number(hashes, "record_no")
        .select("run_id", "record_no", "due")
    )
    headers = report_dates.select(
        *PARTITION_COLUMNS,
        lit(0).alias("record_no"),
        _hash_record(lit(",".join(CSV_HEADER))).alias("due"),
    )
    expected = headers.unionByName(
        lookup_join(
            numbered, report_dates.select(PARTITION_COLUMNS), "run_id", probe=mentions
        )
    )

    actual = read_exported_records(mentions.sparkSession, path).withColumn(
        "record", _hash_record(col("record"))
    )
    joined = expected.join(actual, [*PARTITION_COLUMNS, "record_no"], "full")
    return joined.groupBy("run_id").agg(
        expr("max(date_key) FILTER (WHERE due IS NOT NULL) AS date_key"),
        expr("count(due) FILTER (WHERE record_no > 0) AS mentions"),
        expr("count(record) FILTER (WHERE record_no > 0) AS records"),
        expr(
            "min(record_no) FILTER (WHERE due IS DISTINCT FROM record) AS first_difference"
        ),
        expr("""CASE WHEN count(record) = 0 THEN 'missing'
                    WHEN count(due) = 0 THEN 'unexpected'
                    WHEN min(date_key) != max(date_key) THEN 'misdated'
                    WHEN any(due IS DISTINCT FROM record) THEN 'stale'
                    ELSE 'sound' END AS finding"""),
    )


def restore_exports(
    mentions: DataFrame, report_dates: DataFrame, output: str, dry_run: bool = False
) -> DataFrame:
    """Publish and return the ``export_audit`` of the ``csv`` folder, and re-export missing, misdated and stale runs.

    Files marked 'sound' or 'unexpected' are left untouched. If interrupted, the next call finishes the remaining work.
    """
    audit = publish(
        audit_exports(mentions, report_dates, f"{output}/csv"), output, "export_audit"
    )
    runs_to_restore = audit.filter(
        "finding IN ('missing', 'misdated', 'stale')"
    ).select(PARTITION_COLUMNS)
    if not dry_run and not runs_to_restore.isEmpty():
        # The export skips the other runs anyway, so pre-filter only when a broadcast join can do it without a shuffle.
        if fits_broadcast(runs_to_restore):
            mentions = mentions.join(broadcast(runs_to_restore), "run_id", "left_semi")
        export_csv(mentions, runs_to_restore, f"{output}/csv")
    return audit


def restore_monitor_exports(
    output: str, config: Watch, dry_run: bool = False
) -> DataFrame:
    """Run :func:`restore_exports` for a monitor's successful runs, using their currently registered dates."""
    spark = config.runs.sparkSession
    report_dates = get_report_dates(
        read_outcomes(spark, output).filter("status = 'ok'"),
        config.runs,
        config.profile,
    )
    return restore_exports(read_mentions(spark, output), report_dates, output, dry_run)


def _hash_record(record: Column) -> Column:
    """Return the first 128 bits of the record's SHA-256 hash."""
    return unhex(substring(sha2(record, 256), 1, 32))
