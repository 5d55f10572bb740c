"""Migrate the legacy CSV archive, the text ledger and the replayed runs into a single history of reported posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buzzledger.functions.text import strip
from buzzledger.jobs.together import run_concurrently
from buzzledger.operators.ledger import merge_seen
from buzzledger.operators.skew import lookup_join
from buzzledger.sources.csv_archive import parse_exports
from buzzledger.sources.folders import scratch_scope
from buzzledger.sources.ledger_text import save_seen
from buzzledger.sources.tables import materialize, read_folders

DETAIL_COLUMNS = ("brand", "title", "link", "sentiment")


def build_report_history(
    exported: DataFrame, seen: DataFrame, replayed: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return one row per id in the ``exported`` CSV records, the ``seen`` ledger ids and the ``replayed`` mentions.

    ``origin`` is the first of these sources to contain the id; its earliest row there supplies the date and details.
    ``run_id`` is the replayed run that reported the id, if any. An exported id missing from the ledger is flagged as
    ``restored``; if it also has a run, it was reported twice. ``runs`` provides each run's ``local_day``.

    The sources are merged in a single aggregation, so a hot key, such as a notice label in millions of records, is
    partially aggregated before the shuffle.
    """
    from_exports = exported.filter("ok").withColumn("post_no", strip("post_no"))
    from_exports = from_exports.selectExpr(
        "*", "1 AS precedence", "'export' AS origin", "export_date AS reported_on"
    )
    from_ledger = seen.selectExpr("post_no", "2 AS precedence", "'ledger' AS origin")
    dated_mentions = lookup_join(
        replayed,
        runs.selectExpr("run_id", "local_day AS reported_on"),
        "run_id",
        "left",
    )
    from_replay = dated_mentions.selectExpr(
        "*", "3 AS precedence", "'replay' AS origin"
    )

    sort_key = "struct(precedence, reported_on IS NULL, reported_on, path, record_no, page_no, row_pos)"
    combined = (
        from_exports.unionByName(from_ledger, True)
        .unionByName(from_replay, True)
        .filter("post_no != ''")
    )
    per_post = combined.groupBy("post_no").agg(
        expr(
            f"min_by(struct(origin, reported_on, {', '.join(DETAIL_COLUMNS)}), {sort_key}) AS first"
        ),
        expr("min(run_id) AS run_id"),
        expr("any(origin = 'export') AND NOT any(origin = 'ledger') AS restored"),
    )
    return per_post.select("*", "first.*").select(
        "post_no", "origin", "reported_on", "run_id", *DETAIL_COLUMNS, "restored"
    )


def migrate(
    files: DataFrame, seen: DataFrame, replayed: DataFrame, runs: DataFrame, output: str
) -> DataFrame:
    """Write and return the ``history`` table from CSV ``files`` with ``path`` and ``content``. Inputs are read-only.

    Malformed records go to ``quarantine`` with their path and raw text. A rerun overwrites both tables. As the last
    step, all ids are saved as the next version of ``ledger_text``, which a monitor can use as its ledger.
    """
    spark = files.sparkSession
    with scratch_scope(spark):
        exported = materialize(parse_exports(files))
        malformed = exported.filter("NOT ok").select(
            "path", "record_no", "export_date", "record"
        )
        history = build_report_history(exported, seen, materialize(replayed), runs)
        run_concurrently(
            spark,
            lambda: malformed.write.parquet(f"{output}/quarantine", mode="overwrite"),
            lambda: history.write.parquet(f"{output}/history", mode="overwrite"),
        )
    stored_history = read_folders(spark, history.schema, [f"{output}/history"])
    save_seen(
        merge_seen(stored_history.limit(0), stored_history), f"{output}/ledger_text"
    )
    return stored_history
