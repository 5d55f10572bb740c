"""Track reported post ids in a ledger and filter out posts that were already reported.

Each run is checked against the ledger as of the start of that run, so a post that appears on two pages of its first
run is reported twice. Only mentions are added to the ledger. Ids are compared as exact strings, so all notices with
the same label share one id. Empty ids are never added and are always reported.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from buzzledger.functions.text import is_digits, strip
from buzzledger.operators.skew import lookup_join

LEDGER_SCHEMA = "post_no string, run_id bigint"
# Aggregates an id's candidate runs into the run that reports it. A null run_id means that the id was already seen.
REPORTING_RUN_EXPR = "if(every(run_id IS NOT NULL), min(run_id), NULL) AS run_id"
# Sort key for non-numeric ids.
NON_NUMERIC_SORT_VALUE = 10**12


def parse_line_ids(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse a ``post_no`` from each non-blank line, keeping duplicates."""
    return lines.select(strip(column).alias("post_no")).filter("post_no != ''")


def parse_seen_ids(lines: DataFrame) -> DataFrame:
    """Parse the distinct ids from a ledger's lines."""
    return parse_line_ids(lines).distinct()


def exclude_seen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the distinct records whose id is non-null and not in ``seen``."""
    with_id_df = records.filter("post_no IS NOT NULL")
    return lookup_join(
        with_id_df.distinct(), seen, "post_no", "left_anti", probe=with_id_df
    ).selectExpr(*records.columns)


def find_new_ledger_entries(sightings: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the ids that ``sightings`` adds to the ledger, each with the ``run_id`` that reports it."""
    first_runs_df = (
        sightings.filter("post_no != ''")
        .groupBy("post_no")
        .agg(expr("min(run_id) AS run_id"))
    )
    return first_runs_df.join(seen, "post_no", "left_anti")


def build_ledger_entries(sightings: DataFrame, seen: DataFrame) -> DataFrame:
    """Build the ledger after all runs: each id with its reporting ``run_id``, which is null for ids in ``seen``."""
    candidates_df = sightings.filter("post_no != ''").selectExpr("post_no", "run_id")
    entries_df = candidates_df.unionByName(
        seen.select("post_no"), allowMissingColumns=True
    )
    return entries_df.groupBy("post_no").agg(expr(REPORTING_RUN_EXPR))


def select_new_sightings(sightings: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the sightings that are reported when runs are applied in ``run_id`` order, starting from ``seen``.

    Runs do not need to be processed sequentially, because each id is reported by the earliest run that contains it.
    """
    reporting_runs_df = find_new_ledger_entries(sightings, seen).withColumnRenamed(
        "run_id", "due_run_id"
    )
    joined_df = lookup_join(sightings, reporting_runs_df, "post_no", "left")
    return joined_df.filter("run_id = due_run_id OR post_no = ''").selectExpr(
        *sightings.columns
    )


def mark_seen(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``is_seen``, which is true if ``entries`` shows that the row's id was in the ledger when its run started."""
    lookup_df = entries.selectExpr(
        "post_no", "run_id AS entered_run_id", "run_id IS NULL AS from_start"
    )
    return lookup_join(df, lookup_df, "post_no", "left").selectExpr(
        *df.columns, "coalesce(from_start OR entered_run_id < run_id, false) AS is_seen"
    )


def filter_unseen(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the rows whose id was not in the ledger when their run started."""
    return mark_seen(df, entries).filter("NOT is_seen").drop("is_seen")


def merge_seen(seen: DataFrame, mentions: DataFrame) -> DataFrame:
    """Union the seen and mentioned ids for the next text ledger, normalized to round-trip as one id per line."""
    ids_df = parse_line_ids(
        seen.select("post_no").unionByName(mentions.select("post_no")), "post_no"
    )
    return ids_df.filter(~col("post_no").rlike(r"[\r\n]")).distinct()


def sort_seen(seen: DataFrame) -> DataFrame:
    """Sort ids of any length by numeric value, breaking ties lexicographically."""
    digits = when(
        is_digits("post_no"), expr("trim(LEADING '0' FROM post_no)")
    ).otherwise(str(NON_NUMERIC_SORT_VALUE))
    # Precompute the sort keys as columns, since sort expressions are re-evaluated on every comparison.
    keyed_df = seen.withColumn("_digits", digits).selectExpr(
        "*", "length(_digits) AS _length"
    )
    return keyed_df.orderBy("_length", "_digits", "post_no").drop("_length", "_digits")
