"""Tests for detecting and restoring CSV exports that no longer match the mention table. The corruption is synthetic."""

from dataclasses import replace

from buzzledger.jobs.export_audit import audit_exports, restore_monitor_exports
from buzzledger.jobs.monitor import run_incremental
from buzzledger.operators.mentions import MENTION_SCHEMA
from buzzledger.sources import schemas
from buzzledger.sources.csv_export import export_csv, read_exported_records
from tests.helpers import (
    NOON,
    assert_same_rows,
    exported,
    get_file_mtimes,
    make_page,
    sum_shuffle_metric,
    create_pages_df,
)

DATE_KEY = "20250106"


def test_restore_detects_all_mismatch_types_and_rewrites_only_affected_files(
    spark, watch, ledger, tmp_path
):
    def make_config_with_runs(*run_ids: int):
        runs = [(run_id, NOON, "b") for run_id in run_ids]
        return replace(watch, runs=spark.createDataFrame(runs, schemas.CRAWL_RUNS))

    output_dir = tmp_path / "out"
    pages = [
        make_page(run_id, 1, (f"{run_id}1", '디올, "립"\n틴트'), (f"{run_id}2", "샤넬"))
        for run_id in range(1, 6)
    ]
    run_incremental(
        create_pages_df(spark, tmp_path, [*pages, make_page(6, 1)]),
        ledger,
        str(output_dir),
        make_config_with_runs(1, 2, 3, 4, 6),
    )
    original_exports = exported(output_dir)
    deleted_file, edited_file, truncated_file = (
        next(output_dir.glob(f"csv/*/run_id={run_id}/*.csv")) for run_id in (2, 3, 4)
    )
    unexpected_file = (
        output_dir / f"csv/date_key={DATE_KEY}/run_id=9/mentions-by-hand.csv"
    )
    unexpected_file.parent.mkdir()
    unexpected_file.write_text("a heading\n")
    deleted_file.unlink()
    edited_file.write_bytes(edited_file.read_bytes().replace(b",32,", b",33,"))
    truncated_file.write_bytes(
        truncated_file.read_bytes().partition("틴트".encode())[0]
    )

    mtimes_before = get_file_mtimes(output_dir, "csv/date_key=*/*/*")
    current_config = make_config_with_runs(*range(1, 7))
    expected_findings = [
        (1, DATE_KEY, 2, 2, None, "sound"),
        (2, DATE_KEY, 2, 0, 0, "missing"),
        (3, DATE_KEY, 2, 2, 2, "stale"),
        (4, DATE_KEY, 2, 1, 1, "stale"),
        (5, DATE_KEY, 2, 2, 0, "misdated"),
        (6, DATE_KEY, 0, 0, None, "sound"),
        (9, None, 0, 0, 0, "unexpected"),
    ]
    assert_same_rows(
        restore_monitor_exports(str(output_dir), current_config, dry_run=True),
        expected_findings,
    )
    assert get_file_mtimes(output_dir, "csv/date_key=*/*/*") == mtimes_before

    assert_same_rows(
        restore_monitor_exports(str(output_dir), current_config), expected_findings
    )
    assert_same_rows(exported(output_dir), original_exports)
    unchanged_files = (
        mtimes_before.items()
        & get_file_mtimes(output_dir, "csv/date_key=*/*/*").items()
    )
    assert {path.parent.name for path, _ in unchanged_files} == {
        "run_id=1",
        "run_id=6",
        "run_id=9",
    }
    assert {path.parts[-3] for path in output_dir.glob("csv/*/*/*.csv")} == {
        f"date_key={DATE_KEY}"
    }


def test_audit_detects_single_character_change_without_shuffling_titles(
    spark, tmp_path
):
    def create_mentions_df(suffix: str):
        titles = ["t" * 10_000] * 49 + ["t" * 10_000 + suffix]
        rows = [
            (1, 1, row_pos, "b", "1", title, "l", "p", 1, 0, "s")
            for row_pos, title in enumerate(titles)
        ]
        return spark.createDataFrame(rows, MENTION_SCHEMA)

    run_dates_df = spark.createDataFrame(
        [(1, DATE_KEY)], "run_id bigint, date_key string"
    )
    export_csv(create_mentions_df("a"), run_dates_df, str(tmp_path))
    audit_df = audit_exports(create_mentions_df("b"), run_dates_df, str(tmp_path))
    assert sum_shuffle_metric(audit_df, "dataSize") < 50_000
    assert_same_rows(audit_df, [(1, DATE_KEY, 50, 50, 50, "stale")])
