"""Test the unattended monitor against a brute-force reference and with split, duplicate and interrupted batches."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from buzzledger.jobs.reporting_state import OpenBatch
from buzzledger.plans import live
from buzzledger.plans.archive import Archive
from buzzledger.profiles import INCREMENTAL
from buzzledger.sources.ledger_text import load_seen
from buzzledger.streaming.unattended import UnattendedMonitor
from tests.brute_force import process_runs_by_deadline
from tests.helpers import (
    NOON,
    assert_same_rows,
    exported,
    fail,
    get_file_mtimes,
    make_page,
    read_rows,
    write_rows,
)

HOUR = timedelta(hours=1)
STRICT_PROFILE = replace(INCREMENTAL, strict=True)


def test_all_outputs_match_brute_force_reference(spark, sample_dir, tmp_path):
    journal, mentions, late_pages, ledger = process_runs_by_deadline(sample_dir)
    assert_same_rows(live.unattended_monitor(spark, sample_dir, str(tmp_path)), journal)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/mentions").drop("batch"), mentions)
    assert_same_rows(
        exported(tmp_path), [(row[0], *map(str, row[3:])) for row in mentions]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/refused_pages").drop("batch"), late_pages
    )
    assert_same_rows(load_seen(spark, f"{tmp_path}/ledger_text"), zip(ledger))
    reports_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("reports", "quarantine")
    )
    assert_same_rows(
        reports_df.select("run_id", "mentions"),
        [(row[0], row[6]) for row in journal if row[4] == "ok"],
    )
    assert_same_rows(
        quarantine_df.groupBy("run_id").count(),
        [(row[0], row[5]) for row in journal if row[4] == "failed"],
    )


def test_overlapping_edge_case_batches_on_large_input_code_paths(
    spark, awkward_dir, tmp_path, request
):
    archive = Archive(spark, awkward_dir, STRICT_PROFILE)
    monitor = UnattendedMonitor(
        archive.path("seen_lines"), str(tmp_path / "out"), archive.watch
    )
    pages = sorted(
        (tuple(row.values()) for row in read_rows(awkward_dir, "listing_pages")),
        key=lambda row: row[-1],
    )
    write_rows(tmp_path / "inbox/first.parquet", "listing_pages", pages[:55])
    monitor.follow(str(tmp_path / "inbox"))
    assert not monitor.open_pages().isEmpty()

    request.getfixturevalue("tight_limits")
    out_of_range_page = make_page(0, 21, stored_at=pages[-1][-1] + 2 * HOUR)
    write_rows(
        tmp_path / "inbox/second.parquet",
        "listing_pages",
        [*pages[20:], out_of_range_page],
    )
    monitor.follow(str(tmp_path / "inbox"))
    assert_same_rows(monitor.journal(), process_runs_by_deadline(awkward_dir)[0])


def test_restart_recovers_open_runs_without_reprocessing_closed_runs(
    spark, watch, ledger, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "out"

    def ingest_batch(name: str, *pages: tuple) -> UnattendedMonitor:
        write_rows(inbox / f"{name}.parquet", "listing_pages", pages)
        restarted_monitor = UnattendedMonitor(
            ledger, str(output_dir), replace(watch, profile=STRICT_PROFILE)
        )
        restarted_monitor.follow(str(inbox))
        return restarted_monitor

    # Run 8 fails. Run 9 closes before run 2 and reports post 1, so run 2's malformed duplicate is skipped.
    first_batch = [
        make_page(7, 1, ("7", "맥"), ("100", "맥", "?"), stored_at=NOON - 2 * HOUR),
        make_page(8, 1, ("2", "샤넬"), ("8", "잡담", "?"), stored_at=NOON - HOUR),
        make_page(9, 1, ("1", "디올"), stored_at=NOON),
        make_page(
            2, 1, ("1", "디올", "?"), ("2", "샤넬"), ("", "맥"), stored_at=NOON + HOUR
        ),
    ]
    assert_same_rows(
        ingest_batch("first", *first_batch).open_pages().select("run_id"), [(9,), (2,)]
    )
    initial_mtimes = get_file_mtimes(output_dir, "csv/*/run_id=7/*")

    on_time_page = make_page(9, 2, ("3", "나스"), stored_at=NOON + HOUR)
    late_pages = [
        make_page(
            run_id,
            3,
            ("4", "맥", "?"),
            stored_at=NOON + HOUR + timedelta(microseconds=1),
        )
        for run_id in (7, 9)
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(OpenBatch, "save_ledger", fail)
        ingest_batch("second", *first_batch, on_time_page, *late_pages)
    monitor = UnattendedMonitor(
        ledger, str(output_dir), replace(watch, profile=STRICT_PROFILE)
    )
    monitor.follow(str(inbox))
    monitor.close_overdue(NOON + 3 * HOUR)

    expected = [
        (7, NOON - HOUR, 1, 1, "ok", 0, 1, 2),
        (8, NOON, 1, 0, "failed", 1, 0, 2),
        (9, NOON + HOUR, 2, 1, "ok", 0, 2, 4),
        (2, NOON + 2 * HOUR, 1, 0, "ok", 0, 2, 5),
    ]
    assert_same_rows(monitor.journal(), expected)
    assert_same_rows(
        [(row[0], row[2]) for row in exported(output_dir)],
        [(7, "7"), (9, "1"), (9, "3"), (2, "2"), (2, "")],
    )
    assert (
        initial_mtimes
        and get_file_mtimes(output_dir, "csv/*/run_id=7/*") == initial_mtimes
        and monitor.open_pages().isEmpty()
    )
