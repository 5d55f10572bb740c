"""Check live monitor supplements against reference loops and hand-computed results. The layout drift is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from buzzledger.cli import main
from buzzledger.jobs.monitor import export_ledger, process_new_runs
from buzzledger.jobs.reporting_state import ReportingState
from buzzledger.jobs.supplement import SupplementStore
from buzzledger.profiles import BOARD_LAYOUT, INCREMENTAL, FALLBACK_SELECTORS
from buzzledger.sources.csv_export import read_exported_records
from buzzledger.sources.ledger_text import load_seen
from tests.helpers import (
    NOON,
    assert_same_rows,
    rename_css_classes,
    fail,
    get_file_mtimes,
    make_page,
    create_pages_df,
    write_rows,
)


def test_missed_posts_are_reported_exactly_once_across_failure_and_later_runs(
    spark, watch, tmp_path, monkeypatch, request
):
    output_dir = tmp_path / "out"
    strict_watch = replace(watch, profile=replace(INCREMENTAL, strict=True))
    on_time_pages = [
        make_page(1, 1, ("1", "디올"), ("", "맥")),
        make_page(2, 1, ("2", "샤넬"), ("3", "맥"), ("9", "맥", "?")),
        make_page(3, 1, ("3", "맥")),
        rename_css_classes(make_page(3, 2, ("2", "샤넬"), ("4", "나스")), m_no="hits"),
    ]
    late_page = make_page(1, 2, ("1", "디올"), ("5", "디올"), ("", "나스"))
    unprocessed_page = make_page(4, 1, ("5", "디올"), ("6", "맥"))
    process_new_runs(
        create_pages_df(spark, tmp_path / "on_time", on_time_pages),
        None,
        str(output_dir),
        strict_watch,
    )
    published_mtimes = get_file_mtimes(output_dir)
    pages_df = create_pages_df(
        spark,
        tmp_path / "all",
        [*on_time_pages, late_page, late_page, unprocessed_page],
    )

    supplements = SupplementStore(str(output_dir), strict_watch)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr("buzzledger.jobs.supplement.in_blocks", fail)
        supplements.issue(pages_df)
    assert supplements.read().isEmpty() and not any(
        output_dir.glob("supplements/*/batch=*/*.parquet")
    )
    assert supplements.issue(pages_df.filter("run_id = 1"))
    first_batch_df = read_exported_records(
        spark, f"{output_dir}/supplements/csv/batch=0"
    )
    assert_same_rows(
        first_batch_df.select("run_id", "record_no"), [(1, 0), (1, 1), (1, 2)]
    )

    request.getfixturevalue("tight_limits")
    fallback_profile = replace(
        strict_watch.profile, layout=BOARD_LAYOUT.with_fallbacks(FALLBACK_SELECTORS)
    )
    supplements = SupplementStore(
        str(output_dir), replace(watch, profile=fallback_profile)
    )
    assert supplements.issue(pages_df)
    expected = [
        (1, "5", "late_page"),
        (1, "", "late_page"),
        (2, "2", "failed_run"),
        (3, "4", "changed_rules"),
    ]
    assert_same_rows(supplements.read().select("run_id", "post_no", "cause"), expected)
    assert_same_rows(
        supplements.read("reports").select("run_id", "mentions"),
        [(1, 2), (2, 1), (3, 1)],
    )
    supplemented_mtimes = get_file_mtimes(output_dir)
    assert not supplements.issue(pages_df)
    assert (
        published_mtimes.items() < supplemented_mtimes.items()
        and get_file_mtimes(output_dir) == supplemented_mtimes
    )

    process_new_runs(pages_df.filter("run_id = 4"), None, str(output_dir), watch)
    assert_same_rows(
        supplements.state.mentions().filter("run_id = 4").select("post_no"), [("6",)]
    )
    assert_same_rows(
        load_seen(spark, export_ledger(spark, str(output_dir))), zip("123456")
    )


def test_cli_requires_monitor_output_and_accepts_fallback_selectors(
    spark, watch, tmp_path
):
    pages_df = create_pages_df(
        spark,
        tmp_path,
        [rename_css_classes(make_page(1, 1, ("7", "디올")), m_no="read")],
    )
    write_rows(tmp_path / "runs.parquet", "crawl_runs", [(1, NOON, "b")])
    argv = [
        "supplement",
        "--pages",
        f"{tmp_path}/pages.parquet",
        "--runs",
        f"{tmp_path}/runs.parquet",
    ]
    argv += ["--output", f"{tmp_path}/out", "--fallback", "views_text=td.read"]
    with pytest.raises(SystemExit, match="needs the output folder"):
        main(argv)
    process_new_runs(pages_df, None, f"{tmp_path}/out", watch)
    main(argv)
    assert_same_rows(ReportingState(spark, f"{tmp_path}/out").ledger(), [("7", 1)])
    assert (
        len(
            list(
                tmp_path.glob(
                    "out/supplements/csv/batch=0/date_key=20250106/run_id=1/*.csv"
                )
            )
        )
        == 1
    )


def test_tasks_write_monitor_and_supplement_csv_files(
    spark, watch, tmp_path, monkeypatch
):
    monkeypatch.setattr(DataFrameWriter, "csv", fail)
    pages_df = create_pages_df(
        spark,
        tmp_path,
        [
            make_page(run, page_no, (f"{page_no}{run}", "디올"))
            for run in range(40)
            for page_no in (1, 2)
        ],
    )
    process_new_runs(pages_df.filter("page_no = 1"), None, f"{tmp_path}/out", watch)
    assert SupplementStore(f"{tmp_path}/out", watch).issue(pages_df)
    for csv_dir in ("csv", "supplements/csv/batch=0"):
        records_df = read_exported_records(spark, f"{tmp_path}/out/{csv_dir}")
        assert_same_rows(
            records_df.select("run_id", "record_no"),
            [(run, record_no) for run in range(40) for record_no in (0, 1)],
        )
