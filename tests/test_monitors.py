"""Tests for the monitors: parity with a sequential reference implementation, reruns and failure recovery."""

import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from buzzledger import limits
from buzzledger.jobs import monitor
from buzzledger.jobs.monitor import (
    split_oversized_reports,
    process_new_runs,
    run_incremental,
    run_snapshot,
)
from buzzledger.jobs.reporting_state import (
    ID_BLOCK_EXPR,
    OpenBatch,
    ReportingState,
    in_blocks,
)
from buzzledger.operators import strict
from buzzledger.operators.ledger import select_new_sightings
from buzzledger.plans import monitoring
from buzzledger.plans.archive import Archive
from buzzledger.plans.catalog import QUERIES
from buzzledger.profiles import INCREMENTAL
from buzzledger.sources import folders
from buzzledger.sources.ledger_text import load_seen
from buzzledger.sources.state import BatchLog
from buzzledger.streaming.monitor import run_continuous
from tests import brute_force
from tests.brute_force import process_runs_sequentially
from tests.helpers import (
    assert_same_rows,
    exported,
    fail,
    make_page,
    read_rows,
    make_record,
    settings,
    fetch_sql_rows,
    create_pages_df,
    write_archive,
    write_rows,
)

THREE_RUN_PAGES = [
    make_page(
        1,
        1,
        ("100", "디올"),
        ("101", "샤넬"),
        ("102", "선크림"),
        ("공지", "나스"),
        ("", "맥"),
    ),
    make_page(1, 2, ("101", "샤넬"), ("100", "디올", "1.2만"), ("103", "잡담", "")),
    make_page(
        2,
        1,
        ("101", "샤넬"),
        ("102", "디올 선크림"),
        ("공지", "프라다"),
        ("", "맥"),
        ("101", "샤넬", "?"),
    ),
    make_page(3, 1, ("101", "샤넬"), ("102", "디올 선크림")),
    make_page(3, 21, ("104", "샤넬")),
]
EXPECTED_MENTIONS = [(1, "101"), (1, "101"), (1, "공지"), (1, ""), (2, "102"), (2, "")]
CRASH_POINTS = [(OpenBatch, "save_ledger"), (folders, "rename"), (monitor, "save_seen")]


@pytest.mark.parametrize(
    "name", ["snapshot_monitor", "incremental_monitor", "continuous_monitor"]
)
def test_monitor_matches_sequential_reference(
    spark, data_dir, tmp_path, side_by_side, name
):
    is_snapshot = name == "snapshot_monitor"
    seen = None if is_snapshot else brute_force.read_initial_ledger(data_dir)
    alias_set = "snapshot" if is_snapshot else "incremental"
    mentions, rejects = process_runs_sequentially(
        brute_force.page_records(data_dir), data_dir, alias_set, seen
    )
    output, result_df = side_by_side(
        lambda job: (tmp_path / job, QUERIES[job](spark, data_dir, str(tmp_path / job)))
    )

    assert_same_rows(result_df, mentions)
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select(
            "run_id", "page_no", "row_pos"
        ),
        rejects,
    )
    assert_same_rows(
        exported(output), [(row[0], *map(str, row[3:])) for row in mentions]
    )
    reports = spark.read.parquet(f"{output}/reports").collect()
    mention_counts = Counter(row[0] for row in mentions)
    run_ids = {p["run_id"] for p in read_rows(data_dir, "listing_pages")}
    assert_same_rows(
        [(row.run_id, row.mentions) for row in reports],
        [(run_id, mention_counts[run_id]) for run_id in run_ids],
    )
    assert any("KST" in row.as_of for row in reports) != is_snapshot
    assert len(list(output.glob("csv/*/*/*.csv"))) == len(run_ids)
    reject_counts = Counter(position[0] for position in rejects)
    outcomes_df = spark.read.parquet(f"{output}/outcomes").select(
        "run_id", "status", "rejects", "mentions", "report"
    )
    assert_same_rows(
        outcomes_df,
        [
            (run_id, "ok", reject_counts[run_id], mention_counts[run_id], "written")
            for run_id in run_ids
        ],
    )


def test_snapshot_rerun_replaces_only_its_own_runs(spark, watch, tmp_path):
    output = tmp_path / "out"
    pages = [
        make_page(run_id, 1, (str(run_id), "디올"), ("9", "잡담", "?"))
        for run_id in (101, 102, 205)
    ]
    run_snapshot(create_pages_df(spark, tmp_path / "a", pages), str(output), watch)

    rerun_df = create_pages_df(
        spark, tmp_path / "b", [make_page(101, 1, ("7", "샤넬")), make_page(205, 1)]
    )
    assert_same_rows(
        run_snapshot(rerun_df, str(output), watch).select("run_id", "post_no"),
        [(101, "7")],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/mentions").select("run_id", "post_no"),
        [(101, "7"), (102, "102")],
    )
    assert_same_rows(
        [(row[0], row[2]) for row in exported(output)], [(101, "7"), (102, "102")]
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("run_id"), [(102,)]
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/reports").select("run_id", "shown"),
        [(101, 1), (102, 1), (205, 0)],
    )


@pytest.mark.parametrize("stop", CRASH_POINTS, ids=lambda crash_point: crash_point[1])
def test_incremental_retry_has_no_data_loss_or_duplicates(
    spark, watch, ledger, tmp_path, monkeypatch, stop
):
    output = tmp_path / "out"
    pages_df = create_pages_df(spark, tmp_path, THREE_RUN_PAGES)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(*stop, fail)
        run_incremental(pages_df, ledger, str(output), watch)
    assert ReportingState(spark, str(output)).mentions().isEmpty() == (
        stop[1] == "save_ledger"
    )
    assert (
        any(output.glob("mentions/batch=*"))
        == any(output.glob("reports/batch=*"))
        == (stop[1] != "save_ledger")
    )

    assert_same_rows(
        run_incremental(pages_df, ledger, str(output), watch).select(
            "run_id", "post_no"
        ),
        EXPECTED_MENTIONS,
    )
    assert_same_rows([(row[0], row[2]) for row in exported(output)], EXPECTED_MENTIONS)
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert_same_rows(
        quarantine_df.select("post_no", "reject_reason"), [("103", "bad_views")]
    )
    text = "".join(
        path.read_text("utf-8")
        for path in sorted(output.glob("ledger_text/version=0/*.txt"))
    )
    assert text == "100\n101\n102\n공지\n"
    assert len(list(output.glob("csv/date_key=unknown/run_id=2/*.csv"))) == 1
    assert Path(ledger).read_text() == "100\n"


@pytest.mark.parametrize("name", ["snapshot", "incremental"])
def test_strict_profile_fails_only_runs_with_rejects(
    spark, watch, ledger, tmp_path, name
):
    pages = [
        make_page(1, 1, ("1", "디올")),
        make_page(2, 1, ("2", "샤넬"), ("3", "잡담", "?")),
        make_page(3, 1, ("2", "샤넬")),
    ]
    pages_df = create_pages_df(
        spark,
        tmp_path,
        [*pages, make_page(4, 1, ("4", "맥"), ("1", "디올", "?"), ("100", "맥", "?"))],
    )
    output = tmp_path / "out"
    strict_config = replace(watch, profile=replace(INCREMENTAL, strict=True))
    if name == "snapshot":
        mentions_df, expected = run_snapshot(pages_df, str(output), strict_config), [
            (1, "1"),
            (3, "2"),
        ]
    else:
        mentions_df, expected = run_incremental(
            pages_df, ledger, str(output), strict_config
        ), [(1, "1"), (3, "2"), (4, "4")]

    for df in (mentions_df, spark.read.parquet(f"{output}/mentions")):
        assert_same_rows(df.select("run_id", "post_no"), expected)
    assert_same_rows([(row[0], row[2]) for row in exported(output)], expected)
    assert_same_rows(
        spark.read.parquet(f"{output}/reports").select("run_id"),
        [row[:1] for row in expected],
    )
    failed_run_ids = {
        row.run_id for row in spark.read.parquet(f"{output}/quarantine").collect()
    }
    assert failed_run_ids == {1, 2, 3, 4} - set(dict(expected))


def test_strict_rerun_keeps_only_quarantine_and_outcome_for_failed_run(
    spark, watch, tmp_path
):
    output = tmp_path / "out"
    strict_config = replace(watch, profile=replace(INCREMENTAL, strict=True))
    pages_df = create_pages_df(
        spark,
        tmp_path,
        [
            make_page(1, 1, ("1", "디올")),
            make_page(3, 1, ("2", "샤넬"), ("3", "잡담", "?")),
        ],
    )
    assert run_snapshot(pages_df, str(output), watch).count() == 2
    assert run_snapshot(pages_df, str(output), strict_config).count() == 1

    for table, run_id in (("mentions", 1), ("reports", 1), ("quarantine", 3)):
        assert_same_rows(
            spark.read.parquet(f"{output}/{table}").select("run_id"), [(run_id,)]
        )
    assert [path.parent.name for path in output.glob("csv/*/*/*.csv")] == ["run_id=1"]
    outcomes_df = spark.read.parquet(f"{output}/outcomes").drop("run_range")
    report_bytes = len(spark.read.parquet(f"{output}/reports").first().html.encode())
    assert_same_rows(
        outcomes_df,
        [(1, "ok", 0, 1, "written", report_bytes), (3, "failed", 1, 0, "none", None)],
    )


def test_oversized_report_fails_in_isolation_and_can_be_split(
    spark, watch, ledger, tmp_path, monkeypatch
):
    monkeypatch.setattr("buzzledger.operators.report.MAX_CELL_BYTES", 400)
    watch = replace(watch, profile=replace(INCREMENTAL, max_report_bytes=800))
    posts = [(str(200 + i), "디올") for i in range(5)]
    output = tmp_path / "out"
    pages_df = create_pages_df(
        spark,
        tmp_path,
        [
            make_page(1, 1, ("1", "맥")),
            make_page(2, 1, *posts),
            make_page(3, 1, *posts, ("3", "맥")),
        ],
    )
    with settings(spark, {limits.MAX_GROUP_ROWS: 2}):
        assert (
            run_incremental(pages_df, ledger, str(output), watch).count()
            == len(exported(output))
            == 7
        )

    state = ReportingState(spark, str(output))
    outcomes_df = state.outcome_log.read().select("run_id", "report")
    assert_same_rows(outcomes_df, [(1, "written"), (2, "too_large"), (3, "written")])
    assert_same_rows(
        state.report_log.read().select("run_id", "mentions"), [(1, 1), (3, 1)]
    )
    assert state.ledger().count() == 8
    parts_df = split_oversized_reports(
        str(output), replace(watch, profile=replace(INCREMENTAL, rows_per_mail=2))
    )
    assert_same_rows(
        parts_df.select("run_id", "part", "shown"), [(2, 1, 2), (2, 2, 2), (2, 3, 1)]
    )


def test_text_ledger_is_reloaded_only_when_modified(
    spark, watch, ledger, tmp_path, monkeypatch
):
    output, load_calls = str(tmp_path / "out"), []
    monkeypatch.setattr(
        monitor, "load_seen", lambda *args: load_calls.append(args) or load_seen(*args)
    )

    def process_run(run_id: int, ledger_path: str, *ids: str) -> tuple[int, list[str]]:
        pages_df = create_pages_df(
            spark,
            tmp_path / str(run_id),
            [make_page(run_id, 1, *((post_no, "디올") for post_no in ids))],
        )
        mentions = (
            run_incremental(pages_df, ledger_path, output, watch)
            .filter(f"run_id = {run_id}")
            .collect()
        )
        return len(load_calls), [row.post_no for row in mentions]

    assert process_run(1, ledger, "100", "7001") == (1, ["7001"])
    assert process_run(2, ledger, "100", "7001", "공지") == (1, ["공지"])
    assert process_run(3, f"{output}/ledger_text", "100", "공지", "8001") == (
        1,
        ["8001"],
    )
    Path(ledger).write_text("100\n9001\n")
    assert process_run(4, ledger, "8001", "9001", "9002") == (2, ["9002"])


def test_ledger_lookup_row_count_is_independent_of_ledger_size(
    spark, tmp_path, monkeypatch
):
    lookup_df = spark.range(1_004_990, 1_005_010).selectExpr("string(id) AS post_no")
    for size in (10_000, 1_000_000):
        state = ReportingState(spark, f"{tmp_path}/{size}")
        ids_df = spark.range(1_000_000, 1_000_000 + size).selectExpr(
            "string(id) AS post_no", "id AS run_id"
        )
        state.ledger_log.write(ids_df.selectExpr("*", ID_BLOCK_EXPR), 0)
        pruned_df = state.ledger_near(lookup_df, before=1)
        assert (
            pruned_df.count() == 2000
            and "PushedFilters: [In(id_block"
            in pruned_df._jdf.queryExecution().toString()
        )
    monkeypatch.setattr("buzzledger.jobs.reporting_state.MAX_PUSHED_BLOCKS", 1)
    assert state.ledger_near(lookup_df, before=1).count() == size


def test_large_or_compacted_ledger_stores_each_block_in_one_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("buzzledger.operators.skew.SMALLEST_SPLIT_BYTES", 0)
    monkeypatch.setattr("buzzledger.sources.state.MERGE_EVERY", 2)
    state = ReportingState(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for batch_id in range(3):
            ids_df = spark.range(1000 + batch_id, 91_000, 3).selectExpr(
                "string(id) AS post_no", "id AS run_id"
            )
            state.ledger_log.write(in_blocks(ids_df.repartition("post_no")), batch_id)
    assert state.ledger().distinct().count() == 90_000
    for folder in ("batch=0", "_merged/batch=1"):
        blocks_per_file = [
            pq.read_table(path)["id_block"].to_pylist()
            for path in tmp_path.glob(f"ledger/{folder}/*.parquet")
        ]
        assert len(blocks_per_file) > 1 and all(
            blocks == sorted(blocks) for blocks in blocks_per_file
        )
        assert sum(len(set(blocks)) for blocks in blocks_per_file) == 90


def test_large_run_writes_one_csv_file_and_one_report(spark, watch, tmp_path):
    output, rows_per_page = tmp_path / "out", 5100
    pages = [
        make_page(
            1,
            n + 1,
            *((str(n * rows_per_page + i), "디올") for i in range(rows_per_page)),
        )
        for n in range(20)
    ]
    with settings(spark, {limits.MAX_GROUP_ROWS: 50_000}):
        run_snapshot(create_pages_df(spark, tmp_path, pages), str(output), watch)
    ids = list(map(str, range(20 * rows_per_page)))
    assert [path.parent for path in output.glob("csv/date*/*/*")] == [
        output / "csv/date_key=20250106/run_id=1"
    ]
    assert [row[2] for row in exported(output)] == ids
    (report,) = spark.read.parquet(f"{output}/reports").collect()
    assert (
        report.mentions == len(ids) and re.findall(r"<tr><td>(\d+)", report.html) == ids
    )


def test_batch_reads_ledger_once_and_cleans_up_scratch_tables(
    spark, watch, tmp_path, monkeypatch
):
    output = str(tmp_path / "out")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    process_new_runs(
        create_pages_df(spark, tmp_path / "a", THREE_RUN_PAGES[:2]), None, output, watch
    )
    scratch_dirs = set(checkpoint_dir.glob("scratch-*"))
    read_counts = Counter()
    original_read = BatchLog.read
    monkeypatch.setattr(
        BatchLog,
        "read",
        lambda log, **kwargs: read_counts.update([log.path])
        or original_read(log, **kwargs),
    )
    process_new_runs(
        create_pages_df(spark, tmp_path / "b", THREE_RUN_PAGES[2:]), None, output, watch
    )
    assert read_counts == {
        f"{output}/ledger": 1,
        f"{output}/handled_pages": 1,
        f"{output}/csv/_exported": 1,
    }
    assert set(checkpoint_dir.glob("scratch-*")) == scratch_dirs


def test_continuous_monitor_resumes_and_rejects_late_pages(
    spark, watch, ledger, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output = tmp_path / "out"

    def ingest_pages(name: str, pages: list[tuple]):
        write_rows(input_dir / f"{name}.parquet", "listing_pages", pages)
        return run_continuous(
            spark, str(input_dir), ledger, str(output), watch, save_text_ledger=True
        )

    ingest_pages("first", THREE_RUN_PAGES[:2])
    first_csv = next(output.glob("csv/*/run_id=1/*.csv"))
    written_at = first_csv.stat().st_mtime_ns
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(OpenBatch, "save_ledger", fail)
        ingest_pages(
            "second",
            [THREE_RUN_PAGES[0], make_page(1, 3, ("105", "샤넬")), THREE_RUN_PAGES[2]],
        )

    assert_same_rows(
        ingest_pages("third", THREE_RUN_PAGES[3:]).select("run_id", "post_no"),
        EXPECTED_MENTIONS,
    )
    assert_same_rows(
        load_seen(spark, f"{output}/ledger_text"),
        [("100",), ("101",), ("102",), ("공지",)],
    )
    final_state = ReportingState(spark, str(output))
    assert_same_rows(final_state.refused_pages.read(), [(1, 3)])
    assert_same_rows(
        final_state.report_log.read().select("run_id", "mentions"),
        [(1, 4), (2, 2), (3, 0)],
    )
    assert first_csv.stat().st_mtime_ns == written_at


def test_resume_stopped_monitor_is_idempotent(spark, awkward_dir, tmp_path):
    initial_rows = monitoring.resume_stopped_monitor(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    files = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        monitoring.resume_stopped_monitor(spark, awkward_dir, str(tmp_path)),
        initial_rows,
    )
    assert sorted(tmp_path.rglob("*")) == files


def test_backfill_is_idempotent_and_stores_first_run_ids(spark, awkward_dir, tmp_path):
    initial_rows = monitoring.backfill_new_mentions(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert_same_rows(
        monitoring.backfill_new_mentions(spark, awkward_dir, str(tmp_path)),
        initial_rows,
    )
    entries = {(row.post_no, row.run_id) for row in initial_rows if row.post_no}
    entries |= {
        (post_no, None) for post_no in brute_force.read_initial_ledger(awkward_dir)
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/ledger").drop("run_range"), entries
    )

    unseen_df = select_new_sightings(
        Archive(spark, awkward_dir).sightings, spark.read.parquet(f"{tmp_path}/ledger")
    )
    assert {row.post_no for row in unseen_df.collect()} == {""}


def test_backfill_shares_one_ledger_across_records_pages_and_files(spark, sample_dir):
    sources = [
        list(
            {
                tuple(row.values())[:-1]
                for row in read_rows(sample_dir, "listing_records")
            }
        ),
        brute_force.page_records(sample_dir),
        [
            (*key, row_pos, *row)
            for key, versions in brute_force.read_page_uploads(sample_dir).items()
            for row_pos, row in enumerate(
                brute_force.extract_page_rows(max(versions)[-1])
            )
        ],
    ]
    mentions, _ = process_runs_sequentially(
        sum(sources, []),
        sample_dir,
        "incremental",
        brute_force.read_initial_ledger(sample_dir),
    )
    assert all(
        {row[0] for row in source} & {row[0] for row in mentions} for source in sources
    )
    assert_same_rows(monitoring.backfill_all_sources(spark, sample_dir), mentions)


def expected_strict_outcomes(data_dir: str) -> list[tuple]:
    ledger, brand_rules, outcomes = (
        brute_force.read_initial_ledger(data_dir),
        brute_force.rules(data_dir, "incremental"),
        [],
    )
    rows_by_run = {row["run_id"]: [] for row in read_rows(data_dir, "listing_records")}
    for run_id, *row in fetch_sql_rows(
        data_dir, "SELECT run_id, post_no, title, reject_reason FROM typed"
    ):
        rows_by_run[run_id].append(row)
    for run_id, rows in sorted(rows_by_run.items()):
        unseen = [row for row in rows if row[0] not in ledger]
        reject_count = sum(reason is not None for *_, reason in unseen)
        reported = (
            []
            if reject_count
            else [
                post_no
                for post_no, title, _ in unseen
                if brute_force.label(title, brand_rules)
            ]
        )
        ledger |= set(reported) - {""}
        outcomes.append(
            (run_id, "failed" if reject_count else "ok", reject_count, len(reported))
        )
    return outcomes


def test_strict_replay_matches_sequential_reference(spark, data_dir):
    expected = expected_strict_outcomes(data_dir)
    assert {status for _, status, *_ in expected} == {"ok", "failed"}
    assert_same_rows(monitoring.strict_incremental_replay(spark, data_dir), expected)


def test_strict_replay_resolves_run_dependencies_across_chunks(
    spark, tmp_path, monkeypatch
):
    records = [make_record(run_id, str(run_id), "가람") for run_id in range(1, 61)]
    records += [
        make_record(run_id, str(run_id - 1), "가람", row_pos=1, views="?")
        for run_id in range(2, 61)
    ]
    records.append(make_record(50, "never readable", "잡담", row_pos=2, href=None))
    # Runs 20 and 21 exceed the chunk size limit, and run 21 depends on every post that run 20 reports.
    records += [
        make_record(20, f"a{i}", "가람", page_no=2, row_pos=i) for i in range(60)
    ]
    records += [
        make_record(21, f"a{i}", "가람", page_no=2, row_pos=i, views="?")
        for i in range(60)
    ]
    data_dir = write_archive(
        tmp_path,
        listing_records=records,
        brand_aliases=[("incremental", 1, "가람", "가람")],
    )
    expected = expected_strict_outcomes(data_dir)
    assert [run_id for run_id, status, *_ in expected if status == "ok"] == list(
        range(1, 50)
    )
    replay_inputs = []
    original_replay = strict._replay
    monkeypatch.setattr(
        strict,
        "_replay",
        lambda events_df: replay_inputs.append(events_df) or original_replay(events_df),
    )
    with settings(spark, {limits.MAX_GROUP_ROWS: 20}):
        assert_same_rows(
            monitoring.strict_incremental_replay(spark, data_dir), expected
        )
    assert replay_inputs[0].filter("run_id IN (20, 21)").isEmpty()
