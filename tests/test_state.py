"""Test persisted state and the jobs that must be insensitive to input order, batching and duplicates."""

import os
import random
from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from buzzledger.jobs.post_tables import PostState
from buzzledger.operators.records import to_typed_records
from buzzledger.plans.archive import Archive
from buzzledger.plans.sql import load_statements
from buzzledger.profiles import INCREMENTAL
from buzzledger.sources.folders import get_shared_folder
from buzzledger.sources.state import BatchLog, UpsertTable
from buzzledger.sources.tables import materialize
from buzzledger.streaming.completeness import track_completeness
from buzzledger.streaming.inbox import split_into_batches
from buzzledger.streaming.trackers import (
    BuzzEpisodes,
    DailyCounts,
    NegativeAlerts,
    ViralPosts,
)
from tests.helpers import (
    NOON,
    assert_same_rows,
    read_rows,
    make_record,
    run_sql,
    write_archive,
    write_rows,
)

KEYWORD_TABLES = {
    "brand_aliases": [("incremental", 1, "가람", "가람")],
    "sentiment_terms": [(2, "부정", "별로")],
}


def make_tracker(tracker_cls, spark, data_dir: str, output_dir):
    archive = Archive(spark, data_dir)
    return tracker_cls(
        str(output_dir),
        archive.table("crawl_runs"),
        archive.brands,
        archive.sentiments,
        INCREMENTAL,
    )


def read_table_tuples(data_dir: str, table_name: str) -> list[tuple]:
    return [tuple(row.values()) for row in read_rows(data_dir, table_name)]


def test_upsert_table_matches_reference_dict_across_snapshots(spark, tmp_path):
    rng = random.Random(1)
    schema = "value bigint, key bigint"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], snapshot_every=3)
    history = [{}]
    for batch_id in range(5):
        upserted_keys, deleted_keys = rng.sample(range(8), 4), rng.sample(range(8), 2)
        df = spark.range(8, numPartitions=1).selectExpr(
            f"{batch_id}L AS value", "id AS key"
        )
        table.apply(
            df.filter(df.key.isin(upserted_keys)),
            batch_id,
            replacing=df.filter(df.key.isin(deleted_keys)),
        )
        retained = {
            key: value for key, value in history[-1].items() if key not in deleted_keys
        }
        history.append(retained | dict.fromkeys(upserted_keys, batch_id))
    for before_batch, expected in enumerate(history):
        assert_same_rows(
            table.read(before_batch), [(value, key) for key, value in expected.items()]
        )


def test_long_batch_log_is_read_from_few_directories(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path), "id bigint")
    for batch_id in range(75):
        assert batch_log.next_batch() == batch_id
        batch_log.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert (
            len({os.path.dirname(file) for file in batch_log.read().inputFiles()}) <= 15
        )
    for before_batch in (0, 7, 8, 30, 64, 75):
        assert_same_rows(batch_log.read(before_batch), spark.range(before_batch))
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("batch"), spark.range(75))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize("column", ["run_id", "stored_at"])
def test_batches_are_ordered_and_contain_each_row_once(spark, awkward_dir, column):
    records_df = Archive(spark, awkward_dir).records
    batches = [
        [row[0] for row in batch_df.select(column).collect()]
        for batch_df in split_into_batches(records_df, column, 3)
    ]
    assert max(batches[0]) < min(batches[1]) and max(batches[1]) < min(batches[2])
    assert sum(map(len, batches)) == records_df.count()


def test_post_state_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    archive = Archive(spark, awkward_dir)
    state = PostState(spark, str(tmp_path))
    for condition in (
        "run_id > 3000 AND page_no > 1",
        "run_id <= 3000 OR page_no <= 1",
        "page_no = 2",
    ):
        state.upsert(
            to_typed_records(archive.records.filter(condition), INCREMENTAL),
            archive.brands,
            archive.sentiments,
        )
    assert_same_rows(
        state.read(), run_sql(awkward_dir, load_statements()["upsert_post_state"])
    )
    assert spark.read.parquet(f"{tmp_path}/post_state/changes/batch=2").isEmpty()


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (DailyCounts, "stream_daily_brand_counts"),
        (NegativeAlerts, "stream_negative_alerts"),
        (BuzzEpisodes, "stream_buzz_sessions"),
        (ViralPosts, "stream_viral_posts"),
    ],
)
def test_tracker_handles_duplicates_and_recovers_from_failure_after_write(
    spark, awkward_dir, tmp_path, kind, query
):
    rows = read_table_tuples(awkward_dir, "listing_records")
    inbox = tmp_path / "inbox"
    # Viral post alerts require runs to arrive in order. The other trackers receive rows out of order.
    first_batch = (
        [row for row in rows if row[0] < 3000] if kind is ViralPosts else rows[::2]
    )
    second_batch = [row for row in rows if row not in first_batch] + first_batch[::5]

    write_rows(inbox / "first.parquet", "listing_records", first_batch)
    tracker = make_tracker(kind, spark, awkward_dir, tmp_path / "out")
    tracker.follow(str(inbox))

    def update_and_fail(sightings_df, batch_id):
        kind.update(tracker, sightings_df, batch_id)
        raise OSError("stopped on purpose")

    write_rows(inbox / "second.parquet", "listing_records", second_batch)
    tracker.update = update_and_fail
    with pytest.raises(StreamingQueryException, match="on purpose"):
        tracker.follow(str(inbox))

    restarted_tracker = make_tracker(kind, spark, awkward_dir, tmp_path / "out")
    restarted_tracker.follow(str(inbox))
    expected = run_sql(awkward_dir, load_statements()[query])
    assert_same_rows(restarted_tracker.read(), expected)
    if kind is DailyCounts:
        assert (
            restarted_tracker.late_sightings.read().count()
            == sum(expected["late"].to_pylist())
            > 0
        )


@pytest.mark.parametrize(
    "name",
    ["stream_daily_brand_counts", "stream_negative_alerts", "stream_buzz_sessions"],
)
def test_records_may_arrive_before_their_run_is_registered(
    spark, awkward_dir, tmp_path, side_by_side, name
):
    def run_tracker(query: str):
        tracker_cls = {
            "counts": DailyCounts,
            "alerts": NegativeAlerts,
            "sessions": BuzzEpisodes,
        }[query.rpartition("_")[2]]
        tracker = make_tracker(
            tracker_cls, spark, awkward_dir, tmp_path / query / "out"
        )
        rows = read_table_tuples(awkward_dir, "listing_records")
        runs_df = tracker.runs
        # The final step registers the remaining runs without any new records arriving.
        steps = [(rows[::2], "false"), (rows[1::2], "run_id > 3000"), ([], "true")]
        for step, (new_rows, registered_runs_filter) in enumerate(steps):
            if new_rows:
                write_rows(
                    tmp_path / query / f"inbox/{step}.parquet",
                    "listing_records",
                    new_rows,
                )
            tracker.runs = runs_df.filter(registered_runs_filter)
            tracker.follow(str(tmp_path / query / "inbox"))
        return tracker.read().toArrow()

    assert_same_rows(
        side_by_side(run_tracker), run_sql(awkward_dir, load_statements()[name])
    )


def test_later_rows_retract_alert(spark, tmp_path):
    records = [
        make_record(1, str(pos), "가람 별로" if pos < 5 else "가람", row_pos=pos)
        for pos in range(21)
    ]
    data_dir = write_archive(
        tmp_path, crawl_runs=[(1, NOON, "b")], listing_records=records, **KEYWORD_TABLES
    )
    tracker = make_tracker(NegativeAlerts, spark, data_dir, tmp_path / "out")
    sightings_df = Archive(spark, data_dir).sightings
    tracker.update(sightings_df.filter("row_pos < 20"), 0)
    assert_same_rows(
        tracker.read(), [(date(2025, 1, day), "가람", 20, 5, 0.25) for day in (4, 5, 6)]
    )
    tracker.update(sightings_df.filter("row_pos = 20"), 1)
    assert tracker.read().isEmpty()


def test_late_row_merges_two_episodes(spark, tmp_path):
    times = [NOON + timedelta(hours=hours) for hours in (0, 36, 72, 108.001)]
    runs = [(run_id, time, "b") for run_id, time in enumerate(times)]
    records = [make_record(run_id, "7", "가람 별로") for run_id in range(4)]
    data_dir = write_archive(
        tmp_path, crawl_runs=runs, listing_records=records, **KEYWORD_TABLES
    )
    tracker = make_tracker(BuzzEpisodes, spark, data_dir, tmp_path / "out")
    sightings_df = Archive(spark, data_dir).sightings
    tracker.update(sightings_df.filter("run_id != 1"), 0)
    assert tracker.read().count() == 3
    tracker.update(sightings_df.filter("run_id = 1"), 1)
    expected_episodes = [
        ("b", "가람", times[0], times[2], 3, 1, 1),
        ("b", "가람", times[3], times[3], 1, 1, 1),
    ]
    assert_same_rows(tracker.read(), expected_episodes)


def test_run_status_updates_from_both_streams_regardless_of_file_age(
    spark, awkward_dir, tmp_path
):
    pages = read_table_tuples(awkward_dir, "listing_pages")
    runs = read_table_tuples(awkward_dir, "crawl_runs")
    for step, (page_batch, run_batch) in enumerate(
        [(pages[::3], runs[::2]), (pages, runs[1::2])]
    ):
        write_rows(tmp_path / f"pages/{step}.parquet", "listing_pages", page_batch)
        write_rows(tmp_path / f"runs/{step}.parquet", "crawl_runs", run_batch)
        if step == 1:
            os.utime(tmp_path / "pages/1.parquet", (86_400, 86_400))
        statuses_df = track_completeness(
            spark,
            f"{tmp_path}/pages",
            f"{tmp_path}/runs",
            f"{tmp_path}/out",
            INCREMENTAL,
        )
    expected = run_sql(awkward_dir, load_statements()["stream_run_completeness"])
    assert set(expected["status"].to_pylist()) == {
        "unregistered",
        "incomplete",
        "late",
        "complete",
    }
    assert_same_rows(statuses_df, expected)
