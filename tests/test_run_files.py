"""Test that tasks read and write the CSV files for their own runs. The malformed files are synthetic."""

import random

from pyspark.sql import DataFrameWriter

from buzzledger.operators.mentions import MENTION_SCHEMA
from buzzledger.sources import run_files
from buzzledger.sources.csv_export import export_csv, read_exported_records
from tests.helpers import (
    assert_same_rows,
    exported,
    fail,
    mount_hadoop_path,
    settings,
    sum_shuffle_metric,
)

CSV_FRAGMENTS = [
    '"',
    "\r",
    "\n",
    ",",
    " ",
    "\\",
    "#",
    "\0",
    "가",
    "\N{BYTE ORDER MARK}",
]


def export_mentions(spark, path, num_runs: int, titles: list[str]) -> None:
    rows = [
        (run, 1, pos, "b", "", title, "l", None, 1, 0, "s")
        for run in range(num_runs)
        for pos, title in enumerate(titles)
    ]
    run_dates_df = spark.range(num_runs).selectExpr(
        "id AS run_id", "'20250106' AS date_key"
    )
    export_csv(spark.createDataFrame(rows, MENTION_SCHEMA), run_dates_df, str(path))


def test_csv_round_trip_avoids_per_file_work_on_driver(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(DataFrameWriter, "csv", fail)
    path = f"{mount_hadoop_path(spark, tmp_path)}/csv"
    for title in ("old", "new"):
        export_mentions(spark, path, 300, [title] * 10)
    assert [row[3] for row in exported(tmp_path)] == ["new"] * 3000

    records_df = read_exported_records(spark, path)
    assert not any(name.endswith(".csv") for name in records_df.inputFiles())
    assert sum_shuffle_metric(records_df, "shuffleRecordsWritten") == 300
    assert_same_rows(
        records_df.select("run_id", "record_no"),
        [(run, record_no) for run in range(300) for record_no in range(11)],
    )


def test_hadoop_fallback_produces_same_files_and_records(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choices(CSV_FRAGMENTS, k=i % 12)) for i in range(120)]

    def round_trip(output_dir) -> tuple:
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
            export_mentions(spark, output_dir, 3, texts)
        file_contents = {
            path.parent.name: path.read_bytes()
            for path in output_dir.glob("date_key=*/*/*")
        }
        for i, text in enumerate(texts):
            (output_dir / f"date_key=unknown/run_id={i}").mkdir(parents=True)
            (
                output_dir
                / f"date_key=unknown/run_id={i}/by-hand.{'csv' if i % 9 else 'txt'}"
            ).write_bytes(text.encode())
        return file_contents, sorted(
            read_exported_records(spark, str(output_dir)).collect()
        )

    arrow_result = round_trip(tmp_path / "100% 직접")
    monkeypatch.setattr(run_files, "arrow_address", lambda *_: None)
    assert arrow_result == round_trip(tmp_path / "hadoop")


def test_rerun_removes_temp_file_left_by_failed_task(spark, tmp_path):
    export_mentions(spark, tmp_path / "csv", 2, ["old"])
    (tmp_path / "csv/date_key=20250106/run_id=1/.draft-1").write_text("old")
    export_mentions(spark, tmp_path / "csv", 2, ["new"])
    assert [row[3] for row in exported(tmp_path)] == ["new"] * 2
    assert len(list(tmp_path.glob("csv/date_key=*/*/*"))) == 2
