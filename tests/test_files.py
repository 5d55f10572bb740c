"""Tests for CSV files, text ledgers and page files. The malformed files here are synthetic test data."""

import hashlib
import os
import random
import re
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error
from buzzledger.jobs.ingest import PageStore, import_exports
from buzzledger.operators.mentions import MENTION_SCHEMA
from buzzledger.plans import audits, ingestion
from buzzledger.profiles import INCREMENTAL
from buzzledger.sources import csv_export, schemas
from buzzledger.sources.csv_archive import parse_exports
from buzzledger.sources.drop_folder import read_folder
from buzzledger.sources.ledger_text import load_seen, read_numbered_lines, save_seen
from tests import brute_force
from tests.brute_force import parse_archive_records
from tests.helpers import assert_same_rows, mount_hadoop_path, read_rows, settings

HEADER = "\N{BYTE ORDER MARK}브랜드,글번호,제목,링크,작성시간,조회수,댓글수,감성\n"
ESCAPED_TITLES = {
    " plain \\ ": " plain \\ ",
    'a,"b"': '"a,""b"""',
    "a\r\nb\n": '"a\r\nb\n"',
    "": "",
    "a\rb": '"a\rb"',
}


def read_part_files(folder: Path) -> list[str]:
    return [path.read_bytes().decode() for path in sorted(folder.glob("part-*"))]


def export_and_read_csv(
    spark, folder: Path, titles: dict[int, list[str]], date_key: str, **overrides
) -> list[tuple[str, str]]:
    """Export one mention per title per run, and return the partition directory and content of every CSV file."""
    rows = [
        (run_id, 1, i, "#b", "", t, "l", "p", -1, 0, "중립")
        for run_id in titles
        for i, t in enumerate(titles[run_id])
    ]
    run_dates_df = spark.createDataFrame(
        [(run_id, date_key) for run_id in titles], "run_id bigint, date_key string"
    )
    csv_export.export_csv(
        spark.createDataFrame(rows[::-1], MENTION_SCHEMA).withColumns(overrides),
        run_dates_df,
        str(folder),
    )
    return sorted(
        (str(path.parent.relative_to(folder)), path.read_bytes().decode())
        for path in folder.rglob("*.csv")
    )


def test_csv_export_writes_exact_bytes_and_rerun_overwrites_across_date_partitions(
    spark, tmp_path
):
    records = [f"#b,,{quoted},l,p,-1,0,중립\n" for quoted in ESCAPED_TITLES.values()]
    full_csv = HEADER + "".join(records)
    unchanged_files = [
        ("date_key=unknown/run_id=1", full_csv),
        ("date_key=unknown/run_id=2", HEADER),
    ]
    initial_files = export_and_read_csv(
        spark, tmp_path, {1: [*ESCAPED_TITLES], 2: [], 3: [*ESCAPED_TITLES]}, "unknown"
    )
    assert initial_files == [*unchanged_files, ("date_key=unknown/run_id=3", full_csv)]
    with pytest.raises(PySparkException, match="on purpose"):
        export_and_read_csv(
            spark,
            tmp_path,
            {1: ["t"], 3: ["t"]},
            "20250105",
            link=raise_error("stopped on purpose"),
        )
    assert export_and_read_csv(spark, tmp_path, {}, "unknown") == initial_files
    rerun_files = export_and_read_csv(
        spark, tmp_path, {3: [*ESCAPED_TITLES][:1]}, "20250106"
    )
    assert rerun_files == [
        ("date_key=20250106/run_id=3", HEADER + records[0]),
        *unchanged_files,
    ]

    exports = [
        (1, "unknown", records),
        (2, "unknown", []),
        (3, "20250106", records[:1]),
    ]
    expected = [
        (run_id, i, day, text[:-1])
        for run_id, day, texts in exports
        for i, text in enumerate([HEADER[1:], *texts])
    ]
    assert_same_rows(csv_export.read_exported_records(spark, str(tmp_path)), expected)


def test_missing_or_empty_export_folder_returns_no_records(spark, tmp_path):
    assert csv_export.read_exported_records(spark, f"{tmp_path}/csv").collect() == []
    assert export_and_read_csv(spark, tmp_path / "csv", {}, "unknown") == []
    assert csv_export.read_exported_records(spark, f"{tmp_path}/csv").collect() == []


def test_random_titles_round_trip_across_input_splits(spark, tmp_path, tight_limits):
    rng = random.Random(8)
    chars = [
        '"',
        "\r",
        "\n",
        "\n",
        ",",
        " ",
        "\t",
        "\\",
        "#",
        "\0",
        "가",
        "\N{BYTE ORDER MARK}",
    ]
    titles = ["".join(rng.choices(chars, k=i % 9)) for i in range(3000)] + [
        "line\n" * 9000
    ]
    quoted = [
        '"' + title.replace('"', '""') + '"' if re.search('[,"\r\n]', title) else title
        for title in titles
    ]
    records = [
        HEADER[1:-1],
        *(f"{title},,{title},l,p,-1,0,{title}" for title in quoted),
    ]
    ((_, text),) = export_and_read_csv(
        spark,
        tmp_path,
        {5: titles},
        "unknown",
        brand=col("title"),
        sentiment=col("title"),
    )
    assert text == HEADER[0] + "\n".join(records) + "\n"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        records_df = csv_export.read_exported_records(spark, str(tmp_path))
        assert_same_rows(records_df.select("record_no", "record"), enumerate(records))


def test_import_csv_archive(spark, data_dir):
    expected = parse_archive_records(read_rows(data_dir, "export_files"))
    assert_same_rows(ingestion.import_csv_archive(spark, data_dir), expected)


def test_parse_exports_matches_reference_parser_on_random_text(spark):
    rng = random.Random(3)
    fragments = ['"', '""', "\r", "\n", "\r\n", ",", "가", "\na,b,", ",l,p,1,2,"]
    files = [
        {"path": str(i), "content": "".join(rng.choices(fragments, k=i % 30))}
        for i in range(3000)
    ]
    files.append(
        {"path": "long", "content": 'h\na,b,"' + 'x""' * 100_000 + '",l,p,1,2,s'}
    )
    parsed_df = parse_exports(spark.createDataFrame(files, schemas.EXPORT_FILES))
    assert_same_rows(parsed_df.drop("record"), parse_archive_records(files))


def test_reimporting_a_file_replaces_its_rows(spark, tmp_path):
    def import_files(*files: tuple[str, str]) -> None:
        import_exports(
            spark.createDataFrame(files, schemas.EXPORT_FILES), str(tmp_path)
        )

    import_files(
        ("a_20240101.csv", "h\nb,1,t,l,p,1,2,s"),
        ("b_20240101.csv", "h\nb,2,t,l,p,1,2,s\ncut"),
        ("c.csv", "h\nbad"),
    )
    import_files(
        ("a_20240101.csv", "h\nb,3,t,l,p,1,2,s"), ("c.csv", "h\nb,4,t,l,p,1,2,s")
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/mentions").select("post_no"),
        [("2",), ("3",), ("4",)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("path", "record"),
        [("b_20240101.csv", "cut")],
    )


def test_reconcile_ledger_exports(spark, data_dir):
    lines = [row["line"].strip() for row in read_rows(data_dir, "seen_lines")]
    exports = [
        (row[5], row[2])
        for row in parse_archive_records(read_rows(data_dir, "export_files"))
        if row[5]
    ]
    expected = []
    for post_no in {*lines, *dict(exports)} - {""}:
        days = [day for exported_post_no, day in exports if exported_post_no == post_no]
        status = (
            "never_exported"
            if not days
            else "both" if post_no in lines else "not_in_ledger"
        )
        expected.append(
            (
                post_no,
                status,
                lines.count(post_no),
                len(days),
                min(filter(None, days), default=None),
            )
        )
    assert_same_rows(audits.reconcile_ledger_exports(spark, data_dir), expected)


def test_ledger_lines_are_stripped_and_a_missing_ledger_is_empty(spark, tmp_path):
    path = tmp_path / "seen.txt"
    assert load_seen(spark, str(path)).isEmpty()
    path.write_bytes("10\r\n\t9\N{IDEOGRAPHIC SPACE}\n\n10\n행사 공지".encode())
    assert_same_rows(load_seen(spark, str(path)), [("9",), ("10",), ("행사 공지",)])


def test_saved_ledger_is_sorted_numerically_and_incomplete_versions_are_ignored(
    spark, tmp_path
):
    ids = [
        "0",
        "007",
        "7",
        "9",
        "10",
        "+5",
        "-3",
        "1000000000000",
        "공지",
        "2000000000000",
        "9" * 50,
    ]
    save_seen(spark.createDataFrame([("old",)], "post_no string"), str(tmp_path))
    saved_path = save_seen(
        spark.createDataFrame([(i,) for i in sorted(ids)], "post_no string"),
        str(tmp_path),
        3,
    )
    (tmp_path / "version=2").mkdir()
    (tmp_path / "version=2/part-00000.txt").write_text("half written\n")

    assert "".join(read_part_files(Path(saved_path))).splitlines() == ids
    assert_same_rows(
        read_numbered_lines(spark, saved_path),
        [(post_no, i) for i, post_no in enumerate(ids, 1)],
    )
    assert_same_rows(load_seen(spark, str(tmp_path)), [(post_no,) for post_no in ids])
    assert "".join(read_part_files(tmp_path / "version=0")) == "old\n"


def expected_page_summaries(data_dir: str) -> list[tuple]:
    rows = []
    for key, versions in brute_force.read_page_uploads(data_dir).items():
        modified_at, _, text = max(versions)
        stats = (
            len(text),
            text.count("\N{REPLACEMENT CHARACTER}"),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        rows.append((*key, modified_at, len(versions), *stats))
    return rows


def test_ingest_page_files(spark, data_dir):
    assert_same_rows(
        ingestion.ingest_page_files(spark, data_dir), expected_page_summaries(data_dir)
    )


def test_stale_and_duplicate_uploads_do_not_overwrite_pages(
    spark, awkward_dir, tmp_path
):
    files_df = spark.read.parquet(f"{awkward_dir}/page_files.parquet")
    store = PageStore(spark, str(tmp_path))
    for hours in ("2", "3", "1, 2, 3"):
        store.load(files_df.filter(f"hour(modified_at) IN ({hours})"), INCREMENTAL)
    assert_same_rows(store.summary(), expected_page_summaries(awkward_dir))
    invalid_paths = {
        "2/page-4.html.tmp",
        "x/2/page-5.html",
        "2/page-6.html\n",
        "9" * 19 + "/page-1.html",
    }
    assert {row.path for row in store.stray_files().collect()} == invalid_paths


@pytest.mark.parametrize("file_system", ["file", "viewfs"])
def test_read_folder_includes_empty_and_hidden_files(spark, tmp_path, file_system):
    folder = tmp_path / "drop folder [1]"
    contents = {
        "7/page-1.html": b"\xff<p>",
        "7/page-2.html": b"",
        "7/a note.log": b"",
        "8/100%.tmp": b"x",
    }
    contents |= {
        "7/.page-2.html.tmp": b"half",
        "_crawl.log": b"log",
        "8/_old/deep/쪽.gz": b"raw",
    }
    contents |= {
        "9/page-1.html": b"alone",
        "10/page-1.html": b"",
        "8/_a=b": b"x",
        "8/p.html._COPYING_": b"x",
    }
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (86_400, 86_400))
    hidden = {
        "7/.page-2.html.tmp",
        "_crawl.log",
        "8/_old/deep/쪽.gz",
        "8/_a=b",
        "8/p.html._COPYING_",
    }
    expected = [
        (name, datetime(1970, 1, 2), None if name in hidden else data)
        for name, data in contents.items()
    ]
    path = (
        str(folder)
        if file_system == "file"
        else f"{mount_hadoop_path(spark, tmp_path)}/{folder.name}"
    )
    assert_same_rows(read_folder(spark, path), expected)
    pages_df = ingestion.ingest_page_files(spark, str(tmp_path), files=path).select(
        "run_id", "page_no", "chars"
    )
    assert_same_rows(pages_df, [(7, 1, 4), (7, 2, 0), (9, 1, 5), (10, 1, 0)])
