"""Tests for reading CSV directories line by line. The malformed files are synthetic."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import posexplode

from buzzledger.functions.csv_text import BYTE_ORDER_MARK, split_records
from buzzledger.jobs.ingest import import_export_folder
from buzzledger.plans import ingestion
from buzzledger.sources import schemas
from buzzledger.sources.csv_archive import type_records
from buzzledger.sources.csv_lines import read_records
from buzzledger.sources.drop_folder import read_lines
from tests.brute_force import parse_archive_records
from tests.helpers import assert_same_rows, mount_hadoop_path, read_rows, settings

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    "\r",
    "\n",
    "\n",
    "\r\n",
    ",",
    ',"',
    "가",
    BYTE_ORDER_MARK,
    "\na,b,",
    ",l,p,1,2,",
]


def write_files(directory: Path, contents: dict[str, str]) -> list[dict]:
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return [{"path": name, "content": content} for name, content in contents.items()]


def test_line_reader_matches_whole_file_parsing_on_random_input(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        BYTE_ORDER_MARK * (i % 2) + "".join(rng.choices(CSV_FRAGMENTS, k=i % 41))
        for i in range(400)
    ]
    texts += [
        bom + "h\n" + suffix
        for bom in ("", BYTE_ORDER_MARK)
        for suffix in ("a\r", "a\r\n", "\r", '"a\n', '"a\n\n')
    ]
    files = write_files(tmp_path, {f"{i}.csv": text for i, text in enumerate(texts)})
    expected_df = spark.createDataFrame(files, schemas.EXPORT_FILES).select(
        "path", posexplode(split_records("content"))
    )
    assert_same_rows(read_records(spark, str(tmp_path)), expected_df)


def test_large_malformed_file_is_read_in_multiple_splits(spark, tmp_path, tight_limits):
    rng = random.Random(6)
    long_title = '\n,",\n"x\na,b,"' + "line\n" * 5000 + '",l,p,1,2,s\n'
    text = long_title.join(
        "".join(rng.choices(CSV_FRAGMENTS, k=10_000)) for _ in range(2)
    )
    files = write_files(tmp_path, {"b/mentions_20250106.csv": text})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8000}):
        assert read_lines(spark, str(tmp_path)).select("split").distinct().count() > 8
        assert_same_rows(
            type_records(read_records(spark, str(tmp_path))).drop("record"),
            parse_archive_records(files),
        )


@pytest.mark.parametrize("file_system", ["file", "viewfs"])
def test_handles_special_path_characters_and_invalid_utf8_and_skips_hidden_files(
    spark, tmp_path, file_system
):
    input_dir = tmp_path / "old exports [1]"
    write_files(
        input_dir,
        {
            "a=b/1+1 100% 쪽.csv": 'h\n5" nail\nx',
            "_log": "h\nx",
            ".tmp/a.csv": "h\nx",
            "empty.csv": "",
        },
    )
    (input_dir / "bytes.csv").write_bytes(b"h\n\xea\xb0\n\xff\r")
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b'h\r\n"a\r\nb"\r\n'))
    records_by_file = {
        "a=b/1+1 100% 쪽.csv": ["h", '5" nail', "x"],
        "bytes.csv": ["h", "\N{REPLACEMENT CHARACTER}", "\N{REPLACEMENT CHARACTER}\r"],
        "packed.csv.gz": ["h", '"a\r\nb"'],
    }
    path = (
        str(input_dir)
        if file_system == "file"
        else f"{mount_hadoop_path(spark, tmp_path)}/{input_dir.name}"
    )
    expected = [
        (name, *record)
        for name, records in records_by_file.items()
        for record in enumerate(records)
    ]
    assert_same_rows(read_records(spark, path), expected)


def test_archive_import_from_directory_matches_import_from_table(
    spark, sample_dir, tmp_path
):
    files = write_files(
        tmp_path,
        {row["path"]: row["content"] for row in read_rows(sample_dir, "export_files")},
    )
    assert_same_rows(
        ingestion.import_csv_archive(spark, sample_dir, files=str(tmp_path)),
        parse_archive_records(files),
    )


def test_reimporting_emptied_file_deletes_its_rows(spark, tmp_path):
    def import_and_count_rows(contents: dict[str, str]) -> list[int]:
        write_files(tmp_path / "in", contents)
        import_export_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        return [
            spark.read.parquet(f"{tmp_path}/out/{table}").count()
            for table in ("mentions", "quarantine")
        ]

    assert import_and_count_rows({"a_20240101.csv": "h\nb,1,t,l,p,1,2,s\ncut"}) == [
        1,
        1,
    ]
    assert import_and_count_rows({"a_20240101.csv": ""}) == [0, 0]
