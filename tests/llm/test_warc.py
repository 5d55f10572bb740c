"""WARC read, write and recovery tests. The pages and archive corruption are synthetic."""

import gzip
import tracemalloc
import zlib
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from buzzledger.llm.warc import read_archives, resolve_revisits, write_archives
from buzzledger.llm.warc_format import Gap, Record, serialize_record, recover_records
from tests.helpers import as_tuples, assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def make_resource_record(payload: bytes, record_id: object = 0) -> bytes:
    return serialize_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:x:{record_id}>",
            "WARC-Date": "2025",
        },
        payload,
    )


def make_chunked_reader(data: bytes, chunk_size: int = 10**5):
    return lambda start: (
        data[offset : offset + chunk_size]
        for offset in range(start, len(data), chunk_size)
    )


def scan_records_and_gaps(
    data: bytes, max_payload_bytes: int = 1 << 20
) -> tuple[list[bytes], list[Gap]]:
    items = list(recover_records(make_chunked_reader(data), max_payload_bytes))
    return [item.payload for item in items if isinstance(item, Record)], [
        item for item in items if isinstance(item, Gap)
    ]


def test_records_with_oversized_payload_or_header_are_not_dropped():
    large_payload_record, large_header_record = recover_records(
        make_chunked_reader(
            make_resource_record(b"x" * 3_000_000)
            + make_resource_record(b"y", "z" * 3_000_000)
        ),
        10,
    )
    assert (
        large_payload_record.payload,
        large_payload_record.payload_bytes,
        large_header_record.payload,
    ) == (None, 3_000_000, b"y")


def test_archives_are_valid_gzip_and_revisits_resolve_to_original_payloads(
    spark, tmp_path, tight_limits
):
    rows = [
        (n, f"https://example.org/{n}", "<p>é</p>" if n < 40 else f"page {n}")
        for n in range(50)
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).union(
        spark.sql("SELECT 50, 'a b', repeat('x', 17000000)")
    )
    write_archives(
        pages_df,
        str(tmp_path / "out"),
        datetime(2025, 1, 6, tzinfo=UTC),
        file_bytes=2_300_000,
    )
    contents = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").glob("*.warc.gz")
    ]
    record_counts = [
        content.count(b"WARC-Date: 2025-01-06T00:00:00Z") for content in contents
    ]
    assert (
        sum(record_counts) == 51
        and max(record_counts) <= 7
        and b"".join(contents).count("é".encode()) == 1
    )

    recovered = read_archives(spark, str(tmp_path / "out")).stored()
    expected = [
        (n, url, html.encode(), 39 if n < 39 else None) for n, url, html in rows
    ]
    resolved_df = resolve_revisits(recovered.records).select(
        "page_id", "url", "payload", "refers_to"
    )
    assert_same_rows(resolved_df, [*expected, (50, "a%20b", b"x" * 17_000_000, None)])
    assert recovered.gaps.isEmpty()


def test_in_place_corruption_drops_only_the_affected_record(spark, tmp_path):
    path = str(tmp_path / "out")
    write_archives(
        spark.createDataFrame(
            [(1, None, "same"), (2, None, "same"), (3, None, "other")], PAGE_SCHEMA
        ),
        path,
    )
    target_record = read_archives(spark, path).records.filter("page_id = 2").first()
    with open(target_record.file.removeprefix("file:"), "r+b") as file:
        file.seek(target_record.offset + 40)
        file.write(b"\0" * 20)
    recovered = read_archives(spark, path).stored()
    assert as_tuples(recovered.gaps.select("file", "start")) == [
        (target_record.file, target_record.offset)
    ]
    assert_same_rows(
        resolve_revisits(recovered.records).select("page_id", "payload"),
        [(1, None), (3, b"other")],
    )
