"""Test that stored records are deduplicated without a full shuffle."""

from buzzledger import limits
from buzzledger.plans.ingestion import type_records
from tests.helpers import (
    assert_same_rows,
    make_record,
    settings,
    sum_shuffle_metric,
    write_archive,
)


def test_deduplication_shuffles_only_rows_near_duplicate_positions(spark, tmp_path):
    unique_records = [
        make_record(run_id, str(row_pos), "t", row_pos=row_pos)
        for run_id in range(20)
        for row_pos in range(-64, 128)
    ]
    null_key_record = make_record(None, "1", "t", row_pos=None)
    conflicting_record = make_record(0, "0", "other")
    archive_dir = write_archive(
        tmp_path,
        listing_records=[
            *unique_records,
            *unique_records[-2:],
            null_key_record,
            null_key_record,
            conflicting_record,
        ],
    )
    expected = [
        row[:5] for row in (*unique_records, null_key_record, conflicting_record)
    ]

    typed_df = type_records(spark, archive_dir)
    assert sum_shuffle_metric(typed_df, "shuffleRecordsWritten") == 2 * 64 + 2
    assert_same_rows(typed_df.select(typed_df.columns[:5]), expected)
    with settings(spark, {limits.MAX_BROADCAST_BYTES: 0}):
        assert_same_rows(type_records(spark, archive_dir), typed_df)
