"""Test queries on small synthetic datasets against hand-computed expected values."""

from datetime import datetime, timedelta

import pytest

from buzzledger.plans.catalog import QUERIES
from tests.helpers import NOON, assert_same_rows, make_record, write_archive

LINK = "https://forum.example.com/p"
KEYWORD_TABLES = {
    "brand_aliases": [
        ("incremental", 1, "가람", "가람"),
        ("incremental", 2, "누리", "누리"),
        ("incremental", 3, "다온", "다온"),
    ],
    "sentiment_terms": [
        (1, "긍정", "추천"),
        (1, "긍정", "최고"),
        (2, "부정", "비추천"),
        (2, "부정", "별로"),
    ],
    "brand_display": [("누리", 1), ("가람", 2)],
}


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name: str, *args, **tables):
        return QUERIES[query_name](
            spark, write_archive(tmp_path, **KEYWORD_TABLES, **tables), *args
        )

    return run_query


def make_listing_records(run_id: int, *posts: tuple, page_no: int = 1) -> list[tuple]:
    """Build one page of records from (post_no, title) or (post_no, title, dict of field overrides) tuples."""
    return [
        make_record(
            run_id, post_no, title, page_no=page_no, row_pos=row_pos, **dict(*overrides)
        )
        for row_pos, (post_no, title, *overrides) in enumerate(posts)
    ]


def make_timed_records(run_id: int, *posts: tuple[str, str | None]) -> list[tuple]:
    """Build records that mention a brand from (post_no, displayed time) tuples."""
    return [
        (run_id, 1, row_pos, post_no, "가람", "/p", time, "1", None, NOON)
        for row_pos, (post_no, time) in enumerate(posts)
    ]


def test_local_date_rolls_over_at_15_utc_and_seconds_are_truncated(ask):
    runs = [
        (1, datetime(2024, 12, 31, 14, 59, 59), "b"),
        (2, datetime(2024, 12, 31, 15), "b"),
    ]
    assert_same_rows(
        ask("stamp_runs", crawl_runs=runs),
        [
            (
                1,
                "20241231",
                "2024-12-31",
                "2024-12-31 23:59 KST 기준",
                "2024-12-31 23:59 기준",
            ),
            (
                2,
                "20250101",
                "2025-01-01",
                "2025-01-01 00:00 KST 기준",
                "2025-01-01 00:00 기준",
            ),
        ],
    )


def test_commas_are_accepted_in_views_but_rejected_in_replies(ask):
    records = make_listing_records(
        1,
        ("1", "", {"views": "\N{IDEOGRAPHIC SPACE}1,2,34 ", "href": ""}),
        ("2", "t", {"views": "-9223372036854775808", "replies": "+07"}),
        ("3", "t", {"replies": "1,024"}),
        ("4", "t", {"views": "9223372036854775808", "replies": ""}),
        ("5", "t", {"href": None, "views": "1.2만"}),
        ("6", None),
        ("7", "t", {"views": None}),
    )
    typed_df = ask(
        "type_records",
        listing_records=records * 2 + make_listing_records(1, ("8", "t"), page_no=21),
    )
    assert_same_rows(
        typed_df.select("post_no", "link", "views", "replies", "reject_reason"),
        [
            ("1", "https://forum.example.com", 1234, 0, None),
            ("2", LINK, -(2**63), 7, None),
            ("3", LINK, 1, None, "bad_replies"),
            ("4", LINK, None, None, "bad_views"),
            ("5", None, None, 0, "missing_href"),
        ],
    )


def test_exclude_seen_trims_only_ledger_ids_and_compares_as_strings(ask):
    records = make_listing_records(
        1,
        *((post_no, None) for post_no in ("7", "7", "8", " 8", "공지", "", None)),
        page_no=21,
    )
    unseen_df = ask(
        "exclude_seen",
        listing_records=records * 2,
        seen_lines=[("007",), ("\t8 ",), ("공지",), (" ",)],
    )
    assert_same_rows(
        unseen_df.select("row_pos", "post_no"), [(0, "7"), (1, "7"), (3, " 8"), (5, "")]
    )


def test_report_rows_are_ordered_by_display_rank_and_tagged_before_truncation(ask):
    records = make_listing_records(
        1,
        ("1", "가람" + "💄" * 48),
        ("2", "다온"),
        ("3", "💄" * 50 + "누리 별로"),
        page_no=2,
    )
    report_df = ask(
        "report_rows",
        listing_records=records
        + make_listing_records(1, ("4", "누리 가람 최고"))
        + make_listing_records(2, ("1", "가람")),
    )
    assert_same_rows(
        report_df.select(
            "run_id", "row_no", "brand", "post_no", "short_title", "sentiment"
        ),
        [
            (1, 1, "누리", "3", "💄" * 50 + "...", "부정"),
            (1, 2, "가람", "4", "누리 가람 최고", "긍정"),
            (1, 3, "가람", "1", "가람" + "💄" * 48, "중립"),
            (2, 1, "가람", "1", "가람", "중립"),
        ],
    )


def test_only_earlier_runs_suppress_rejects_and_rerun_overwrites_quarantine(
    spark, ask, tmp_path
):
    invalid_views = {"views": "?"}
    first_run = make_listing_records(
        1,
        ("1", "가람"),
        ("1", "가람", invalid_views),
        ("2", "잡담"),
        ("9", "가람", invalid_views),
        ("", "가람"),
    )
    second_run = make_listing_records(
        2,
        ("1", "가람", invalid_views),
        ("2", "잡담", invalid_views),
        ("", "가람", invalid_views),
    )
    for records, expected in [
        (first_run + second_run, [(1, "1"), (2, "2"), (2, "")]),
        (first_run + second_run, [(1, "1"), (2, "2"), (2, "")]),
        (make_listing_records(2, ("2", "잡담")), [(1, "1")]),
    ]:
        ask(
            "quarantine_rejects",
            f"{tmp_path}/out",
            listing_records=records,
            seen_lines=[("9",)],
        )
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/out/quarantine").select(
                "run_id", "post_no"
            ),
            expected,
        )


def test_funnel_assigns_each_record_to_first_matching_category(ask):
    invalid_views = {"views": "?"}
    records = make_listing_records(
        1,
        ("9", None),
        ("9", "가람", invalid_views),
        ("2", "잡담", invalid_views),
        ("3", "잡담"),
        *[("1", "가람"), ("", "가람")] * 2,
    )
    records += make_listing_records(
        2, ("1", "잡담"), ("3", "가람")
    ) + make_listing_records(3, ("4", "가람"), page_no=21)
    expected = [
        (1, 8, 1, 1, 1, 1, 4, 1),
        (2, 2, 0, 1, 0, 0, 1, 0),
        (3, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(
        ask("run_funnel", listing_records=records * 2, seen_lines=[("9",)]), expected
    )


def test_displayed_times_resolve_across_day_and_year_boundaries(ask):
    runs = [(1, datetime(2024, 12, 31, 15, 10), "b"), (2, datetime(2025, 1, 1, 4), "b")]
    times = [
        "00:10",
        "00:11",
        "12.31",
        "01.01",
        "23.02.28",
        "02.30",
        "24:00",
        " 00:05",
        "12.30",
    ]
    records = make_timed_records(1, *zip("123456789", times)) + make_timed_records(
        2, ("9", "12:00"), ("1", "01:00"), ("공지", "01:00")
    )
    assert_same_rows(
        ask(
            "resolve_posted_time",
            crawl_runs=runs,
            listing_records=records + make_timed_records(3, ("10", "01:00")),
        ),
        [
            ("1", datetime(2025, 1, 1, 0, 10), "minute"),
            ("2", datetime(2024, 12, 31, 0, 11), "minute"),
            ("3", datetime(2024, 12, 31), "day"),
            ("4", datetime(2025, 1, 1), "day"),
            ("5", datetime(2023, 2, 28), "day"),
            *((post_no, None, "none") for post_no in "678"),
            ("9", datetime(2025, 1, 1, 12), "minute"),
        ],
    )


def test_post_is_flagged_vanished_only_within_a_page_id_range_of_next_board_run(ask):
    runs = [(1, NOON, "b"), (2, NOON, "other"), (3, NOON, "b")]
    records = make_listing_records(
        1,
        ("015", "가람 별로"),
        ("16", "잡담"),
        ("17", "가람"),
        ("25", "가람"),
        ("5", "가람"),
    )
    records += make_listing_records(2, ("1", "잡담"), ("99", "잡담"))
    records += make_listing_records(
        3, ("40", "가람"), ("30", "잡담")
    ) + make_listing_records(3, ("20", "t"), ("17", None), ("10", "t"), page_no=2)
    assert_same_rows(
        ask("vanished_mentions", crawl_runs=runs, listing_records=records),
        [(15, "가람", "부정", 1, 3)],
    )


def test_sentiment_conflicts_flag_positive_terms_found_only_inside_negative_terms(ask):
    titles = [
        "가람 비추천",
        "가람 비추천 추천",
        "누리 최고 추천 별로 별로",
        "가람 별로",
        "비추천",
    ]
    records = make_listing_records(
        1, *zip("12345", titles), ("공지", "가람 비추천")
    ) + make_listing_records(2, ("4", "가람 최고 별로"))
    expected = [
        ("1", "가람", 1, 1, True),
        ("2", "가람", 1, 1, False),
        ("3", "누리", 2, 1, False),
    ]
    assert_same_rows(ask("sentiment_conflicts", listing_records=records), expected)


def test_detection_lags_are_rounded_down_and_percentiles_are_not_interpolated(ask):
    records = make_timed_records(
        1,
        ("1", "12:00"),
        ("2", "11:50"),
        ("3", "11:30"),
        ("4", "12:01"),
        ("5", "01.05"),
    )
    lags_df = ask(
        "detection_lag",
        crawl_runs=[(1, NOON + timedelta(seconds=59), "b")],
        listing_records=records,
    )
    assert_same_rows(lags_df, [("b", 4, (0 + 10 + 30 + 1439) / 4, 10, 1439, 1439)])


def test_retention_counts_notices_initial_ledger_ids_and_reports_from_unregistered_runs(
    ask,
):
    runs = [
        (2, NOON, "b"),
        (3, NOON + timedelta(days=2), "b"),
        (4, NOON + timedelta(days=35), "b"),
    ]
    post_ids_by_run = {
        1: ["10", "11"],
        2: ["공지", "10", "12", ""],
        3: ["10"],
        4: ["공지", "9", ""],
    }
    records = [
        row
        for run_id, post_ids in post_ids_by_run.items()
        for row in make_listing_records(
            run_id, *((post_no, "가람") for post_no in post_ids)
        )
    ]
    assert_same_rows(
        ask(
            "ledger_retention",
            crawl_runs=runs,
            listing_records=records,
            seen_lines=[("9",), ("8",)],
        ),
        [
            ("b", 1, 3, 1, 2, 1, 1, 0.75),
            *(("b", days, 3, 1, 1, 1, 1, 0.5) for days in (2, 3, 7, 14, 28)),
            *((None, days, 1, 1, 0, 0, 0, 0.0) for days in (1, 2, 3, 7, 14, 28)),
        ],
    )
