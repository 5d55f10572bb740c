from datetime import date, timedelta

from buzzledger.plans import brands
from tests.helpers import NOON, assert_same_rows, make_record, write_archive

BRAND_ALIASES = [("incremental", 1, "가람", "가람"), ("incremental", 2, "누리", "누리")]


def test_only_observed_days_split_promotion_periods(spark, tmp_path):
    posts_by_day = {
        0: [("공지", "가람"), ("1", "가람"), ("2", "누리")],
        1: [("1", "가람"), ("9", "잡담")],
        2: [("", "가람"), ("3", "누리")],
        3: [("4", "가람"), ("5", "누리"), ("6", "누리"), ("7", "누리")],
        4: [("", "가람")],
        5: [("", "누리")],
    }
    records = [
        make_record(day, *post, row_pos=pos)
        for day, posts in posts_by_day.items()
        for pos, post in enumerate(posts)
    ]
    runs = [(day, NOON + timedelta(days=day), "b") for day in range(5)]
    data_dir = write_archive(
        tmp_path, listing_records=records, crawl_runs=runs, brand_aliases=BRAND_ALIASES
    )
    expected = [
        (date(2025, 1, 6), date(2025, 1, 8), 2, 1, 1 / 3),
        (date(2025, 1, 10), date(2025, 1, 10), 1, 0, None),
    ]
    assert_same_rows(
        brands.promotion_periods(spark, data_dir),
        [("b", "가람", *row, 1 / 4) for row in expected],
    )
