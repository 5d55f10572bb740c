import re

import pytest
from pyspark.errors import SparkRuntimeException

from buzzledger import limits
from buzzledger.operators.mentions import MENTION_SCHEMA
from buzzledger.operators.report import render_report_mails, run_reports
from buzzledger.plans import reporting
from buzzledger.plans.sql import load_statements
from buzzledger.profiles import ReportTemplate
from buzzledger.sources import schemas
from tests.helpers import assert_same_rows, run_sql, settings

TEMPLATE = ReportTemplate(
    subject="News {report_date}", header="<p>100% {as_of}</p>", table_start="<table>"
)


@pytest.fixture(scope="module")
def inputs(spark):
    posts = [
        (1, "late", "💄" * 50),
        (1, "unlisted", "t"),
        (1, "early", "<" * 51),
        (1, "late", "t"),
    ]
    posts += [(2, "unlisted", "t")]
    rows = [
        (run, 1, pos, brand, str(pos), title, 'l"', "p", 1, 0, "중립")
        for pos, (run, brand, title) in enumerate(posts)
    ]
    run_timestamps = [(run_id, "2025-01-06", "noon") for run_id in (1, 2, 3)]
    return (
        spark.createDataFrame(rows, MENTION_SCHEMA),
        spark.createDataFrame(
            run_timestamps, "run_id bigint, report_date string, as_of string"
        ),
        spark.createDataFrame([("early", 1), ("late", 2)], schemas.BRAND_DISPLAY),
        TEMPLATE,
    )


def test_report_uses_template_and_truncates_before_escaping(inputs):
    reports = {row.run_id: row for row in run_reports(*inputs).collect()}
    assert (reports[1].mentions, reports[1].shown, reports[1].brands) == (
        4,
        3,
        "early,late",
    )
    assert reports[1].html.startswith("<p>100% noon</p><h3>early</h3><table>")
    assert f"<td>{'&lt;' * 50}...</td>" in reports[1].html
    assert f"<td>{'💄' * 50}</td>" in reports[1].html
    assert reports[1].html.count('<a href="l&quot;">바로가기</a>') == 3
    assert reports[2].html == "<p>100% noon</p>"
    assert reports[3].html == "<p>이번에 크롤링된 게시글이 없습니다.</p>"


def test_oversized_report_raises_instead_of_truncating(spark, inputs, monkeypatch):
    monkeypatch.setattr("buzzledger.operators.report.MAX_CELL_BYTES", 400)
    with settings(spark, {limits.MAX_GROUP_ROWS: 2}), pytest.raises(
        SparkRuntimeException, match="run 1 cannot fit"
    ):
        run_reports(*inputs).collect()
    assert (
        render_report_mails(*inputs, rows_per_mail=1)
        .filter("run_id = 1")
        .toArrow()
        .num_rows
        == 3
    )


def test_long_report_is_split_across_mails_without_losing_rows(inputs):
    mails = (
        render_report_mails(*inputs, rows_per_mail=2)
        .orderBy("run_id", "part")
        .collect()
    )
    assert [
        (mail.run_id, mail.part, mail.subject, re.findall(r"<tr><td>(\d)", mail.html))
        for mail in mails
    ] == [
        (1, 1, "News 2025-01-06", ["2", "0"]),
        (1, 2, "News 2025-01-06 (2)", ["3"]),
        (2, 1, "News 2025-01-06", []),
        (3, 1, "News 2025-01-06", []),
    ]


def test_single_part_mail_matches_full_report(spark, awkward_dir):
    mails_df = reporting.report_mails(spark, awkward_dir)
    assert_same_rows(
        mails_df.drop("part", "subject"),
        run_sql(awkward_dir, load_statements()["run_reports"]),
    )
