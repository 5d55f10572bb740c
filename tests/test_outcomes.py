"""Check precomputed report sizes against the rendered reports."""

import re
from collections import defaultdict
from dataclasses import replace

import pytest

from buzzledger.plans import reporting
from buzzledger.plans.sql import load_statements
from buzzledger.profiles import INCREMENTAL, MAX_CELL_BYTES
from buzzledger.sources.tables import read_published
from tests.helpers import run_sql

TABLE_ROW_PATTERN = re.compile("<tr><td>.*?</td></tr>", re.DOTALL)


@pytest.mark.parametrize("limit", [560, 1200])
def test_report_parts_respect_size_limit_and_preserve_all_rows(
    spark, awkward_dir, tmp_path, limit
):
    outcomes_df = reporting.report_outcomes(spark, awkward_dir, str(tmp_path), limit)
    outcomes = {row.run_id: row for row in outcomes_df.collect()}
    written_reports = {
        row.run_id: row.html
        for row in spark.read.parquet(f"{tmp_path}/reports").collect()
    }
    parts = defaultdict(list)
    for row in (
        read_published(spark, str(tmp_path), "report_parts").orderBy("part").collect()
    ):
        parts[row.run_id].append(row.html)
    assert (
        written_reports
        and parts
        and sorted([*written_reports, *parts]) == sorted(outcomes)
    )

    for report in run_sql(awkward_dir, load_statements()["run_reports"]).to_pylist():
        run_id, full_html = report["run_id"], report["html"]
        assert outcomes[run_id].report_bytes == len(full_html.encode())
        if len(full_html.encode()) <= limit:
            assert (outcomes[run_id].report, written_reports[run_id]) == (
                "written",
                full_html,
            )
        else:
            assert (outcomes[run_id].report, outcomes[run_id].mails) == (
                "too_large",
                len(parts[run_id]),
            )
            assert TABLE_ROW_PATTERN.findall(
                "".join(parts[run_id])
            ) == TABLE_ROW_PATTERN.findall(full_html)
            assert all(
                len(part.encode()) <= limit or len(TABLE_ROW_PATTERN.findall(part)) == 1
                for part in parts[run_id]
            )


@pytest.mark.parametrize("limit", [0, MAX_CELL_BYTES + 1])
def test_rejects_out_of_range_report_size_limit(limit):
    with pytest.raises(ValueError, match="limit for a report"):
        replace(INCREMENTAL, max_report_bytes=limit)
