import pytest

from buzzledger.llm import queries
from tests.helpers import read_rows


def test_high_quality_documents_pass_repetition_filter(spark, sample_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"]
    }
    rows = queries.repetition_verdicts(spark, sample_dir).collect()
    kept_flags = [
        row.kept
        for row in rows
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) / len(kept_flags) == pytest.approx(1, abs=0.02)
