"""Helpers for building small test archives and comparing results."""

import csv
import re
import uuid
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime
from html import escape
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from buzzledger.plans.sql import with_shared_relations
from buzzledger.sources.schemas import BY_TABLE

NOON = datetime(2025, 1, 6, 3, 0)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    columns = [column.split() for column in BY_TABLE[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_archive(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every archive table as Parquet, leaving unspecified tables empty."""
    for name in BY_TABLE:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_record(
    run_id,
    post_no,
    title,
    *,
    page_no=1,
    row_pos=0,
    href="/p",
    views="1",
    replies=None,
    stored_at=NOON,
):
    return (
        run_id,
        page_no,
        row_pos,
        post_no,
        title,
        href,
        "12:00",
        views,
        replies,
        stored_at,
    )


def make_page(run_id, page_no, *posts, stored_at=NOON):
    """Build a listing page with one row per (post_no, title) or (post_no, title, views) tuple."""
    rows = "".join(
        f'<tr><td class="no">{post_no}</td><td class="title"><a href="/b/{post_no}">{escape(title)}</a></td>'
        f'<td class="time">12:30</td><td class="m_no">{views[0] if views else 1}</td></tr>'
        for post_no, title, *views in posts
    )
    return (
        run_id,
        page_no,
        f"https://forum.example.com/b?page={page_no}",
        f"<table>{rows}</table>",
        stored_at,
    )


def rename_css_classes(page: tuple, **class_mapping: str) -> tuple:
    """Return a copy of the page with the given CSS classes renamed."""
    html = re.sub(
        r'class="(\w+)"',
        lambda match: f'class="{class_mapping.get(match[1], match[1])}"',
        page[3],
    )
    return (*page[:3], html, page[4])


def create_pages_df(spark, folder: Path, pages: list[tuple]):
    write_rows(folder / "pages.parquet", "listing_pages", pages)
    return spark.read.parquet(str(folder / "pages.parquet"))


def exported(output_dir: Path) -> list[tuple]:
    """Return the run ID and fields of every record in the exported CSV files."""
    rows = []
    for path in output_dir.glob("csv/*/*/*.csv"):
        with path.open(encoding="utf-8-sig", newline="") as file:
            rows += [
                (int(path.parent.name.removeprefix("run_id=")), *fields)
                for fields in list(csv.reader(file))[1:]
            ]
    return rows


def fail(*_, **__):
    raise OSError("stopped on purpose")


def get_file_mtimes(folder: Path, pattern: str = "**/*") -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.glob(pattern) if path.is_file()
    }


def mount_hadoop_path(spark, folder: Path) -> str:
    """Mount the folder in ViewFs and return a URI that only Hadoop can resolve."""
    mount_table = f"mounts-{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", folder.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in BY_TABLE:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement that may reference the shared relations and return its rows."""
    return as_tuples(run_sql(data_dir, with_shared_relations(statement)))


def as_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates. Floats may differ by the relative tolerance."""

    def sort_rows(rows) -> list[tuple]:
        return sorted(
            as_tuples(rows),
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float)
            ],
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=tolerance) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, values: dict):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Execute the DataFrame and sum a metric such as ``shuffleRecordsWritten`` over its plan's shuffle exchanges."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())
