"""Parse stored HTML pages into DataFrames of untyped records."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from buzzledger.operators import markup
from buzzledger.operators.skew import ensure_min_parallelism
from buzzledger.profiles import BOARD_LAYOUT, Layout

PAGE_KEY = ("run_id", "page_no")
PAGES_PER_BATCH = 256

# Pickle the markup module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)


def parse_pages(
    pages: DataFrame, layout: Layout = BOARD_LAYOUT, cell_tag: str | None = None
) -> DataFrame:
    """Replace the ``html`` column with ``records``, an array of the page's rows in document order.

    A field is null if its element or attribute is missing, and '' if it is empty. An element's text is the
    concatenation of its stripped text nodes. Null HTML produces no records.

    If ``cell_tag`` is set, each record also gets a ``cells`` map from CSS class to the text of the first ``cell_tag``
    element with that class.
    """
    passthrough_df = pages.drop("html")
    row_selector = layout.row
    fields = [
        (field.selector, field.attribute, *field.fallbacks) for field in layout.fields
    ]
    row_reader = markup.row_reader
    # Fail fast on the driver if a selector is unsupported.
    row_reader(row_selector, fields, cell_tag)
    cell_fields = (
        [StructField("cells", MapType(StringType(), StringType()))] if cell_tag else []
    )
    records_schema = ArrayType(
        StructType(
            [StructField(field.name, StringType()) for field in layout.fields]
            + cell_fields
        )
    )
    records_type = to_arrow_type(records_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_rows = row_reader(row_selector, fields, cell_tag)
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_PER_BATCH):
                chunk = batch.slice(start, PAGES_PER_BATCH)
                records = pa.array(
                    [read_rows(page or "") for page in chunk["html"].to_pylist()],
                    records_type,
                )
                yield chunk.drop_columns("html").append_column("records", records)

    return ensure_min_parallelism(pages).mapInArrow(
        parse_batches,
        StructType([*passthrough_df.schema, StructField("records", records_schema)]),
    )


def explode_page_records(
    pages: DataFrame,
    layout: Layout = BOARD_LAYOUT,
    key: Sequence[str] = PAGE_KEY,
    cell_tag: str | None = None,
) -> DataFrame:
    """Return one row per record, with its zero-based ``row_pos`` in the page. Duplicate pages yield duplicate records.

    Pages are parsed before deduplication, because dropping duplicate records is cheaper than shuffling HTML.
    """
    parsed_df = parse_pages(pages.selectExpr(*key, "html"), layout, cell_tag)
    return parsed_df.selectExpr(
        *key, "posexplode(records) AS (row_pos, record)"
    ).selectExpr(*key, "row_pos", "record.*")


def extract_records(
    pages: DataFrame, layout: Layout = BOARD_LAYOUT, key: Sequence[str] = PAGE_KEY
) -> DataFrame:
    """Extract the records of all pages and drop exact duplicates."""
    return explode_page_records(pages, layout, key).distinct()
