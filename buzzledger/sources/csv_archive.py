"""Read the archive of dated CSV exports, which includes truncated and hand-edited files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    posexplode,
    regexp_extract,
    regexp_replace,
    transform,
)
from pyspark.sql.types import LongType, StructType

from buzzledger.functions.columns import with_columns_no_pushdown
from buzzledger.functions.csv_text import split_fields, split_records, unquote
from buzzledger.functions.text import parse_integer
from buzzledger.operators.skew import ensure_min_parallelism

EXPORT_SCHEMA = (
    "brand string, post_no string, title string, link string, posted_text string, "
    "views bigint, replies bigint, sentiment string"
)


def with_export_date(files: DataFrame) -> DataFrame:
    """Add ``export_date``, parsed from the path's ``_yyyyMMdd.csv`` suffix, or null if missing or invalid."""
    digits = regexp_extract("path", r"_((?!0000)[0-9]{8})\.csv\z", 1)
    return files.withColumn(
        "export_date",
        regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date"),
    )


def parse_exports(files: DataFrame) -> DataFrame:
    """Split a table of files (``path`` and full ``content``) into records and apply :func:`type_records`."""
    records = posexplode(split_records("content")).alias("record_no", "record")
    return type_records(ensure_min_parallelism(files).select("path", records))


def type_records(records: DataFrame) -> DataFrame:
    """Parse each non-header record into typed columns, with its ``record_no``, raw text and an ``ok`` validity flag.

    A record is valid if it has exactly the fields of ``EXPORT_SCHEMA`` and its counts are integers. Otherwise all its
    fields are null. Spark's CSV reader is not used because it neither numbers records nor preserves their raw text.
    """
    schema = StructType.fromDDL(EXPORT_SCHEMA)
    records = with_export_date(records.filter("record_no > 0"))
    field_exprs = {
        field.name: (
            parse_integer(f"get(fields, {index})", padded=False)
            if field.dataType == LongType()
            else expr(f"get(fields, {index})")
        )
        for index, field in enumerate(schema)
    }
    parsed = with_columns_no_pushdown(
        records.withColumn("fields", transform(split_fields("record"), unquote)),
        **field_exprs,
    )
    is_valid = " AND ".join(
        [
            f"size(fields) = {len(schema)}",
            *(f"{name} IS NOT NULL" for name in schema.names),
        ]
    )
    return with_columns_no_pushdown(parsed, ok=expr(is_valid)).selectExpr(
        "path",
        "bigint(record_no) AS record_no",
        "export_date",
        "ok",
        *(f"if(ok, {name}, NULL) AS {name}" for name in schema.names),
        "record",
    )
