"""Column expressions that parse and format CSV, for steps that need a record's raw text or position in the file.

Fields are comma-separated, and records end with LF or CRLF. A field that starts with a double quote may contain
commas, line breaks and doubled quotes; if the quote is never closed, the field extends to the end of the text.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# All quantifiers are possessive, so matching takes linear time and constant stack space regardless of file size.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'


def split_records(content: Column | str) -> Column:
    """Split file content into records without line terminators, skipping a byte order mark and empty lines."""
    record_pattern = rf"\G(?:\A{BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
    return regexp_extract_all(content, lit(record_pattern), 1)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, so the record continues on the next line."""
    return line.contains('"') & line.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(
        concat(lit(","), record), lit(rf"\G,({_FIELD_PATTERN})"), 1
    )


def unquote(field: Column) -> Column:
    """Return the unquoted value of a field. Text after the closing quote is kept unchanged."""
    quoted_pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_extract(field, quoted_pattern, 2)),
    ).otherwise(field)


def join_fields(columns: Sequence[str]) -> Column:
    """Format the columns as a CSV record, quoting only fields that contain a comma, a quote or a line break."""

    def format_field(name: str) -> Column:
        text = coalesce(col(name).cast("string"), lit(""))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        # Unlike a regex, substring searches do not need to decode the text.
        return when(reduce(or_, map(text.contains, ',"\r\n')), quoted).otherwise(text)

    return concat_ws(",", *map(format_field, columns))
