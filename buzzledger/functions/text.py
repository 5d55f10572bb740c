"""String expressions. Lengths and positions are measured in code points."""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    btrim,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
)

# Unicode White_Space and the separators U+001C to U+001F. Spark's built-in trim removes only the ASCII space.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# HTML special characters. The ampersand comes first so that the other entities are not double-escaped.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def to_sql_literal(value: str) -> str:
    """Return a SQL literal for any string. Hex-encoded bytes need no escaping, which prevents SQL injection."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def decode_utf8(column: str) -> Column:
    """Decode bytes as UTF-8, ignoring any declared charset. Each invalid sequence becomes one U+FFFD."""
    return expr(f"make_valid_utf8(string({column}))")


def strip(text: Column | str) -> Column:
    return btrim(text, lit(WHITESPACE))


def is_digits(column: str, max_length: int | None = None) -> Column:
    """Check whether the text consists only of ASCII digits."""
    return col(column).rlike(rf"\A[0-9]{{1,{max_length or ''}}}\z")


def parse_integer(text: str, *, padded: bool = True) -> Column:
    """Parse an optional sign and ASCII digits as a bigint. Return null for other text or on 64-bit overflow."""
    padding = r"[\p{IsWhite_Space}\x1c-\x1f]*+" if padded else ""
    regex_value = regexp_extract(
        expr(text), rf"\A{padding}([+-]?[0-9]++){padding}\z", 1
    ).try_cast("bigint")
    # Fast path: nearly every count round-trips through a cast, so it can skip the regex.
    cast_sql = f"try_cast({text} AS BIGINT)"
    return coalesce(
        expr(f"if(string({cast_sql}) = {text}, {cast_sql}, NULL)"), regex_value
    )


def words(text: Column | str) -> Column:
    """Tokenize text into maximal sequences of letters and decimal digits, preserving order and duplicates."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)


def distinct_words(text: Column | str) -> Column:
    return array_distinct(words(text))


def truncate_text(column: str, length: int) -> Column:
    """Truncate text to ``length`` code points, appending an ellipsis if it was shortened."""
    return expr(
        f"if(length({column}) > {length}, left({column}, {length}) || '...', {column})"
    )


def escape_html(column: str) -> Column:
    escaped = column
    for character, entity in HTML_ENTITIES.items():
        escaped = f"replace({escaped}, '{character}', '{entity}')"
    return expr(escaped)


def normalize_text(text: Column | str) -> Column:
    """Normalize text to NFKC, lowercase ASCII letters, and remove whitespace and zero-width spaces.

    Spark has no built-in Unicode normalization, so this uses an Arrow UDF. It is marked non-deterministic only to
    keep the optimizer from inlining it into downstream filters, which would evaluate it twice.
    """
    translation_table = str.maketrans(
        string.ascii_uppercase,
        string.ascii_lowercase,
        WHITESPACE + "\N{ZERO WIDTH SPACE}",
    )

    @arrow_udf("string")
    def normalize_udf(texts: pa.Array) -> pa.Array:
        normalized = [
            value and unicodedata.normalize("NFKC", value).translate(translation_table)
            for value in texts.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return normalize_udf.asNondeterministic()(text)
