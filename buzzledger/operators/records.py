"""Filter and parse the raw records of listing pages. None of these steps shuffles or deduplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from buzzledger.functions.columns import with_columns_no_pushdown
from buzzledger.functions.text import is_digits, parse_integer, to_sql_literal
from buzzledger.profiles import Profile

POSITION_COLUMNS = ("run_id", "page_no", "row_pos")
REQUIRED_FIELDS = ("post_no", "title", "posted_text", "views_text")
TYPED_COLUMNS = (
    *POSITION_COLUMNS,
    "post_no",
    "title",
    "link",
    "posted_text",
    "views",
    "replies",
    "reject_reason",
)
REJECT_COLUMNS = (
    *POSITION_COLUMNS,
    "post_no",
    "href",
    "views_text",
    "replies_text",
    "reject_reason",
)
REJECT_SCHEMA = (
    "run_id bigint, page_no bigint, row_pos int, post_no string, href string, "
    "views_text string, replies_text string, reject_reason string"
)
# Any number with up to this many digits fits in a bigint.
MAX_NUMBER_DIGITS = 18


def is_in_page_range(profile: Profile) -> Column:
    return expr(f"page_no >= {profile.first_page} AND page_no <= {profile.last_page}")


def filter_page_range(df: DataFrame, profile: Profile) -> DataFrame:
    """Keep the pages, or page records, within the profile's page range."""
    return df.filter(is_in_page_range(profile))


def is_complete(fields: Sequence[str] = REQUIRED_FIELDS) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in fields))


def require_fields(
    records: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop header rows, banners and other records with a null required field. Empty strings count as present."""
    return records.filter(is_complete(fields))


def normalize_posts(records: DataFrame, base_url: str) -> DataFrame:
    """Add ``link``, ``views`` and ``replies``, plus a ``reject_reason`` if any of them cannot be derived.

    The forum uses thousands separators for views but never for replies, and omits the reply count when it is zero.
    """
    views = parse_integer("replace(views_text, ',')")
    replies = parse_integer("coalesce(replies_text, '0')")
    return with_columns_no_pushdown(records, views=views, replies=replies).selectExpr(
        "*",
        f"{to_sql_literal(base_url)} || href AS link",
        """CASE WHEN href IS NULL THEN 'missing_href'
                WHEN views IS NULL THEN 'bad_views'
                WHEN replies IS NULL THEN 'bad_replies' END AS reject_reason""",
    )


def to_typed_records(records: DataFrame, profile: Profile) -> DataFrame:
    """Return the complete records within the page range, with typed columns added."""
    return normalize_posts(
        require_fields(filter_page_range(records, profile)), profile.base_url
    )


def filter_valid(typed_df: DataFrame) -> DataFrame:
    return typed_df.filter("reject_reason IS NULL")


def select_rejects(typed_df: DataFrame) -> DataFrame:
    """Return the rejected records with their raw values."""
    return typed_df.filter("reject_reason IS NOT NULL").selectExpr(*REJECT_COLUMNS)


def filter_numbered_posts(records: DataFrame) -> DataFrame:
    """Keep posts with a numeric ``post_no``, excluding pinned notices (a text label) and sponsored rows (blank)."""
    return records.filter(is_digits("post_no"))


def with_post_number(records: DataFrame) -> DataFrame:
    """Keep records whose ``post_no`` parses as a number and add it as ``post_number``, so '007' becomes 7."""
    numeric_df = records.filter(is_digits("post_no", MAX_NUMBER_DIGITS))
    return numeric_df.selectExpr("*", "try_cast(post_no AS BIGINT) AS post_number")
