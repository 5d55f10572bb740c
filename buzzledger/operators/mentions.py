"""Find the records that mention a tracked brand."""

from pyspark.sql import DataFrame

from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.records import (
    POSITION_COLUMNS,
    filter_page_range,
    normalize_posts,
    require_fields,
    to_typed_records,
    filter_valid,
)
from buzzledger.profiles import NEUTRAL, Profile

MENTION_FIELDS = (
    "brand",
    "post_no",
    "title",
    "link",
    "posted_text",
    "views",
    "replies",
    "sentiment",
)
MENTION_COLUMNS = (*POSITION_COLUMNS, *MENTION_FIELDS)
MENTION_SCHEMA = (
    "run_id bigint, page_no bigint, row_pos int, brand string, post_no string, title string, link string, "
    "posted_text string, views bigint, replies bigint, sentiment string"
)
SIGHTING_COLUMNS = tuple(name for name in MENTION_COLUMNS if name != "sentiment")


def tag_brand(df: DataFrame, brands: Lexicon) -> DataFrame:
    """Add the single ``brand`` matched in the title, or null if there is none."""
    return brands.tag(df, "brand")


def tag_sentiment(df: DataFrame, sentiments: Lexicon) -> DataFrame:
    """Add the title's ``sentiment``, defaulting to neutral when no lexicon term matches."""
    return sentiments.tag(df, "sentiment", default=NEUTRAL)


def sightings(records: DataFrame, brands: Lexicon, profile: Profile) -> DataFrame:
    """Return the valid, typed records that match a brand, with all their columns.

    Deduplication and sentiment tagging are deferred, since many jobs need neither or reduce the rows first.
    """
    branded_df = tag_brand(
        require_fields(filter_page_range(records, profile)), brands
    ).filter("brand IS NOT NULL")
    return filter_valid(normalize_posts(branded_df, profile.base_url))


def select_sightings_and_rejects(
    records: DataFrame, brands: Lexicon, profile: Profile
) -> DataFrame:
    """Return sightings and rejected records together, for jobs that need both from a single scan of their input."""
    tagged_df = tag_brand(to_typed_records(records, profile), brands)
    return tagged_df.filter("brand IS NOT NULL OR reject_reason IS NOT NULL")


def select_mentions(sightings_df: DataFrame, sentiments: Lexicon) -> DataFrame:
    """Build the mention table by deduplicating the sightings and tagging their sentiment."""
    return tag_sentiment(
        sightings_df.selectExpr(*SIGHTING_COLUMNS).distinct(), sentiments
    )
