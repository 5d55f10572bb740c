"""Access to a directory of the monitor's tables and the derived views that queries share."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buzzledger.jobs.monitor import Watch
from buzzledger.operators.ledger import parse_seen_ids
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.mentions import select_mentions, sightings, tag_sentiment
from buzzledger.operators.posts import (
    get_first_sightings,
    get_first_titles,
    get_latest_sightings,
)
from buzzledger.operators.records import filter_page_range, to_typed_records
from buzzledger.operators.runs import join_runs, with_local_time
from buzzledger.profiles import INCREMENTAL, Profile
from buzzledger.sources import schemas


class Archive:
    """Reads each table from ``<data_dir>/<name>.parquet`` (a file or directory) using its declared schema."""

    def __init__(
        self, spark: SparkSession, data_dir: str, profile: Profile = INCREMENTAL
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.profile = profile

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.BY_TABLE[name]).parquet(self.path(name))

    @cached_property
    def brands(self) -> Lexicon:
        return Lexicon(
            self.table("brand_aliases").filter(col("profile") == self.profile.aliases)
        )

    @cached_property
    def sentiments(self) -> Lexicon:
        return Lexicon(self.table("sentiment_terms"))

    @cached_property
    def runs(self) -> DataFrame:
        """Crawl runs with their local time and date."""
        return with_local_time(self.table("crawl_runs"), self.profile)

    @cached_property
    def seen(self) -> DataFrame:
        """Post ids reported before the first stored run."""
        return parse_seen_ids(self.table("seen_lines"))

    @cached_property
    def watch(self) -> Watch:
        return Watch(
            self.profile,
            self.brands,
            self.sentiments,
            self.table("brand_display"),
            self.table("crawl_runs"),
        )

    @cached_property
    def records(self) -> DataFrame:
        """Raw records from all pages, including duplicates."""
        return self.table("listing_records")

    @cached_property
    def listed(self) -> DataFrame:
        """Records within the profile's page range."""
        return filter_page_range(self.records, self.profile)

    @cached_property
    def typed(self) -> DataFrame:
        return to_typed_records(self.records, self.profile)

    @cached_property
    def sightings(self) -> DataFrame:
        return sightings(self.records, self.brands, self.profile)

    @cached_property
    def mentions(self) -> DataFrame:
        return select_mentions(self.sightings, self.sentiments)

    @cached_property
    def titles(self) -> DataFrame:
        """The first title of each numbered post, whether or not it matches a brand."""
        return get_first_titles(self.listed)

    def first_mentions(self, *columns: str) -> DataFrame:
        """Return the brand, title, sentiment and given ``columns`` of each branded post's first mention."""
        return tag_sentiment(
            get_first_sightings(self.sightings, "brand", "title", *columns),
            self.sentiments,
        )

    def last_mentions(self, *columns: str) -> DataFrame:
        """Return the brand, title, sentiment and given ``columns`` of each branded post's latest mention."""
        return tag_sentiment(
            get_latest_sightings(self.sightings, "brand", "title", *columns),
            self.sentiments,
        )

    def with_run(self, df: DataFrame) -> DataFrame:
        """Join each row to its run's board and timestamps, dropping rows from unregistered runs."""
        return join_runs(df, self.runs, probe=self.records)
