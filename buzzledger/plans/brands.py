"""Brand metrics: share of voice, sentiment, engagement, vocabulary and co-mentions."""

from pyspark.sql import DataFrame, SparkSession

from buzzledger.analytics import (
    brand_network,
    engagement,
    promotions,
    trends,
    vocabulary,
)
from buzzledger.operators.mentions import tag_sentiment
from buzzledger.operators.posts import get_first_sightings
from buzzledger.operators.records import POSITION_COLUMNS, filter_numbered_posts
from buzzledger.plans.archive import Archive
from buzzledger.profiles import MARKET
from buzzledger.sources.folders import resolve_output_folder
from buzzledger.sources.tables import publish


def daily_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's daily and rolling seven-day share of newly detected posts."""
    archive = Archive(spark, data_dir)
    return trends.compute_share_of_voice(
        archive.with_run(get_first_sightings(archive.sightings, "brand", "run_id")),
        archive.brands,
    )


def weekly_net_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brands by weekly net sentiment, the balance of positive and negative posts."""
    archive = Archive(spark, data_dir)
    return trends.compute_net_sentiment(
        archive.with_run(archive.first_mentions("run_id"))
    )


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a brand's new post count spiked relative to the preceding week."""
    archive = Archive(spark, data_dir)
    return trends.detect_spikes(archive.with_run(archive.first_mentions("run_id")))


def promotion_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when notices or sponsored rows promoted a brand on a board, with its post share in and outside those periods."""
    archive = Archive(spark, data_dir)
    return promotions.find_promotion_periods(archive.sightings, archive.runs)


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts and their latest views and replies by board, brand and sentiment, including all subtotals."""
    archive = Archive(spark, data_dir)
    return engagement.build_engagement_cube(
        archive.with_run(archive.last_mentions("run_id", "views", "replies"))
    )


def top_posts_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed posts per brand and sentiment."""
    return engagement.get_most_viewed_posts(
        Archive(spark, data_dir).last_mentions("link", "views", "replies")
    )


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible stratified sample of twenty posts per brand and sentiment for manual review."""
    return engagement.stratified_sample(
        Archive(spark, data_dir).first_mentions(), seed=seed
    )


def approx_brand_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each brand's distinct posts per day and per trailing week from persisted daily sketches."""
    archive = Archive(spark, data_dir)
    sketches = engagement.build_daily_reach_sketches(
        archive.with_run(filter_numbered_posts(archive.sightings))
    )
    return engagement.estimate_weekly_reach(
        publish(
            sketches, resolve_output_folder(spark, output, "reach"), "reach_summaries"
        )
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of views per brand and sentiment."""
    archive = Archive(spark, data_dir)
    sightings = (
        filter_numbered_posts(archive.sightings)
        .selectExpr(*POSITION_COLUMNS, "brand", "title", "views")
        .distinct()
    )
    return engagement.estimate_view_quantiles(
        tag_sentiment(sightings, archive.sentiments)
    )


def brand_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words, such as product names, that distinguish each brand's posts from those of other brands."""
    archive = Archive(spark, data_dir)
    return vocabulary.find_distinctive_words(
        get_first_sightings(archive.sightings, "brand", "title"), archive.brands
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the title words with the highest week-over-week growth for each brand and week."""
    archive = Archive(spark, data_dir)
    posts = archive.with_run(
        get_first_sightings(archive.sightings, "brand", "title", "run_id")
    )
    return vocabulary.find_trending_words(posts, archive.brands)


def brand_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of market brands that co-occur in titles, with their lift over chance."""
    archive = Archive(spark, data_dir, MARKET)
    return brand_network.compute_co_mentions(archive.titles, archive.brands)


def brand_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank market brands by centrality in the co-mention graph."""
    archive = Archive(spark, data_dir, MARKET)
    return brand_network.compute_brand_centrality(archive.titles, archive.brands)
