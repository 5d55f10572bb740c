"""Queries that audit the keyword lists and suggest additions."""

from pyspark.sql import DataFrame, SparkSession

from buzzledger.analytics import keywords, vocabulary
from buzzledger.operators.posts import get_first_sightings
from buzzledger.plans.archive import Archive
from buzzledger.profiles import MARKET
from buzzledger.sources.tables import materialize


def tag_market_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each post using all market aliases, returning the highest-priority alias and the number of matched brands."""
    archive = Archive(spark, data_dir, MARKET)
    return keywords.find_winning_aliases(archive.titles, archive.brands)


def keyword_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each alias and sentiment term matches and determines the tag, to find unused and shadowed keywords."""
    archive = Archive(spark, data_dir)
    posts = materialize(archive.titles)
    brand_usage = keywords.compute_keyword_usage(posts, archive.brands).selectExpr(
        "'brand' AS lexicon", "*"
    )
    return brand_usage.union(
        keywords.compute_keyword_usage(posts, archive.sentiments).selectExpr(
            "'sentiment'", "*"
        )
    )


def brand_priority_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each brand's matching posts that are assigned to a higher-priority brand, since a post gets only one."""
    archive = Archive(spark, data_dir)
    return keywords.count_priority_conflicts(archive.titles, archive.brands)


def sentiment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branded posts with both positive and negative terms, flagging positive terms found only within negative ones."""
    archive = Archive(spark, data_dir)
    return keywords.find_sentiment_conflicts(
        get_first_sightings(archive.sightings, "brand", "title"), archive.sentiments
    )


def spelling_variant_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose brand would change after normalizing case, whitespace, character width and Unicode composition."""
    archive = Archive(spark, data_dir)
    return keywords.find_normalization_misses(archive.titles, archive.brands)


def embedded_alias_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find longer words that contain an alias as a substring, a source of false positives."""
    archive = Archive(spark, data_dir)
    return keywords.find_words_containing_aliases(archive.titles, archive.brands)


def misspelled_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring words that match no brand and are at edit distance 1 from a market alias."""
    archive = Archive(spark, data_dir, MARKET)
    return keywords.find_alias_misspellings(archive.titles, archive.brands)


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the brand and sentiment keyword rules against the manually labelled titles."""
    archive = Archive(spark, data_dir)
    return keywords.build_confusion_matrix(
        archive.table("title_reviews"), archive.brands, archive.sentiments
    )


def propagate_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score out-of-lexicon words by propagating polarity from the sentiment terms through title co-occurrence."""
    archive = Archive(spark, data_dir)
    return vocabulary.compute_word_polarity(archive.titles, archive.sentiments)


def approx_unbranded_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words in posts that match no tracked brand."""
    archive = Archive(spark, data_dir)
    return vocabulary.find_frequent_words(archive.brands.not_matching(archive.titles))
