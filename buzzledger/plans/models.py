"""Machine learning queries. Those trained on labels save their ``model``, holdout ``predictions`` and ``metrics``."""

import logging
from collections.abc import Callable

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from buzzledger.learning import forecast, nicknames, titles, topics, views
from buzzledger.operators.posts import get_first_sightings
from buzzledger.plans.archive import Archive
from buzzledger.sources.folders import next_version_path, resolve_output_folder
from buzzledger.sources.tables import publish

log = logging.getLogger(__name__)


def learn_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on manual labels and return holdout predictions alongside the rule-based sentiment."""
    archive = Archive(spark, data_dir)
    labelled = archive.table("title_reviews")
    model = titles.fit_sentiment(labelled, archive.sentiments)
    predictions = titles.predict_sentiment(
        labelled.filter("holdout AND title IS NOT NULL"), model, archive.sentiments
    )
    saved_predictions = _save_model_outputs(
        model,
        predictions,
        titles.sentiment_accuracy,
        resolve_output_folder(spark, output, "sentiment"),
    )
    return saved_predictions.selectExpr(
        "review_id", "rule_sentiment", "predicted", "confidence"
    )


def learn_false_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier and return the probability that each branded holdout title matched the wrong brand."""
    archive = Archive(spark, data_dir)
    labelled = archive.table("title_reviews")
    model = titles.fit_false_matches(labelled, archive.brands)
    predictions = titles.predict_false_matches(
        labelled.filter("holdout AND title IS NOT NULL"), model, archive.brands
    )
    saved_predictions = _save_model_outputs(
        model,
        predictions,
        titles.false_match_auc,
        resolve_output_folder(spark, output, "false-matches"),
    )
    return saved_predictions.selectExpr("review_id", "rule_brand", "p_false")


def predict_next_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict views one day after the first sighting for branded posts in the last week of data."""
    archive = Archive(spark, data_dir)
    examples = views.build_next_day_examples(archive.sightings, archive.runs)
    model = views.fit_growth_model(examples)
    predictions = views.predict_views(examples.filter("holdout"), model)
    saved_predictions = _save_model_outputs(
        model,
        predictions,
        views.log_errors,
        resolve_output_folder(spark, output, "views"),
    )
    return saved_predictions.selectExpr(
        "post_no", "first_views", "actual_views", "predicted_views"
    )


def forecast_brand_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily new posts per board and brand, backtesting on the last week of data."""
    archive = Archive(spark, data_dir)
    return forecast.backtest_last_week(
        archive.with_run(get_first_sightings(archive.sightings, "brand", "run_id"))
    )


def mention_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's topic distribution from branded titles, with the top words of each topic."""
    archive = Archive(spark, data_dir)
    return topics.compute_brand_topics(
        get_first_sightings(archive.sightings, "brand", "title"), archive.brands
    )


def suggest_brand_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest out-of-lexicon title words that appear in contexts similar to those of a brand's aliases."""
    archive = Archive(spark, data_dir)
    return nicknames.suggest_nicknames(archive.titles, archive.brands)


def _save_model_outputs(
    model: MLWritable,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output: str,
) -> DataFrame:
    model.save(next_version_path(predictions.sparkSession, f"{output}/model"))
    saved_predictions = publish(predictions, output, "predictions")
    log.info(
        "Held-out figures: %s",
        publish(evaluate(saved_predictions), output, "metrics").first().asDict(),
    )
    return saved_predictions
