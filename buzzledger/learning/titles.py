"""Classifiers trained on hand-labelled titles to correct the keyword rules.

Both are logistic regressions on hashed title tokens. The rule's prediction is included as a feature, so each model
only has to learn the rule's errors.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    expr,
    lit,
    transform,
)

from buzzledger.functions.text import words
from buzzledger.learning.features import build_count_vectorizer, bucket_of
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.ordering import plan_ordering
from buzzledger.profiles import NEGATIVE, NEUTRAL, POSITIVE
from buzzledger.sources.tables import materialize

SENTIMENTS = (NEUTRAL, POSITIVE, NEGATIVE)
MAX_ITERATIONS = 25
# L2 regularization strength, measured in training rows so that its effect shrinks as the training set grows.
REGULARIZATION_ROWS = 3.0


def fit_sentiment(labelled: DataFrame, sentiments: Lexicon) -> PipelineModel:
    """Train a classifier for ``true_sentiment`` on the titles outside the holdout set."""
    training = labelled.filter("NOT holdout AND title IS NOT NULL").filter(
        col("true_sentiment").isin(*SENTIMENTS)
    )
    label = array_position(lit(list(SENTIMENTS)), col("true_sentiment")) - 1
    return _fit_classifier(
        _build_sentiment_tokens(training, sentiments), label, classes=len(SENTIMENTS)
    )


def predict_sentiment(
    df: DataFrame, model: PipelineModel, sentiments: Lexicon
) -> DataFrame:
    """Add each title's ``rule_sentiment``, its ``predicted`` sentiment and the prediction's ``confidence``."""
    scored = _add_probabilities(_build_sentiment_tokens(df, sentiments), model)
    predicted = element_at(
        lit(list(SENTIMENTS)), expr("int(array_position(chances, array_max(chances)))")
    )
    return scored.withColumn("predicted", predicted).selectExpr(
        *df.columns, "rule_sentiment", "predicted", "array_max(chances) AS confidence"
    )


def sentiment_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and of the rule on the labelled rows."""
    return predictions.filter("true_sentiment IS NOT NULL").selectExpr(
        "count(*) AS titles",
        "avg(int(predicted = true_sentiment)) AS model_accuracy",
        "avg(int(rule_sentiment = true_sentiment)) AS rule_accuracy",
    )


def fit_false_matches(labelled: DataFrame, brands: Lexicon) -> PipelineModel:
    """Train a classifier on non-holdout titles to detect when the rule's brand differs from ``true_brand``."""
    training = labelled.filter(
        "NOT holdout AND title IS NOT NULL AND true_brand IS NOT NULL"
    )
    return _fit_classifier(
        _build_match_tokens(training, brands),
        expr("true_brand != rule_brand"),
        classes=2,
    )


def predict_false_matches(
    df: DataFrame, model: PipelineModel, brands: Lexicon
) -> DataFrame:
    """Return the distinct rows whose title has a ``rule_brand``, with the probability ``p_false`` that it is wrong."""
    scored = _add_probabilities(_build_match_tokens(df, brands), model)
    return scored.selectExpr(*df.columns, "rule_brand", "chances[1] AS p_false")


def false_match_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC on the labelled rows, counting ties as half. It is null unless both classes occur."""
    labelled = predictions.filter("true_brand IS NOT NULL")
    counts_by_score = labelled.groupBy("p_false").agg(
        expr("count_if(true_brand != rule_brand) AS wrong"),
        expr("count_if(true_brand = rule_brand) AS correct"),
    )
    cumulative = plan_ordering(labelled, [], ["p_false"]).running_total(
        counts_by_score, col("correct"), "correct_so_far"
    )
    return cumulative.selectExpr(
        "coalesce(sum(wrong + correct), 0) AS titles",
        "try_divide(sum(wrong * (correct_so_far - correct / 2)), double(sum(wrong)) * sum(correct)) AS auc",
    )


def _build_sentiment_tokens(df: DataFrame, sentiments: Lexicon) -> DataFrame:
    """Build tokens for each word, alone and crossed with the rule's label, so a negation can flip either label."""
    tagged = sentiments.tag(df, "rule_sentiment", default=NEUTRAL)
    feature_cross = "transform(words, word -> rule_sentiment || ' ' || word)"
    return _add_hashed_tokens(
        tagged, ["array('rule ' || rule_sentiment)", feature_cross]
    )


def _build_match_tokens(df: DataFrame, brands: Lexicon) -> DataFrame:
    """Build tokens for the words, the matched aliases and the position of the top-priority alias within a word."""
    matched = brands.match(brands.matching(df))
    with_top_match = matched.selectExpr(
        "*", "get(matches, 0).label AS rule_brand", "get(matches, 0).keyword AS alias"
    )
    return _add_hashed_tokens(
        with_top_match,
        [
            "array('brand ' || rule_brand, 'brands ' || least(size(array_distinct(matches.label)), 3))",
            "transform(matches.keyword, keyword -> 'alias ' || keyword)",
            """transform(filter(words, word -> contains(word, alias)),
                         word -> 'place ' || startswith(word, alias) || endswith(word, alias))""",
            "transform(words, word -> rule_brand || ' ' || word)",
        ],
    )


def _add_hashed_tokens(df: DataFrame, extra_token_exprs: Sequence[str]) -> DataFrame:
    tokens = expr(f"concat(words, {', '.join(extra_token_exprs)})")
    return df.withColumn("words", words("title")).withColumn(
        "buckets", transform(tokens, bucket_of)
    )


def _fit_classifier(df: DataFrame, label: Column, classes: int) -> PipelineModel:
    # Add one blank row per class to smooth the class priors and keep classes absent from the labels predictable.
    prior_rows = df.sparkSession.range(classes, numPartitions=1).select(
        array(bucket_of(lit(""))), "id"
    )
    examples = materialize(
        df.select("buckets", label.cast("double").alias("label")).union(prior_rows)
    )
    vectorizer = build_count_vectorizer(minDF=2, binary=True)
    classifier = LogisticRegression(
        maxIter=MAX_ITERATIONS,
        regParam=REGULARIZATION_ROWS / examples.count(),
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[vectorizer, classifier]).fit(examples)


def _add_probabilities(df: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(df).withColumn(
        "chances", vector_to_array(col("probability"))
    )
