"""Tests for model quality on holdout data and for leakage of holdout data into training."""

import math
import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from buzzledger.learning import forecast, nicknames, titles, topics
from buzzledger.operators.lexicon import Lexicon
from buzzledger.plans import models
from buzzledger.plans.archive import Archive
from buzzledger.sources import schemas
from buzzledger.sources.tables import read_published
from tests import brute_force
from tests.helpers import assert_same_rows, read_rows, fetch_sql_rows, write_archive


@pytest.fixture(scope="module")
def large_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


def read_holdout_reviews(data_dir: str) -> dict[int, dict]:
    rows = read_rows(data_dir, "title_reviews")
    return {
        row["review_id"]: row
        for row in rows
        if row["holdout"] and row["title"] is not None
    }


def test_sentiment_model_outperforms_rule_baseline(spark, large_dir, tmp_path):
    holdout = read_holdout_reviews(large_dir)
    terms = brute_force.rules(large_dir)
    rows = models.learn_sentiment(spark, large_dir, str(tmp_path)).collect()
    rule_labels = [
        (key, brute_force.label(row["title"], terms, "중립"))
        for key, row in holdout.items()
    ]
    assert_same_rows([row[:2] for row in rows], rule_labels)
    assert all(1 / 3 <= row.confidence <= 1 for row in rows)

    labelled = [
        (row, label)
        for row in rows
        if (label := holdout[row.review_id]["true_sentiment"])
    ]
    accuracy = fmean(row.predicted == label for row, label in labelled)
    assert (
        accuracy > fmean(row.rule_sentiment == label for row, label in labelled) + 0.1
    )
    assert read_published(
        spark, str(tmp_path), "metrics"
    ).first().model_accuracy == pytest.approx(accuracy)

    edge_cases_df = spark.createDataFrame(
        [("",), ("neverseen",), ("neverseen",)], "title string"
    )
    saved_model = PipelineModel.load(f"{tmp_path}/model/version=0")
    empty, unseen, duplicate = titles.predict_sentiment(
        edge_cases_df, saved_model, Archive(spark, large_dir).sentiments
    ).collect()
    assert unseen == duplicate and empty.predicted == "중립"


def test_false_matches_rank_above_true_matches(spark, sample_dir, tmp_path):
    holdout = read_holdout_reviews(sample_dir)
    aliases = brute_force.rules(sample_dir, "incremental")
    rows = models.learn_false_matches(spark, sample_dir, str(tmp_path)).collect()
    rule_matches = [
        (key, brand)
        for key, row in holdout.items()
        if (brand := brute_force.label(row["title"], aliases))
    ]
    assert_same_rows([row[:2] for row in rows], rule_matches)

    false_match_scores = [
        row.p_false
        for row in rows
        if holdout[row.review_id]["true_brand"] not in (None, row.rule_brand)
    ]
    true_match_scores = [
        row.p_false
        for row in rows
        if holdout[row.review_id]["true_brand"] == row.rule_brand
    ]
    auc = fmean(
        (a > b) + (a == b) / 2 for a in false_match_scores for b in true_match_scores
    )
    assert auc > 0.8
    assert read_published(spark, str(tmp_path), "metrics").first().auc == pytest.approx(
        auc
    )


@pytest.mark.parametrize("fit", [titles.fit_sentiment, titles.fit_false_matches])
def test_holdout_labels_do_not_leak_into_training(spark, awkward_dir, fit):
    archive = Archive(spark, awkward_dir)
    labelled_df = archive.table("title_reviews")
    lexicon = archive.sentiments if fit is titles.fit_sentiment else archive.brands
    with_holdout, without_holdout = (
        fit(df, lexicon).stages
        for df in (labelled_df, labelled_df.filter("NOT holdout"))
    )
    assert with_holdout[0].vocabulary == without_holdout[0].vocabulary
    assert (
        abs(
            with_holdout[1].coefficientMatrix.toArray()
            - without_holdout[1].coefficientMatrix.toArray()
        ).max()
        < 1e-9
    )


def test_predicts_sentiment_without_training_labels(spark, tmp_path):
    data_dir = write_archive(tmp_path, title_reviews=[(1, "", None, None, True)])
    assert_same_rows(
        models.learn_sentiment(spark, data_dir), [(1, "중립", "중립", 1 / 3)]
    )


def test_large_vocabulary_retains_rare_tokens(spark):
    common_title_sql = "array_join(transform(sequence(1, 50), at -> 'w' || id % 1000 || 'n' || at), ' ')"
    labelled_df = spark.range(3002).selectExpr(
        f"if(id < 3000, {common_title_sql}, 'rarest') AS title",
        "if(id < 3000, '중립', '부정') AS true_sentiment",
        "false AS holdout",
    )
    empty_lexicon = Lexicon(spark.createDataFrame([], schemas.KEYWORD_RULES))
    model = titles.fit_sentiment(labelled_df, empty_lexicon)
    assert len(model.stages[0].vocabulary) > 1 << 16
    input_df = spark.createDataFrame([("rarest",), ("",)], "title string")
    with_token, without_token = titles.predict_sentiment(
        input_df, model, empty_lexicon
    ).collect()
    assert with_token.confidence < without_token.confidence


def test_next_day_views(spark, data_dir, sample_dir):
    expected_sql = """
        WITH dated AS (SELECT * FROM mentions JOIN local_runs USING (run_id) WHERE is_numbered), pairs AS (
            SELECT post_no, f.local_day, f.views AS first_views, n.views AS actual_views
            FROM (FROM dated QUALIFY row_number() OVER (PARTITION BY post_no ORDER BY run_id, page_no, row_pos) = 1) f
            JOIN dated n USING (post_no)
            WHERE n.run_ts BETWEEN f.run_ts + INTERVAL 20 HOUR AND f.run_ts + INTERVAL 30 HOUR
            QUALIFY row_number() OVER (PARTITION BY post_no ORDER BY n.run_id, n.page_no, n.row_pos) = 1
        )
        SELECT post_no, first_views, actual_views FROM pairs WHERE first_views >= 0 AND actual_views >= 0
        QUALIFY local_day >= max(local_day) OVER () - 6
    """
    rows = models.predict_next_views(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], fetch_sql_rows(data_dir, expected_sql))
    assert rows and all(0 <= row.predicted_views < math.inf for row in rows)

    def mean_absolute_log_error(prediction_col: str) -> float:
        return fmean(
            abs(math.log1p(row[prediction_col]) - math.log1p(row.actual_views))
            for row in rows
        )

    if data_dir == sample_dir:
        assert mean_absolute_log_error(
            "predicted_views"
        ) < 0.4 * mean_absolute_log_error("first_views")


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_forecast(spark, request, tables):
    expected_sql = """
        WITH test_days AS (
            SELECT DISTINCT board, brand, (SELECT max(local_day) FROM dated_posts) - unnest(range(7))::INT AS test_day
            FROM dated_posts WHERE local_day < (SELECT max(local_day) - 6 FROM dated_posts)
        )
        SELECT board, brand, test_day,
            count(*) FILTER (local_day = test_day), count(*) FILTER (local_day = test_day - 7)
        FROM test_days JOIN dated_posts USING (board, brand) GROUP BY ALL
    """
    data_dir = request.getfixturevalue(tables)
    rows = models.forecast_brand_mentions(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in rows], fetch_sql_rows(data_dir, expected_sql))
    assert rows and all(0 <= row.forecast < math.inf for row in rows)
    if tables == "large_dir":
        assert sum(abs(row.forecast - row.actual) for row in rows) < sum(
            abs(row.naive - row.actual) for row in rows
        )


def test_backtest_week_does_not_leak_into_forecast(spark):
    day_sql = "DATE '2025-01-01' + int(id % 29) AS local_day"
    posts_df = spark.range(900).selectExpr(
        "id % 2 AS board", "id % 3 AS brand", day_sql
    )
    spike_df = posts_df.filter("local_day > DATE '2025-01-22'")
    baseline_df, with_spike_df = (
        forecast.backtest_last_week(df).drop("actual")
        for df in (posts_df, posts_df.union(spike_df))
    )
    assert_same_rows(baseline_df, with_spike_df)


def test_recovers_synthetic_topics(spark):
    rng = random.Random(4)
    topic_words = {
        brand: [f"{prefix}{i}" for i in range(40)]
        for brand, prefix in (("가람", "lip"), ("누리", "scent"))
    }
    rows = [
        (brand, " ".join([brand, "filler", *rng.sample(topic_words[brand], 5)]))
        for brand in list(topic_words) * 300
    ]
    aliases = Lexicon(
        spark.createDataFrame(
            [(1, brand, brand) for brand in topic_words], schemas.KEYWORD_RULES
        )
    )
    numbered_rows = [(str(i), *row) for i, row in enumerate(rows)]
    posts_df = spark.createDataFrame(
        numbered_rows, "post_no string, brand string, title string"
    )
    topic_rows = topics.compute_brand_topics(posts_df, aliases, topics=2).collect()
    for brand, words in topic_words.items():
        dominant_topic = max(
            (row for row in topic_rows if row.brand == brand), key=lambda row: row.share
        )
        assert dominant_topic.share > 0.8 and dominant_topic.posts == 300
        assert set(dominant_topic.leading_words.split(", ")) <= set(words)


def test_topic_model_does_not_subsample_large_corpus(spark, monkeypatch):
    rates, original_fit = [], topics.LDA.fit
    monkeypatch.setattr(topics, "ITERATIONS", 2)
    monkeypatch.setattr(
        topics.LDA,
        "fit",
        lambda lda, df: rates.append(lda.getSubsamplingRate()) or original_fit(lda, df),
    )
    title_sql = "array_join(transform(sequence(1, 90), at -> 'w' || id % 3000 || 'n' || at), ' ') AS title"
    posts_df = spark.range(9000).selectExpr(
        "string(id) AS post_no", "'가람' AS brand", title_sql
    )
    topics_df = topics.compute_brand_topics(
        posts_df, Lexicon(spark.createDataFrame([], schemas.KEYWORD_RULES)), topics=2
    )
    assert rates == [1.0] and topics_df.agg(F.sum("posts")).first()[0] == 9000


def test_all_qualifying_nicknames_are_returned(spark):
    title_sql = "CASE WHEN id < 1000 THEN '가람 cushion' WHEN id < 1300 THEN 'cushion nick' || id % 15 ELSE 'chat' END"
    posts_df = spark.range(5000).selectExpr(
        "string(id) AS post_no", f"{title_sql} AS title"
    )
    suggestions_df = nicknames.suggest_nicknames(
        posts_df,
        Lexicon(spark.createDataFrame([(1, "가람", "가람")], schemas.KEYWORD_RULES)),
    )
    assert_same_rows(
        suggestions_df.select("place", "word"),
        enumerate(sorted(f"nick{n}" for n in range(15)), 1),
    )


def test_topic_shares_sum_to_one_per_brand(spark, data_dir):
    totals = (
        models.mention_topics(spark, data_dir)
        .groupBy("brand")
        .agg(F.sum("share"))
        .collect()
    )
    assert totals and all(total == pytest.approx(1) for _, total in totals)


def test_nickname_precision_and_recall_against_manual_labels(spark, large_dir):
    aliases = brute_force.rules(large_dir, "incremental")
    suggestions = {
        row.word: row.brand
        for row in models.suggest_brand_nicknames(spark, large_dir).collect()
    }
    assert not any(brute_force.label(word, aliases) for word in suggestions)

    outcomes = Counter()
    for row in read_rows(large_dir, "title_reviews"):
        if (
            row["title"]
            and row["true_brand"]
            and not brute_force.label(row["title"], aliases)
        ):
            prediction = next(
                (
                    suggestions[word]
                    for word in brute_force.words(row["title"])
                    if word in suggestions
                ),
                None,
            )
            outcomes.update(
                guessed=bool(prediction),
                right=prediction == row["true_brand"],
                missed=row["true_brand"] != "none",
            )
    assert outcomes["right"] > 0.8 * outcomes["guessed"]
    assert outcomes["right"] > 0.5 * outcomes["missed"]
