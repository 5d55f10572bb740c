"""Test sketches, samples and iterative scores against exact computations."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length

from buzzledger.analytics import engagement, vocabulary
from buzzledger.plans import brands, keywords, monitoring
from buzzledger.plans.archive import Archive
from buzzledger.plans.sql import load_statements
from buzzledger.sources.tables import publish
from tests import brute_force
from tests.helpers import (
    as_tuples,
    assert_same_rows,
    read_rows,
    run_sql,
    fetch_sql_rows,
)


def test_brand_reach_is_exact_for_small_sets(spark, data_dir):
    posts_by_brand_day = defaultdict(set)
    query = "SELECT brand, local_day, post_no FROM mentions JOIN local_runs USING (run_id) WHERE is_numbered"
    for brand, day, post_no in fetch_sql_rows(data_dir, query):
        posts_by_brand_day[brand, day].add(post_no)
    expected = [
        (
            brand,
            day,
            len(post_ids),
            len(
                set().union(
                    *(
                        posts_by_brand_day.get((brand, day - timedelta(days_ago)), ())
                        for days_ago in range(7)
                    )
                )
            ),
        )
        for (brand, day), post_ids in posts_by_brand_day.items()
    ]
    assert_same_rows(brands.approx_brand_reach(spark, data_dir), expected)


def test_reach_of_large_sets_is_within_tolerance_and_ignores_duplicates(spark):
    day_expr = "DATE '2025-01-01' + int(id % 2) AS local_day"
    mentions_df = spark.range(400_000).selectExpr(
        "'b' AS brand", day_expr, "string(id DIV 2 + id % 2 * 100000) AS post_no"
    )
    sketches_df = engagement.build_daily_reach_sketches(mentions_df)
    reach = sorted(engagement.estimate_weekly_reach(sketches_df).collect())
    assert [count for row in reach for count in row[2:]] == pytest.approx(
        [200_000] * 3 + [300_000], rel=0.03
    )
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 140_000
    with_duplicates_df = mentions_df.union(
        mentions_df.filter("post_no LIKE '%7'")
    ).repartition(3)
    assert_same_rows(
        engagement.estimate_weekly_reach(
            engagement.build_daily_reach_sketches(with_duplicates_df)
        ),
        reach,
    )


def assert_quantiles_are_close(estimates_df, mentions: list[tuple]) -> None:
    views_by_group = defaultdict(list)
    for brand, sentiment, views in sorted(mentions):
        views_by_group[brand, sentiment].append(views)
    rows = estimates_df.collect()
    assert {tuple(row[:2]): row.sightings for row in rows} == {
        key: len(views) for key, views in views_by_group.items()
    }
    for brand, sentiment, size, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * size))
            max_rank = math.ceil((quantile + 0.005) * size)
            assert estimate in views_by_group[brand, sentiment][min_rank - 1 : max_rank]


def test_view_quantiles(spark, data_dir):
    mentions = fetch_sql_rows(
        data_dir, "SELECT brand, sentiment, views FROM mentions WHERE is_numbered"
    )
    assert_quantiles_are_close(brands.approx_view_quantiles(spark, data_dir), mentions)


def test_view_quantiles_on_large_input_with_extreme_values(spark):
    mentions_df = spark.range(300_000).selectExpr(
        "'b' AS brand", "'s' AS sentiment", "xxhash64(id) AS views"
    )
    assert_quantiles_are_close(
        engagement.estimate_view_quantiles(mentions_df), as_tuples(mentions_df)
    )


def test_seen_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    ledger_ids = brute_force.read_initial_ledger(data_dir)
    results = monitoring.approx_seen_filter(spark, data_dir).collect()
    listed_ids = {row["post_no"] for row in read_rows(data_dir, "listing_records")} - {
        None,
        "",
    }
    assert sorted(row.post_no for row in results) == sorted(listed_ids)
    maybe_seen_ids = {row.post_no for row in results if row.maybe_seen}
    assert listed_ids & ledger_ids <= maybe_seen_ids
    assert len(maybe_seen_ids - ledger_ids) <= 0.01 * len(listed_ids - ledger_ids) + 5


def test_review_sample_has_exact_sizes_and_weights(spark, data_dir):
    posts = set(
        fetch_sql_rows(
            data_dir, "SELECT post_no, brand, sentiment, title FROM first_mentions"
        )
    )
    stratum_sizes = Counter(post[1:3] for post in posts)
    sample = as_tuples(brands.review_sample(spark, data_dir))
    assert len(posts & {row[:4] for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row[4:] == (stratum_sizes[row[1:3]], max(1, stratum_sizes[row[1:3]] / 20))
        for row in sample
    )


def test_stratified_sample_is_uniform_and_depends_only_on_seed(spark):
    posts_df = spark.range(20_000).selectExpr(
        "string(id) AS post_no", "id DIV 100 AS brand", "'' sentiment", "'' title"
    )

    def sample_post_ids(df, seed: int) -> set[int]:
        return {
            int(row.post_no)
            for row in engagement.stratified_sample(df, seed=seed).collect()
        }

    sampled_ids = sample_post_ids(posts_df, 1)
    assert (
        sampled_ids
        == sample_post_ids(posts_df.orderBy(desc("post_no")), 1)
        != sample_post_ids(posts_df, 2)
    )
    assert all(
        330 < count < 470
        for count in Counter(post_no % 100 // 10 for post_no in sampled_ids).values()
    )


def test_brand_centrality_solves_pagerank_equations(spark, data_dir):
    pairs = as_tuples(run_sql(data_dir, load_statements()["brand_co_mentions"]))
    names = sorted({name for pair in pairs for name in pair[:2]})
    weights = np.zeros((len(names), len(names)))
    for a, b, co_mention_count, *_ in pairs:
        weights[names.index(a), names.index(b)] = weights[
            names.index(b), names.index(a)
        ] = co_mention_count
    coefficients = np.eye(len(names)) - 0.85 * weights / weights.sum(0)
    scores = np.linalg.solve(coefficients, np.full(len(names), 0.15 / len(names)))
    expected = zip(
        names,
        (weights > 0).sum(0).tolist(),
        weights.sum(0).astype(int).tolist(),
        scores.tolist(),
    )
    assert_same_rows(brands.brand_centrality(spark, data_dir), expected)


def expected_polarity_scores(data_dir: str, passes: int) -> list[tuple]:
    terms = brute_force.rules(data_dir)
    inverted_index = defaultdict(list)
    posts = [
        set(brute_force.words(title))
        for (title,) in fetch_sql_rows(data_dir, "SELECT title FROM titled_posts")
    ]
    for post_idx, words in enumerate(posts):
        for word in words:
            inverted_index[word].append(post_idx)
    scores = {
        word: {"긍정": 1.0, "부정": 0.0}.get(brute_force.label(word, terms), 0.5)
        for word in inverted_index
    }
    unlabeled_words = [word for word in scores if scores[word] == 0.5]
    for _ in range(passes):
        post_means = [
            words and fmean(scores[word] for word in words) for words in posts
        ]
        scores |= {
            word: fmean(post_means[post_idx] for post_idx in inverted_index[word])
            for word in unlabeled_words
        }
    return [
        (word, len(inverted_index[word]), scores[word])
        for word in unlabeled_words
        if len(inverted_index[word]) >= 5
    ]


def test_word_polarity(spark, data_dir):
    assert_same_rows(
        keywords.propagate_word_polarity(spark, data_dir),
        expected_polarity_scores(data_dir, passes=10),
    )


def test_word_polarity_with_a_vocabulary_too_large_to_broadcast(
    spark, awkward_dir, tight_limits
):
    archive = Archive(spark, awkward_dir)
    assert_same_rows(
        vocabulary.compute_word_polarity(archive.titles, archive.sentiments, passes=2),
        expected_polarity_scores(awkward_dir, 2),
    )
