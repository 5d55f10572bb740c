"""Title vocabulary analysis: brand-specific, trending and frequent words, and word polarity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat, desc, explode, expr

from buzzledger.analytics.keywords import count_posts_by_word
from buzzledger.functions.clock import week_start
from buzzledger.functions.text import distinct_words, words
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.skew import fits_broadcast, lookup_join, top_n_per_key
from buzzledger.profiles import NEGATIVE, POSITIVE
from buzzledger.sources.tables import materialize

MIN_WORD_POSTS = 3
CHECKPOINT_INTERVAL = 5


def find_distinctive_words(
    posts: DataFrame, brands: Lexicon, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` words per brand, ranked by the brand's share of each word's posts. Aliases are excluded."""
    counts = _count_word_posts_by_group(posts, "brand")
    brand_totals = counts.filter("word IS NULL").selectExpr(
        "brand", "posts AS brand_posts"
    )
    brand_words = (
        brands.not_matching(counts.filter("word IS NOT NULL"), text="word")
        .selectExpr("*", "sum(posts) OVER (PARTITION BY word) AS all_posts")
        .filter(f"posts >= {MIN_WORD_POSTS}")
    )
    exclusivity = expr("posts / all_posts")
    brand_share = (
        col("brand_posts") / brand_totals.selectExpr("sum(brand_posts)").scalar()
    )
    return (
        top_n_per_key(
            brand_words, ["brand"], [exclusivity.desc(), desc("posts"), "word"], top_n
        )
        .join(brand_totals, "brand")
        .withColumn("lift", exclusivity / brand_share)
        .selectExpr("brand", "place", "word", "posts", "all_posts", "lift")
    )


def find_trending_words(posts: DataFrame, brands: Lexicon, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` words per brand and week by week-over-week increase in posts, skipping the first week."""
    counts = _count_word_posts_by_group(
        posts.withColumn("week_start", week_start("local_day")), "brand", "week_start"
    )
    prev_week_window = "PARTITION BY brand, word ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    trending = (
        brands.not_matching(counts.filter("word IS NOT NULL"), text="word")
        .selectExpr(
            "*", f"coalesce(max(posts) OVER ({prev_week_window}), 0) AS previous_posts"
        )
        .filter(f"posts >= {MIN_WORD_POSTS} AND posts > previous_posts")
        .filter(col("week_start") > counts.selectExpr("min(week_start)").scalar())
    )
    top_words = top_n_per_key(
        trending,
        ["brand", "week_start"],
        [expr("previous_posts - posts"), "word"],
        top_n,
    )
    return top_words.selectExpr(
        "brand", "week_start", "place", "word", "posts", "previous_posts"
    )


def find_frequent_words(posts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the words that account for at least ``min_share`` of all word occurrences.

    Map-side partial aggregation makes exact counts about as cheap as a sketch.
    """
    occurrences = posts.select(explode(words("title")).alias("word"))
    counts = materialize(
        occurrences.groupBy("word").agg(expr("count(*) AS occurrences"))
    )
    return counts.filter(
        col("occurrences")
        >= counts.selectExpr(f"sum(occurrences) * {min_share}").scalar()
    )


def compute_word_polarity(
    posts: DataFrame, sentiments: Lexicon, passes: int = 10, min_posts: int = 5
) -> DataFrame:
    """Score unlabelled words from 0 (negative) to 1 (positive) by label propagation over the post-word graph.

    Words that contain a sentiment term are seeds with fixed scores, and all others start at 0.5. Each pass sets
    every post's score to the mean of its words, then every unlabelled word's score to the mean of its posts.
    """
    spark = posts.sparkSession
    posts = materialize(
        posts.selectExpr("monotonically_increasing_id() AS post", "title")
    )
    seed_score = (
        f"CASE label WHEN '{POSITIVE}' THEN 1D WHEN '{NEGATIVE}' THEN 0D END AS known"
    )
    labelled = sentiments.tag(count_posts_by_word(posts), "label", text="word")
    vocabulary = materialize(
        labelled.selectExpr(
            "monotonically_increasing_id() AS id", "word", "posts", seed_score
        )
    )
    can_broadcast = fits_broadcast(vocabulary.select("id"))

    occurrences = posts.select("post", explode(distinct_words("title")).alias("word"))
    edges = lookup_join(occurrences, vocabulary, "word").selectExpr(
        "post", "id", "known"
    )
    # Partition and sort the edges by post so they are not reshuffled, provided the scores can be broadcast.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = (
        edges.repartition(num_partitions, "post").sortWithinPartitions("post").persist()
    )
    try:
        scores = vocabulary.filter("known IS NULL").selectExpr("id", "0.5D AS score")
        for iteration in range(1, passes + 1):
            scores = _propagate_scores(edges, scores, can_broadcast)
            if iteration == passes or iteration % CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores)
    finally:
        edges.unpersist()
    return (
        vocabulary.filter(f"posts >= {min_posts}")
        .join(scores, "id")
        .selectExpr("word", "posts", "score")
    )


def _propagate_scores(
    edges: DataFrame, scores: DataFrame, can_broadcast: bool
) -> DataFrame:
    scored = (
        edges.join(broadcast(scores), "id", "left")
        if can_broadcast
        else lookup_join(edges, scores, "id", "left")
    )
    post_means = scored.selectExpr(
        "id", "known", "avg(coalesce(known, score)) OVER (PARTITION BY post) AS score"
    )
    return (
        post_means.filter("known IS NULL")
        .groupBy("id")
        .agg(expr("avg(score) AS score"))
    )


def _count_word_posts_by_group(posts: DataFrame, *keys: str) -> DataFrame:
    """Count ``posts`` per group and ``word``. The row with a null ``word`` holds the group's total post count."""
    occurrences = posts.select(
        *keys,
        explode(concat(distinct_words("title"), expr("array(NULL)"))).alias("word"),
    )
    return materialize(
        occurrences.groupBy(*keys, "word").agg(expr("count(*) AS posts"))
    )
