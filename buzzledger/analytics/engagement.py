"""Brand engagement metrics: posts, views and replies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, xxhash64

from buzzledger.operators.skew import top_n_per_key
from buzzledger.sources.tables import materialize

# A sketch retains the 2^14 smallest hashes (at most 128 KiB), for a standard error of 0.8%. Smaller sets are exact.
THETA_SKETCH_LG_NOM_ENTRIES = 14
# KLL sketch size. This value keeps the normalized rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096

BRAND_SENTIMENT_KEYS = ("brand", "sentiment")


def build_engagement_cube(posts: DataFrame) -> DataFrame:
    """Aggregate posts, views and replies in a cube over board, brand and sentiment. '*' marks a rolled-up dimension.

    A total that overflows BIGINT becomes null instead of failing the job.
    """
    dimensions = ("board", *BRAND_SENTIMENT_KEYS)
    # Pre-aggregate so that the cube's 8x row expansion applies to the groups rather than to every post.
    pre_aggregated = posts.groupBy(*dimensions).agg(
        expr("count(*) AS posts"),
        expr("sum(CAST(views AS DECIMAL(20))) AS views"),
        expr("sum(CAST(replies AS DECIMAL(20))) AS replies"),
    )
    sum_exprs = (
        expr(f"sum({name}) AS {name}") for name in ("posts", "views", "replies")
    )
    totals = pre_aggregated.cube(*dimensions).agg(
        expr("int(grouping_id()) AS rolled_up"), *sum_exprs
    )
    return totals.selectExpr(
        "rolled_up",
        *(f"coalesce({name}, '*') AS {name}" for name in dimensions),
        "posts",
        "try_cast(views AS BIGINT) AS views",
        "try_cast(replies AS BIGINT) AS replies",
        "try_divide(1000 * double(replies), double(views)) AS replies_per_1000_views",
    )


def get_most_viewed_posts(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most viewed posts for each brand and sentiment."""
    top_posts = top_n_per_key(
        posts, BRAND_SENTIMENT_KEYS, [desc("views"), desc("replies"), "post_no"], top_n
    )
    return top_posts.selectExpr(
        *BRAND_SENTIMENT_KEYS, "place", "post_no", "title", "link", "views", "replies"
    )


def stratified_sample(
    posts: DataFrame, per_group: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_group`` posts for each brand and sentiment, with their sampling ``weight``.

    Posts are selected by a seeded hash of the id, so the sample is independent of row order, partitioning and
    task retries.
    """
    posts = materialize(posts)
    group_sizes = posts.groupBy(*BRAND_SENTIMENT_KEYS).agg(
        expr("count(*) AS group_posts")
    )
    sampled = top_n_per_key(
        posts,
        BRAND_SENTIMENT_KEYS,
        [xxhash64(lit(seed), "post_no"), "post_no"],
        per_group,
    )
    weight_expr = f"group_posts / least(group_posts, {per_group}) AS weight"
    return sampled.join(group_sizes, list(BRAND_SENTIMENT_KEYS)).selectExpr(
        "post_no", *BRAND_SENTIMENT_KEYS, "title", "group_posts", weight_expr
    )


def build_daily_reach_sketches(sightings: DataFrame) -> DataFrame:
    """Build a mergeable theta sketch of the distinct posts for each brand and day."""
    by_day = sightings.groupBy("brand", "local_day")
    return by_day.agg(
        expr(f"theta_sketch_agg(post_no, {THETA_SKETCH_LG_NOM_ENTRIES}) AS sketch")
    )


def estimate_weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct post counts for each brand and day that has a sketch."""
    exploded = daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
    rolling_reach = exploded.groupBy(
        "brand", expr("local_day + days_later AS local_day")
    ).agg(
        expr(
            "max(if(days_later = 0, theta_sketch_estimate(sketch), NULL)) AS posts_day"
        ),
        expr(
            f"theta_sketch_estimate(theta_union_agg(sketch, {THETA_SKETCH_LG_NOM_ENTRIES})) AS posts_7d"
        ),
    )
    return rolling_reach.filter("posts_day IS NOT NULL")


def estimate_view_quantiles(sightings: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of views for each brand and sentiment.

    A KLL sketch preserves 64-bit values, whereas ``percentile_approx`` would lose precision by casting to double.
    """
    sketches = sightings.groupBy(*BRAND_SENTIMENT_KEYS).agg(
        expr("count(*) AS sightings"),
        expr(f"kll_sketch_agg_bigint(views, {QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    quantiles = (
        f"kll_sketch_get_quantile_bigint(sketch, {percent / 100}D) AS p{percent}"
        for percent in (50, 90, 99)
    )
    return sketches.selectExpr(*BRAND_SENTIMENT_KEYS, "sightings", *quantiles)
