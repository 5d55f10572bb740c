"""Brand mention trends over time. ``posts`` has one row per post.

All window functions operate on daily or weekly counts per brand, so partition size is bounded by the number of dates
or brands.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from buzzledger.functions.clock import week_start
from buzzledger.operators.lexicon import Lexicon
from buzzledger.profiles import NEGATIVE, POSITIVE
from buzzledger.sources.tables import materialize


def compute_share_of_voice(posts: DataFrame, brands: Lexicon) -> DataFrame:
    """Compute each brand's daily and trailing 7-day share of new posts."""
    counts = materialize(
        posts.groupBy("brand", "local_day").agg(expr("count(*) AS posts"))
    )
    date_spine = counts.selectExpr(
        "sequence(unix_date(min(local_day)), unix_date(max(local_day)))"
    ).scalar()
    labels = brands.rules.select("label").distinct().withColumn("calendar", date_spine)
    zeros = labels.selectExpr("label", "explode(calendar) AS day").selectExpr(
        "label", "date_from_unix_date(day)", "0"
    )
    daily = (
        counts.union(zeros)
        .groupBy("brand", "local_day")
        .agg(expr("sum(posts) AS posts"))
    )
    rolling = daily.selectExpr(
        "*",
        "sum(posts) OVER (PARTITION BY brand ORDER BY local_day ROWS 6 PRECEDING) AS posts_7d",
    )
    return rolling.selectExpr(
        "brand",
        "local_day",
        "posts",
        "try_divide(posts, sum(posts) OVER (PARTITION BY local_day)) AS share",
        "posts_7d",
        "try_divide(posts_7d, sum(posts_7d) OVER (PARTITION BY local_day)) AS share_7d",
    )


def compute_net_sentiment(posts: DataFrame) -> DataFrame:
    """Compute each brand's weekly net sentiment, with the previous week's value and its rank among brands."""
    weekly = posts.groupBy("brand", week_start("local_day").alias("week_start")).agg(
        expr("count(*) AS posts"),
        expr(f"count_if(sentiment = '{POSITIVE}') AS positive"),
        expr(f"count_if(sentiment = '{NEGATIVE}') AS negative"),
    )
    prev_week_window = "PARTITION BY brand ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return weekly.selectExpr("*", "(positive - negative) / posts AS net").selectExpr(
        "*",
        f"max(net) OVER ({prev_week_window}) AS previous_net",
        "bigint(rank() OVER (PARTITION BY week_start ORDER BY net DESC)) AS place",
    )


def detect_spikes(posts: DataFrame, min_posts: int = 5, factor: int = 2) -> DataFrame:
    """Find days on which a brand's post count exceeds ``factor`` times its daily mean over the previous seven days."""
    daily = materialize(
        posts.groupBy("brand", "local_day").agg(
            expr("count(*) AS posts"),
            expr(f"count_if(sentiment = '{NEGATIVE}') AS negative"),
        )
    )
    baseline_window = "PARTITION BY brand ORDER BY unix_date(local_day) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING"
    return (
        daily.selectExpr(
            "*", f"coalesce(sum(posts) OVER ({baseline_window}), 0) AS earlier"
        )
        .filter(col("local_day") >= daily.selectExpr("min(local_day) + 7").scalar())
        .filter(f"posts >= {min_posts} AND 7 * posts > {factor} * earlier")
        .selectExpr(
            *daily.columns,
            "earlier / 7 AS baseline",
            "try_divide(posts, baseline) AS ratio",
        )
    )
