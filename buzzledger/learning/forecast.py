"""Forecast daily new post counts per board and brand for the next week."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buzzledger.functions.columns import collect_aggregate_literals
from buzzledger.sources.tables import materialize

# Pseudocount added to a weekday factor's numerator and denominator, shrinking it towards 1 when data is sparse.
PRIOR_POSTS = 50


def count_daily_posts(posts: DataFrame) -> DataFrame:
    return posts.groupBy("board", "brand", "local_day").agg(expr("count(*) AS posts"))


def forecast_week(history: DataFrame) -> DataFrame:
    """Return a ``forecast`` per board and brand for the seven days after ``last_day``, based on daily ``posts``.

    A single series is too sparse to estimate weekly seasonality, so its rate is its own daily mean times a weekday
    factor pooled across all series. Each board's first day is excluded because that run ingested a backlog.
    """
    first_days = history.groupBy("board").agg(expr("min(local_day) AS first_day"))
    adjusted = history.join(first_days, "board").withColumn(
        "posts", expr("if(local_day > first_day, posts, 0)")
    )
    levels = adjusted.groupBy("board", "brand", "first_day", "last_day").agg(
        expr("sum(posts) / greatest(datediff(last_day, first_day), 1) AS level")
    )

    date_ranges = (
        levels.groupBy("first_day", "last_day")
        .agg(expr("sum(level) AS level"))
        .filter("last_day > first_day")
    )
    days = date_ranges.selectExpr(
        "*", "explode(sequence(1, datediff(last_day, first_day))) AS days_in"
    )
    expected = days.selectExpr(
        "weekday(first_day + days_in) AS weekday", "level", "0 AS posts"
    )
    by_weekday = expected.union(
        adjusted.selectExpr("weekday(local_day)", "0", "posts")
    ).groupBy("weekday")
    weekday_factors = by_weekday.agg(
        expr(f"(sum(posts) + {PRIOR_POSTS}) / (sum(level) + {PRIOR_POSTS}) AS factor")
    )

    horizon = levels.selectExpr("*", "explode(sequence(1, 7)) AS days_ahead")
    forecast_days = horizon.selectExpr(
        "*", "last_day + days_ahead AS local_day", "weekday(local_day) AS weekday"
    )
    # Approximate the Poisson median, the point forecast that minimizes absolute error.
    median_expr = "if(rate < ln(2), 0D, double(floor(rate + 1 / 3 - 0.02 / rate)))"
    rates = forecast_days.join(weekday_factors, "weekday", "left").selectExpr(
        "*", "level * coalesce(factor, 1) AS rate"
    )
    return rates.selectExpr("board", "brand", "local_day", f"{median_expr} AS forecast")


def backtest_last_week(posts: DataFrame) -> DataFrame:
    """Forecast the last seven days from earlier data, with ``actual`` counts and a week-ago ``naive`` baseline."""
    counts = materialize(count_daily_posts(posts))
    with_cutoff = counts.withColumn(
        "last_day", collect_aggregate_literals(counts, "max(local_day) - 7")[0]
    )
    join_keys = ["board", "brand", "local_day"]
    return (
        forecast_week(with_cutoff.filter("local_day <= last_day"))
        .join(counts.withColumnRenamed("posts", "actual"), join_keys, "left")
        .join(
            counts.selectExpr(
                "board", "brand", "local_day + 7 AS local_day", "posts AS naive"
            ),
            join_keys,
            "left",
        )
        .selectExpr(
            *join_keys,
            "coalesce(actual, 0) AS actual",
            "coalesce(naive, 0) AS naive",
            "forecast",
        )
    )
