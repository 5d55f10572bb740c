"""Brand promotion periods per board, and the brand's share of regular posts during each."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from buzzledger.functions.text import is_digits
from buzzledger.operators.records import POSITION_COLUMNS
from buzzledger.operators.skew import first_row_per_key


def find_promotion_periods(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Find each board's periods of consecutive observed days on which a notice or sponsored row mentioned a brand.

    A day is observed if it has a promotion or a new post for any brand, so a day without a run does not split a
    period. ``share`` is the brand's share of new posts during the period, and ``usual_share`` is its share across all
    of the board's days on which it was not promoted. Either is null if there are no posts in its denominator.

    ``sightings`` is scanned once and aggregated by run before the join with ``runs``. All window functions operate on
    daily counts.
    """
    # Count each post at its first sighting. Promotions have no post number, so count them once per run and brand.
    dedup_key = when(is_digits("post_no"), col("post_no")).otherwise(
        expr("run_id || ':' || brand")
    )
    keyed = sightings.withColumns(
        {"identity": dedup_key, "is_post": is_digits("post_no")}
    )
    first_sightings = first_row_per_key(
        keyed, ["identity", "is_post"], POSITION_COLUMNS, ["run_id", "brand"]
    )
    run_counts = (
        first_sightings.groupBy("run_id", "brand", "is_post")
        .count()
        .join(runs, "run_id")
    )
    daily_counts = run_counts.groupBy("board", "local_day", "brand").agg(
        expr("sum(if(is_post, count, 0)) AS posts"),
        expr("NOT every(is_post) AS is_promoted"),
    )
    with_totals = daily_counts.selectExpr(
        "*",
        "dense_rank() OVER (PARTITION BY board ORDER BY local_day) AS day_no",
        "sum(posts) OVER (PARTITION BY board) AS of_board",
        "sum(posts) OVER (PARTITION BY board, local_day) AS of_day",
        "sum(posts) OVER (PARTITION BY board, brand) AS of_brand",
    )
    promoted_days = with_totals.filter("is_promoted").selectExpr(
        "*",
        "day_no - row_number() OVER (PARTITION BY board, brand ORDER BY local_day) AS stretch",
        "of_brand - sum(posts) OVER (PARTITION BY board, brand) AS usual_posts",
        "of_board - sum(of_day) OVER (PARTITION BY board, brand) AS usual_total",
    )
    periods = promoted_days.groupBy("board", "brand", "stretch").agg(
        expr("min(local_day) AS first_day"),
        expr("max(local_day) AS last_day"),
        expr("count(*) AS days"),
        expr("sum(posts) AS posts"),
        expr("try_divide(sum(posts), sum(of_day)) AS share"),
        expr("try_divide(max(usual_posts), max(usual_total)) AS usual_share"),
    )
    return periods.drop("stretch")
