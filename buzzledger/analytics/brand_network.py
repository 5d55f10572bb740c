"""Co-occurrence graph of brands mentioned in the same title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from buzzledger.operators.graphs import page_rank
from buzzledger.operators.lexicon import Lexicon
from buzzledger.sources.tables import materialize


def compute_co_mentions(posts: DataFrame, brands: Lexicon) -> DataFrame:
    """Return the co-mention count and ``lift`` (observed over expected count) of each co-mentioned brand pair."""
    brand_sets = materialize(_count_posts_by_brand_set(posts, brands))
    brand_totals = (
        brand_sets.selectExpr("explode(brands) AS brand", "posts")
        .groupBy("brand")
        .agg(F.sum("posts"))
    )
    total_posts = brand_sets.selectExpr("double(sum(posts))").scalar()
    return (
        _pairs(brand_sets)
        .join(brand_totals.toDF("brand_a", "posts_a"), "brand_a")
        .join(brand_totals.toDF("brand_b", "posts_b"), "brand_b")
        .selectExpr("brand_a", "brand_b", "together", "posts_a", "posts_b")
        .withColumn(
            "lift", col("together") * total_posts / expr("double(posts_a) * posts_b")
        )
    )


def compute_brand_centrality(posts: DataFrame, brands: Lexicon) -> DataFrame:
    """Return the degree, weighted degree and PageRank ``score`` of each brand in the co-mention graph."""
    edge_expr = "stack(2, brand_a, brand_b, brand_b, brand_a) AS (source, target)"
    edges = materialize(
        _pairs(_count_posts_by_brand_set(posts, brands)).selectExpr(
            edge_expr, "together AS weight"
        )
    )
    degrees = edges.groupBy(expr("source AS node")).agg(
        expr("count(*) AS neighbours"), expr("sum(weight) AS strength")
    )
    return degrees.join(page_rank(edges), "node").withColumnRenamed("node", "brand")


def _count_posts_by_brand_set(posts: DataFrame, brands: Lexicon) -> DataFrame:
    """Count posts by the exact, sorted set of ``brands`` they mention, including the empty set."""
    by_brand_set = brands.match(posts).groupBy(
        expr("sort_array(array_distinct(matches.label)) AS brands")
    )
    return by_brand_set.agg(expr("count(*) AS posts"))


def _pairs(brand_sets: DataFrame) -> DataFrame:
    """Count the posts that mention each pair of brands.

    Pairs are generated once per distinct brand set, not per post, so their number is bounded by the brand list.
    """
    return (
        brand_sets.selectExpr("*", "posexplode(brands) AS (at, brand_a)")
        .selectExpr(
            "brand_a",
            "explode(slice(brands, at + 2, size(brands))) AS brand_b",
            "posts",
        )
        .groupBy("brand_a", "brand_b")
        .agg(expr("sum(posts) AS together"))
    )
