"""Change history of individual posts across runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buzzledger.functions.clock import to_epoch_seconds
from buzzledger.operators.graphs import connected_components
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.mentions import tag_brand
from buzzledger.operators.ordering import plan_ordering
from buzzledger.operators.records import POSITION_COLUMNS, filter_numbered_posts
from buzzledger.operators.runs import join_runs
from buzzledger.operators.skew import first_row_per_key, lookup_join
from buzzledger.sources.tables import materialize


def build_title_history(records: DataFrame, brands: Lexicon) -> DataFrame:
    """Build an SCD Type 2 history with one row per title version. The current version has a null ``to_run_id``."""
    posts = filter_numbered_posts(records)
    by_run = plan_ordering(posts, ["post_no"], ["run_id"])
    titles = first_row_per_key(
        posts.filter("title IS NOT NULL"),
        ["post_no", "run_id"],
        ["page_no", "row_pos"],
        ["title"],
    )
    changes = (
        by_run.previous(titles, "title")
        .filter("title IS DISTINCT FROM previous.title")
        .drop("previous")
    )
    versions = by_run.number(
        by_run.following(
            by_run.previous(tag_brand(changes, brands), "brand"), "run_id"
        ),
        "version",
    )
    return versions.selectExpr(
        "post_no",
        "version",
        "title",
        "run_id AS from_run_id",
        "following.run_id AS to_run_id",
        "brand",
        "version > 1 AND brand IS DISTINCT FROM previous.brand AS brand_changed",
    )


def compute_view_rates(
    sightings: DataFrame, runs: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute the peak and mean views gained per hour for each post observed at two or more distinct times.

    ``records`` is the source of ``sightings``. It is only sampled to detect hot keys (very frequently listed posts).
    """
    run_times = runs.select("run_id", to_epoch_seconds("run_ts").alias("moment"))
    timestamped = join_runs(filter_numbered_posts(sightings), run_times, probe=records)
    snapshots = first_row_per_key(
        timestamped, ["post_no", "moment"], POSITION_COLUMNS, ["brand", "views"]
    )
    by_time = plan_ordering(
        join_runs(filter_numbered_posts(records), run_times), ["post_no"], ["moment"]
    )
    deltas = (
        by_time.previous(snapshots, "moment", "views")
        .filter("previous IS NOT NULL")
        .selectExpr(
            "*",
            "CAST(views AS DECIMAL(20)) - previous.views AS gained",
            "moment - previous.moment AS elapsed",
        )
    )
    return deltas.groupBy("post_no").agg(
        expr("max_by(brand, moment) AS brand"),
        expr("count(*) AS steps"),
        expr("count_if(gained < 0) AS drops"),
        expr("max(double(gained) / (double(elapsed) / 3600)) AS peak_per_hour"),
        expr("double(sum(gained)) / (double(sum(elapsed)) / 3600) AS mean_per_hour"),
    )


def resolve_post_identities(records: DataFrame) -> DataFrame:
    """Cluster post numbers that are connected by shared URLs, using the smallest as the canonical id.

    A bumped post keeps its URL but gets a new number, and a moved post keeps its number but gets a new URL.
    """
    url_expr = (
        "nullif(substring_index(substring_index(href, '?', 1), '#', 1), '') AS address"
    )
    post_urls = materialize(
        filter_numbered_posts(records).selectExpr("post_no", url_expr).distinct()
    )
    non_null_urls = post_urls.filter("address IS NOT NULL")
    url_stats = non_null_urls.groupBy("address").agg(
        expr("min(post_no) AS head"), expr("count(*) AS users")
    )
    # Represent each shared URL by its smallest post number (`head`), so its other posts need no edges of their own.
    shared_urls = lookup_join(non_null_urls, url_stats.filter("users > 1"), "address")
    heads = materialize(shared_urls.select("post_no", "head").distinct())
    anchors = heads.groupBy("post_no").agg(expr("min(head) AS anchor"))
    edges = (
        lookup_join(heads, anchors, "post_no")
        .filter("head != anchor")
        .selectExpr("head AS high", "anchor AS low")
    )

    components = connected_components(edges).withColumnRenamed("high", "anchor")
    identities = lookup_join(anchors, components, "anchor", "left").selectExpr(
        "post_no", "coalesce(low, anchor) AS identity_no"
    )
    identities = materialize(identities)
    with_sizes = lookup_join(
        identities, identities.groupBy("identity_no").count(), "identity_no"
    )
    posts = post_urls.select("post_no").distinct().join(with_sizes, "post_no", "left")
    return posts.selectExpr(
        "post_no",
        "coalesce(identity_no, post_no) AS identity_no",
        "coalesce(count, 1) AS members",
    )
