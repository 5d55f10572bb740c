"""Test the properties that let jobs scale to very large and skewed input."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from buzzledger import limits
from buzzledger.operators.extract import explode_page_records
from buzzledger.operators.graphs import connected_components, page_rank
from buzzledger.operators.mentions import MENTION_FIELDS, select_sightings_and_rejects
from buzzledger.operators.ordering import plan_ordering
from buzzledger.operators.report import render_row_blocks
from buzzledger.operators.runs import join_runs
from buzzledger.operators.skew import find_hot_keys, lookup_join, lookup_join_on
from buzzledger.plans.archive import Archive
from buzzledger.plans.catalog import QUERIES
from buzzledger.sources.tables import materialize
from tests.helpers import assert_same_rows, settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 900,000 rows, a third of which share one hot key."""
    return spark.range(900_000).selectExpr("id", "if(id % 3 = 0, -1, id % 1000) AS key")


def get_join_partition_sizes(df) -> list[int]:
    """Return the row count per partition after joining the DataFrame to its own per-key aggregate."""
    with settings(df.sparkSession, SHUFFLE_JOIN_CONF):
        joined_df = lookup_join(df, df.groupBy("key").agg(count("key")), "key")
        return [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]


def test_join_spreads_hot_key_across_partitions(skewed):
    assert [row.key for row in find_hot_keys(skewed, ["key"])] == [-1]
    sizes = get_join_partition_sizes(skewed)
    assert sum(sizes) == 900_000
    assert max(sizes) < 180_000


def test_skewed_run_is_salted_when_runs_exceed_broadcast_threshold(
    spark, skewed, plan_of
):
    df = skewed.withColumnRenamed("key", "run_id")
    runs_df = spark.range(-1, 1000).toDF("run_id")
    plan = plan_of(join_runs(df, runs_df))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan
    with settings(spark, SHUFFLE_JOIN_CONF):
        sizes = [
            row["count"]
            for row in join_runs(df, runs_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(sizes) == 900_000 and max(sizes) < 180_000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_on_composite_key_matches_unsalted_join(spark, tight_limits, how):
    join_keys = ["board", "brand"]
    pairs = [("a,b", "c"), ("a", "b,c"), ("a", None), ("a", "null"), ("", "")]
    df = spark.createDataFrame([*pairs, ("x", "y"), *[pairs[0]] * 50], join_keys)
    lookup_df = spark.createDataFrame(
        [(*pair, i) for i, pair in enumerate(pairs)], [*join_keys, "at"]
    )
    assert_same_rows(
        lookup_join_on(df, lookup_df, join_keys, how),
        df.join(lookup_df, join_keys, how),
    )


def test_duplicate_rows_from_many_input_partitions_do_not_skew_join(spark):
    sizes = get_join_partition_sizes(
        spark.range(900_000, numPartitions=100).selectExpr(
            "if(id % 3 = 0, -1, id % 1000) AS key"
        )
    )
    assert sum(sizes) == 900_000
    assert max(sizes) < 180_000


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_blockwise_windows_match_native_window_functions(skewed, keys):
    ordering = plan_ordering(skewed, keys, ["id"])
    assert (
        ordering.add_block(skewed)
        .groupBy("_block")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000
    )
    blockwise_df = ordering.number(
        ordering.following(ordering.previous(skewed, "id"), "id"), "place"
    )
    window = f"OVER ({'PARTITION BY key' if keys else ''} ORDER BY id)"
    lag_lead_condition = (
        f"previous.id <=> lag(id) {window} AND following.id <=> lead(id) {window}"
    )
    match_condition = f"place = row_number() {window} AND {lag_lead_condition}"
    assert (
        blockwise_df.selectExpr(f"{match_condition} AS agrees").filter("agrees").count()
        == 900_000
    )


@pytest.mark.parametrize("limit", [1000, 30], ids=["one task", "joins"])
def test_connected_components_handles_long_chains_and_hubs(spark, limit):
    chain = random.Random(2).sample(range(64), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (900, 901),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )
    expected = (
        [(node, 0) for node in range(1, 64)]
        + [(node, 100) for node in [*range(101, 140), 500]]
        + [(901, 900)]
    )
    with settings(spark, {limits.MAX_GROUP_ROWS: limit}):
        assert_same_rows(connected_components(edges_df), expected)


def test_page_rank_on_star_graph_with_salted_hub(spark):
    edges_df = spark.range(1, 41).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (source, target)", "1 AS weight"
    )
    hub_score = (0.15 / 41 + 0.85) / 1.85
    with settings(spark, {limits.MAX_GROUP_ROWS: 20}):
        scores_df = page_rank(materialize(edges_df), tolerance=1e-5)
    assert_same_rows(
        scores_df,
        [(0, hub_score), *((leaf, (1 - hub_score) / 40) for leaf in range(1, 41))],
        tolerance=1e-5,
    )


def test_skewed_run_is_rendered_and_sorted_across_all_partitions(spark):
    field_exprs = [f"'x' AS {name}" for name in MENTION_FIELDS]
    mentions_df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, id DIV 3000) AS run_id",
        "1 AS page_no",
        "int(id) AS row_pos",
        "1 AS display_rank",
        *field_exprs,
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        sizes = (
            render_row_blocks(mentions_df)
            .groupBy(spark_partition_id())
            .sum("mentions")
            .collect()
        )
    assert (
        max(size for _, size in sizes) < 1.5 * 600_000 / len(sizes) and len(sizes) == 8
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["select_mentions"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(page_no,20\)", plan)
    assert "stored_at" not in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "Python" not in plan and "Join" not in plan


def test_large_scan_parses_pages_without_shuffle(
    spark, sample_dir, plan_of, monkeypatch
):
    archive = Archive(spark, sample_dir)
    monkeypatch.setattr("buzzledger.operators.skew.SMALLEST_SPLIT_BYTES", 100)
    plan = plan_of(
        select_sightings_and_rejects(
            explode_page_records(archive.table("listing_pages")),
            archive.brands,
            archive.profile,
        )
    )
    assert "Exchange" not in plan
    assert "ReadSchema: struct<run_id:bigint,page_no:bigint,html:string>" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        QUERIES["top_posts_per_brand"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_queries_return_no_rows_for_empty_tables(spark, empty_dir, side_by_side, name):
    assert side_by_side(lambda query: QUERIES[query](spark, empty_dir).collect()) == []
