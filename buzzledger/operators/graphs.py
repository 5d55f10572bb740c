"""Connected components and PageRank on edge DataFrames, using iterative joins."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from buzzledger import limits
from buzzledger.operators.skew import find_hot_keys, lookup_join, salted_join
from buzzledger.sources.tables import materialize

CHECKPOINT_INTERVAL = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``high``) to the smallest node in its component (``low``). The smallest node itself has no row.

    Every edge must have ``high`` > ``low``. Uses the alternating star contraction of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which shortens paths by a constant factor per iteration. Once the
    edges fit in a single task, union-find completes the result, which saves several Spark jobs per iteration.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while edges.count() > limits.get_max_group_rows(edges.sparkSession):
        if _is_contracted(edges):
            return edges
        edges = _contract(edges)
    return materialize(_union_find(edges))


def connected_components_by_joins(edges: DataFrame) -> DataFrame:
    """Compute :func:`connected_components` using only joins, for edge sets that have not been reduced upstream."""
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_contracted(edges):
        edges = _contract(edges)
    return edges


def _contract(edges: DataFrame) -> DataFrame:
    return materialize(_small_star(materialize(_large_star(edges))))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(expr("min(low) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined_df = lookup_join(edges, _find_min_neighbours(edges), "high")
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_contracted(edges: DataFrame) -> bool:
    """Return whether the graph is a set of disjoint stars: each node is only a root, or a leaf of exactly one root."""
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_leaf)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("any(is_leaf) AND count(*) > 1 AS is_open"))
        .filter("is_open")
        .isEmpty()
    )


def _union_find(edges: DataFrame) -> DataFrame:
    def merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, schema = {}, None

        def find_root(node):
            while node in parent:
                parent[node] = parent.get(parent[node], parent[node])
                node = parent[node]
            return node

        for batch in batches:
            schema = batch.schema
            for edge in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
                low, high = sorted(map(find_root, edge))
                if low != high:
                    parent[high] = low
        if parent:
            yield pa.record_batch(
                {"high": list(parent), "low": [find_root(node) for node in parent]},
                schema=schema,
            )

    return edges.coalesce(1).mapInArrow(merge_components, edges.schema)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, with an L1 error of at most ``tolerance``.

    ``edges`` has ``source``, ``target`` and positive ``weight`` columns, and must list each edge in both directions.
    Such a graph has real eigenvalues, so Chebyshev acceleration applies and needs a third as many iterations as plain
    power iteration.
    """
    strengths_df = materialize(
        edges.groupBy("source").agg(expr("sum(weight) AS strength"))
    )
    num_nodes = max(strengths_df.count(), 1)
    transitions_df = lookup_join(edges, strengths_df, "source").selectExpr(
        "source", "target", "weight / strength AS share"
    )
    # A self-loop with a null share carries each node's previous values forward, so an iteration needs only one join.
    links_df = materialize(
        transitions_df.union(strengths_df.selectExpr("source", "source", "NULL"))
    )
    hot_keys = [row.source for row in find_hot_keys(links_df, ["source"])]

    scores_df = strengths_df.selectExpr(
        "source", f"1 / {num_nodes} AS guess", "guess AS earlier"
    )
    omega = 1.0
    # The initial error is at most 2, and even plain power iteration shrinks it by the damping factor each time.
    for iteration in range(
        1, math.ceil(math.log(tolerance / 2, damping)) + CHECKPOINT_INTERVAL
    ):
        contributions_df = salted_join(
            links_df, scores_df.select("source", "guess", "earlier"), "source", hot_keys
        )
        scores_df = contributions_df.groupBy(col("target").alias("source")).agg(
            expr(
                f"{(1 - damping) / num_nodes}D + {damping}D * sum(guess * share) AS score"
            ),
            expr("sum(if(share IS NULL, guess, 0)) AS earlier"),
            expr("sum(if(share IS NULL, earlier, 0)) AS before"),
        )
        scores_df = scores_df.selectExpr(
            "source",
            "score",
            "earlier",
            f"before + {omega}D * (score - before) AS guess",
        )
        omega = 1 / (1 - damping**2 * (2 if iteration == 1 else omega) / 4)
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores_df = materialize(scores_df)
            (residual,) = scores_df.selectExpr(
                "zeroifnull(sum(abs(score - earlier)))"
            ).first()
            if residual * damping / (1 - damping) <= tolerance:
                break
    return scores_df.selectExpr("source AS node", "score")
