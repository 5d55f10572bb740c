from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, expr

from buzzledger.llm.mixing import (
    cyclic_weights,
    weights_by_source,
    plan_mixture,
    add_source_targets,
)
from tests.helpers import assert_same_rows, settings


@pytest.mark.parametrize(
    ("volume", "targets"),
    [
        (0.1, [20, 160 / 3, 80 / 3, 0, 0]),
        (1, [20, 200, 780, 0, 0]),
        (9, [20, 200, 1000, 0, 0]),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, volume, targets):
    rows = [(0, 10, 5.0), (1, 100, 2.0), (2, 500, 1.0), (3, 390, None), (4, 0, 7.0)]
    sources_df = spark.createDataFrame(
        rows, "source long, source_size long, weight double"
    )
    actual_df = add_source_targets(sources_df, volume, max_epochs=2).select(
        "source", "target"
    )
    assert_same_rows(actual_df, enumerate(map(float, targets)))


def test_ranks_sources_and_allocates_targets_across_partitions(spark):
    sizes = {f"site{i}": i**2 % 1009 for i in range(2000)} | {
        "😀": 7,
        "\uffff": 900,
        None: 40,
    }
    names = [*sorted(name for name in sizes if name), None]
    weights, targets, capped_sources = (
        {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)},
        {},
        names,
    )
    while capped_sources:
        budget_per_weight = (1.9 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if budget_per_weight * weights[name] > 2 * sizes[name]
        ]
        targets |= {name: 2.0 * sizes[name] for name in capped_sources}
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    targets |= {name: budget_per_weight * weight for name, weight in weights.items()}

    docs_df = spark.createDataFrame(
        [(1, *source) for source in sizes.items()], "doc_id long, source string, n long"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        plan_df = plan_mixture(
            docs_df, cyclic_weights((5, 2, 1)), volume=1.9, size=col("n")
        )
        assert_same_rows(plan_df.select("source", "target"), targets.items())


def test_cumulative_copies_track_sampling_rate_regardless_of_partitioning(
    spark, tight_limits
):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "elt(int(id % 4) + 1, 'hot', 'hot', 'rare', NULL) AS source",
        "if(id < 2000, 5, id % 397) AS n",
    )
    weights = weights_by_source({"hot": 5, None: 0.3}, default=9)
    plan_df = plan_mixture(docs_df, weights, volume=1.2, size=col("n"))
    sorted_rows = plan_df.orderBy(
        "source", "size", expr("shiftrightunsigned(xxhash64(0, doc_id), 1)")
    ).collect()
    for _, group in groupby(sorted_rows, lambda row: row.source):
        rows = list(group)
        sampling_rate = rows[0].target / rows[0].source_size
        cumulative_errors = list(
            accumulate((row.copies - sampling_rate for row in rows), initial=0)
        )
        assert (
            max(cumulative_errors) - min(cumulative_errors) < 1.001
            and max(row.copies for row in rows) <= 2
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            rows[0].target, abs=397
        )

    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(
            plan_mixture(docs_df.repartition(5), weights, volume=1.2, size=col("n")),
            sorted_rows,
        )
