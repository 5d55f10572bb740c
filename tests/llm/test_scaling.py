"""Data skew tests: no operator sends a hot key holding a third of all rows to a single task."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from buzzledger import limits
from buzzledger.llm.mixing import weights_by_source, plan_mixture
from buzzledger.llm.prefix_sums import pack_with_shuffle_keys
from buzzledger.llm.secret_scan import scan_secrets
from buzzledger.llm.sharding import assign_shards
from buzzledger.llm.simhash import near_duplicate_classes
from tests.helpers import assert_same_rows, settings

NUM_ROWS = 60_000
SHUFFLE_JOIN_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    limits.MAX_GROUP_ROWS: 2000,
}
OPERATORS = {
    "shards": lambda docs: assign_shards(docs, 3),
    "mixture": lambda docs: plan_mixture(docs, weights_by_source({}, default=1)),
    "near duplicates": near_duplicate_classes,
    "secrets": scan_secrets,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_skewed_source_of_duplicates_is_distributed_across_tasks(
    spark, side_by_side, name
):
    # The credentials are synthetic. A third of the rows share the same source, text and secret.
    docs = spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', string(id)) AS source",
        "'token=' || md5(source) AS text",
    )

    def get_plan_and_partition_sizes(operator: str) -> tuple[str, list[int]]:
        result_df = OPERATORS[operator](docs).withColumn("task", spark_partition_id())
        partition_sizes = (
            result_df.toArrow()["task"].value_counts().field("counts").to_pylist()
        )
        return (
            result_df._jdf.queryExecution().executedPlan().toString(),
            partition_sizes,
        )

    with settings(spark, SHUFFLE_JOIN_CONF):
        plan, partition_sizes = side_by_side(get_plan_and_partition_sizes)
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 6
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["shards", "mixture"])
def test_rows_with_null_ids_are_ranked_without_skew(spark, name):
    docs = spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'web' AS source", "string(id) AS text"
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        block_counts = (
            pack_with_shuffle_keys(docs, "doc_id", seed=0).groupBy("block").count()
        )
        assert block_counts.agg(F.max("count")).first()[0] < NUM_ROWS / 16
        assert_same_rows(OPERATORS[name](docs.repartition(5)), OPERATORS[name](docs))
