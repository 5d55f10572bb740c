"""Size thresholds that select between equivalent execution strategies. They never affect results.

Each is a Spark configuration property, so it can be tuned per cluster with ``--conf``.
"""

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.buzzledger.maxGroupRows"
MAX_INLINE_KEYWORDS = "spark.buzzledger.maxInlineKeywords"
MAX_BROADCAST_BYTES = "spark.buzzledger.maxBroadcastBytes"
MAX_RANGE_ROWS = "spark.buzzledger.maxRangeRows"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def get_max_inline_keywords(spark: SparkSession) -> int:
    """Return the maximum number of keywords to inline in an expression. Longer lists use a join."""
    return int(spark.conf.get(MAX_INLINE_KEYWORDS, "256"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of a lookup table to broadcast. Larger tables are shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 << 20)))


def get_max_range_rows(spark: SparkSession) -> int:
    """Return the maximum number of pages or records whose runs may share a partition of a run-partitioned table.

    Correcting a run rewrites its entire partition.
    """
    return int(spark.conf.get(MAX_RANGE_ROWS, "2000000"))
