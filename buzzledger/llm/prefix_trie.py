"""Build a trie of conversation prefixes to find the shared turns that training or serving needs to process only once.

Texts are hashed to ids during the scan. The id paths are range-partitioned into shards, one task builds the trie of each
shard, and the few nodes that span a shard boundary are merged afterwards.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    floor,
    lead,
    lit,
    octet_length,
    row_number,
    sha2,
    shiftleft,
    size,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buzzledger import limits
from buzzledger.llm.frames import pack_rows, unpack_rows, to_valid_utf8
from buzzledger.llm.mixing import count_words
from buzzledger.llm.prefix_sums import exclusive_prefix_sum
from buzzledger.llm.trie_shard import shard_nodes
from buzzledger.operators.skew import lookup_join
from buzzledger.sources.tables import materialize

TURN_ID_BYTES = 16
TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_STATS_SCHEMA = ", ".join(
    f"{name} long" for name in ("conv_id", "depth", "parent_conv_id", *TOTAL_COLUMNS)
)
PARTIAL_NODE_SCHEMA = f"shard long, key binary, parent_key binary, {NODE_STATS_SCHEMA}, ends string, turn_id binary"
NODE_SCHEMA = f"{NODE_STATS_SCHEMA}, ends_sha256 string, turn_id binary"
NODES_PER_BATCH = 4096


def build_conversation_paths(turns: DataFrame) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation with ordered ``turns``.

    Each turn holds a ``turn_id``, the digest of its role and full text, and its number of ``words``. A null role or text
    is treated as empty. A null ``turn`` sorts first, and ties on turn number are broken by role and then text. Duplicate
    rows are kept as repeated turns. Rows with a null ``conv_id`` are dropped. Other columns are ignored.

    Only the texts of tied turns are shuffled. Each conversation must fit in one row, at about 50 bytes per turn.
    """
    hashed_turns = _add_turn_ids(turns.where("conv_id IS NOT NULL"))
    digests = materialize(
        hashed_turns.select("place", "turn_id", count_words().alias("words"))
    )
    has_distinct_turns = F.min(xxhash64("turn_id")) != F.max(xxhash64("turn_id"))
    tied_positions = materialize(
        digests.groupBy("place")
        .agg(has_distinct_turns.alias("differs"))
        .where("differs")
    )
    if tied_positions.isEmpty():
        digests = digests.withColumn("tie", lit(1))
    else:
        tied_turns = hashed_turns.join(tied_positions, "place", "left_semi").distinct()
        tiebreaker = row_number().over(
            Window.partitionBy("place").orderBy("role", "text")
        )
        digests = digests.join(
            tied_turns.select("place", "turn_id", tiebreaker.alias("tie")),
            ["place", "turn_id"],
            "left",
        )
    sorted_turns = expr(
        "sort_array(collect_list(struct(place.turn, tie, struct(turn_id, words) AS said))).said AS turns"
    )
    return digests.groupBy("place.conv_id").agg(sorted_turns)


def build_prefix_trie(
    paths: DataFrame, turns_per_shard: int | None = None
) -> DataFrame:
    """Build the trie of :func:`build_conversation_paths`, with one row per node: a distinct prefix of ``depth`` turns.

    A node's members are the conversations that start with its prefix. A node is identified by its depth and ``conv_id``,
    its smallest member id, and its parent by ``parent_conv_id``, which is null for the root. Other columns:

    - ``n_convs``, ``n_children``: the number of members and of children.
    - ``n_leaves``: the number of leaves in its subtree, which includes the node itself.
    - ``saved_tokens``: the words saved by prefix sharing in its subtree. Each node saves the words of its last turn for
      every member but one.
    - ``ends_sha256``: the digest of the sorted, comma-separated ids of the members that end at this node.
    - ``turn_id``: its last turn; see :func:`add_turn_texts`.

    A conversation with empty or null turns ends at the root. An empty input produces no nodes. Each task processes about
    ``turns_per_shard`` turns, by default the group row limit, even if most conversations are duplicates of one another.
    The task that merges such a group sees only one row per shard, and streams its ids through the digest.
    """
    shards = _assign_range_shards(
        paths, turns_per_shard or limits.get_max_group_rows(paths.sparkSession)
    )
    partial_nodes = materialize(
        shards.groupBy("shard").applyInArrow(shard_nodes, PARTIAL_NODE_SCHEMA)
    )

    # The root can have any number of children, so include the shard in the join key to avoid skew.
    min_conv_id = (
        F.min("conv_id").over(Window.partitionBy("key")).alias("parent_conv_id")
    )
    parents = partial_nodes.where("key IS NOT NULL").select(
        "shard", col("key").alias("parent_key"), min_conv_id
    )
    boundary_children = partial_nodes.drop("parent_conv_id").join(
        materialize(parents), ["shard", "parent_key"]
    )
    linked_nodes = partial_nodes.where("parent_key IS NULL").unionByName(
        boundary_children
    )

    merged_nodes = _merge_boundary_nodes(linked_nodes.where("key IS NOT NULL"))
    return (
        linked_nodes.where("key IS NULL")
        .withColumn("ends_sha256", sha2("ends", 256))
        .select(merged_nodes.columns)
        .union(merged_nodes)
    )


def add_turn_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, producing a corpus with shared prefixes deduplicated.

    Both are null for the root.
    """
    texts = _add_turn_ids(turns).drop("place").distinct()
    joined = lookup_join(
        pack_rows(nodes, turn_id=col("turn_id")), texts, "turn_id", "left"
    )
    return unpack_rows(joined, role=col("role"), text=col("text"))


def _add_turn_ids(turns: DataFrame) -> DataFrame:
    role = to_valid_utf8("role")
    text = to_valid_utf8("text")
    turn_id = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256)).substr(
        1, TURN_ID_BYTES
    )
    # A struct key is null-safe: positions compare equal even when the turn is null.
    position = struct(col("conv_id").cast("long").alias("conv_id"), "turn")
    return turns.select(position, role, text, turn_id).toDF(
        "place", "role", "text", "turn_id"
    )


def _assign_range_shards(paths: DataFrame, turns_per_shard: int) -> DataFrame:
    """Range-partition by path and then id. Each shard's last row is also copied to the next, flagged ``is_visitor``."""
    sort_cols = ["turns", "conv_id"]
    num_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = paths.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id)", "coalesce(turns, array()) AS turns"
    )
    partitioned = paths.repartitionByRange(num_partitions, *sort_cols).withColumn(
        "range", spark_partition_id().cast("long")
    )
    local_shard = floor(
        exclusive_prefix_sum(size("turns") + 1, ["range"], sort_cols) / turns_per_shard
    )
    sharded = materialize(
        partitioned.select(
            (shiftleft("range", 32) + local_shard).alias("shard"), *sort_cols
        )
    )

    last_rows = sharded.groupBy("shard").agg(F.max(struct(*sort_cols)).alias("last"))
    overlap_rows = last_rows.select(
        lead("shard").over(Window.orderBy("shard")).alias("shard"), "last.*"
    ).dropna()
    return sharded.withColumn("is_visitor", lit(False)).union(
        overlap_rows.withColumn("is_visitor", lit(True))
    )


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial rows of each boundary node. Merging in shard order keeps the ids in ``ends`` sorted."""
    schema = StructType.fromDDL(NODE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def merge_node(node_parts: Iterator[dict]) -> dict:
        node = next(node_parts)
        digest = hashlib.sha256(node["ends"].encode())
        has_ends = bool(node["ends"])
        for part in node_parts:
            node |= {name: node[name] + part[name] for name in TOTAL_COLUMNS}
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            if part["ends"]:
                digest.update(b"," * has_ends + part["ends"].encode())
                has_ends = True
        return node | {"ends": None, "ends_sha256": digest.hexdigest()}

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        nodes = (
            merge_node(node_parts) for _, node_parts in groupby(rows, itemgetter("key"))
        )
        while chunk := list(islice(nodes, NODES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        partial_nodes.repartition("key")
        .sortWithinPartitions("key", "shard")
        .mapInArrow(merge_partition, schema)
    )
