"""Build a Merkle manifest of a dataset: a root hash over all rows, and a short inclusion proof for each row.

All hashes are SHA-256, and a parent hashes the concatenated lowercase hex of its children. The rows of each group, such
as a language, are the leaves of a tree with a *subroot*, and the subroots are the leaves of the tree with the *root*.
This allows two releases to be compared group by group.

Each node is stored as a row with its parent and sibling hashes, and a recursive CTE traverses these links from each
leaf to the root. Every iteration shuffles all the leaves, so links that span several levels are also precomputed.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buzzledger.llm.frames import null_safe_key, pack_rows, unpack_rows
from buzzledger.llm.prefix_sums import add_rank
from buzzledger.operators.skew import lookup_join
from buzzledger.sources.tables import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Stride between leaf ids. A parent's id is its first child's id plus one, and no tree is deep enough for ids to collide.
MAX_LEVELS = 128
# A task builds all the levels above roughly this many adjacent nodes, so one shuffle covers about a dozen levels.
TILE_NODES = 4096
LEAVES_PER_COPY, COPIES_PER_TASK = 64, 16
NODE_COLUMNS = (
    "node",
    "hash",
    "leaves",
    "parent",
    "siblings",
    "ancestor",
    "ancestor_leaves",
    "path",
)
SIBLINGS_TYPE = "struct<before binary, after binary>"
TILE_SCHEMA = (
    f"tree long, position long, width long, node long, hash binary, leaves long, parent long, siblings {SIBLINGS_TYPE}, "
    f"ancestor long, ancestor_leaves long, path array<{SIBLINGS_TYPE}>"
)

# Each step emits its siblings as a new row. Accumulating them in a column would reshuffle them at every later step.
PROOF_PATH_SQL = f"""
WITH RECURSIVE climb (leaf_node, step, node, copy, folded, path) MAX RECURSION LEVEL {MAX_LEVELS} AS (
    SELECT node, 0, node, 0L, claimed, CAST(array() AS ARRAY<{SIBLINGS_TYPE}>) FROM {{claims}}
    UNION ALL
    SELECT leaf_node, step + 1, link.ancestor, (leaf_node DIV {MAX_LEVELS}) % link.ancestor_copies,
           aggregate(link.path, folded, (own, near) -> unhex(sha2(lower(hex(near.before || own || near.after)), 256))),
           link.path
    FROM climb JOIN {{links}} AS link ON climb.node = link.node AND climb.copy = link.copy
    WHERE climb.node != :root_node
)
SELECT leaf_node, step, if(node = :root_node, folded, NULL) AS folded, path FROM climb LIMIT ALL
"""


@dataclass(frozen=True)
class Manifest:
    """The leaf and node tables of a Merkle tree.

    ``leaves`` holds each row's ``leaf`` hash, its ``subroot`` and its ``node`` id.

    ``nodes`` holds each ``node`` id with its ``hash``, the number of ``leaves`` below it, its ``parent`` (null for the
    root) and the hashes of the ``siblings`` before and after it. These hashes are binary, which is half the size of
    hex. A node where a traversal step starts also holds the ``ancestor`` where the step ends, and the siblings on the
    ``path`` to it.
    """

    leaves: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        return cls(
            spark.read.parquet(f"{path}/leaves"), spark.read.parquet(f"{path}/nodes")
        )

    def write(self, path: str) -> None:
        """Write both tables as Parquet to a new directory."""
        self.nodes.write.parquet(f"{path}/nodes")
        self.leaves.write.parquet(f"{path}/leaves")

    def root(self) -> tuple[int, str | None]:
        """Return the root's node id and hash. The hash is None for an empty dataset."""
        return self.nodes.where("parent IS NULL").select(
            "node", _to_hex("hash")
        ).first() or (0, None)


def compute_leaf_hash(*fields: Column | str) -> Column:
    """Hash a row. Each field is encoded as '-' if it is null, otherwise as its byte length, ':' and its text."""
    string_cols = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = (
        coalesce(concat(octet_length(col).cast("string"), lit(":"), col), lit("-"))
        for col in string_cols
    )
    return sha2(concat(*length_prefixed), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_col: str = "doc_id",
    group_col: str = "lang",
    fanout: int = 2,
    passthrough_cols: Sequence[str] = (),
    levels_per_step: int = 4,
) -> Manifest:
    """Build a manifest with one leaf per row, the :func:`compute_leaf_hash` of its full ``fields``.

    Leaves retain the id, the group and ``passthrough_cols``. They are sorted by id and groups by their value, both
    ascending with nulls first. Ties on id are broken by hash, and duplicate rows are separate leaves. Every ``fanout``
    consecutive nodes get a parent, as does any remainder, even a single node, until only one node is left. An empty
    input produces no leaves and no nodes.

    Texts are read once and never shuffled. Ranking and hashing are distributed across all tasks for any group size.
    ``levels_per_step`` controls the number of steps in a leaf-to-root traversal and does not affect hashes or proofs.
    """
    if fanout < 2 or levels_per_step < 1:
        raise ValueError(
            "A parent has room for at least two children, and a step climbs at least one level"
        )
    row_struct = struct(*dict.fromkeys([id_col, group_col, *passthrough_cols]))
    hashed = docs.select(
        row_struct,
        struct(group_col, id_col),
        null_safe_key(group_col),
        compute_leaf_hash(*fields),
    )
    hashed = materialize(hashed.toDF("row", "place", "group", "leaf"))
    # Rows that tie on this sort key are identical in every hashed field.
    ranked = add_rank(hashed, struct("place", "leaf"), "rank").withColumn(
        "node", F.col("rank") * MAX_LEVELS
    )
    trees = materialize(
        ranked.groupBy("group").agg(
            F.min("rank").alias("tree"), count("*").alias("width")
        )
    )
    with_tree = lookup_join(ranked, trees, "group")
    leaf_nodes = with_tree.selectExpr(
        "*", "rank - tree AS position", "1L AS leaves", "unhex(leaf) AS hash"
    )
    lower_nodes, subroots = _build_trees(leaf_nodes, fanout, levels_per_step)

    ranked_subroots = add_rank(
        subroots.select("node", "leaves", "hash"), F.col("node"), "position"
    )
    upper_leaves = ranked_subroots.selectExpr(
        "*", "0L AS tree", f"{trees.count()}L AS width"
    )
    upper_nodes, root = _build_trees(upper_leaves, fanout, levels_per_step)

    leaves = lookup_join(
        ranked,
        materialize(trees.join(subroots, "tree").select("group", "hash")),
        "group",
    )
    nodes = lower_nodes.union(upper_nodes).union(root).select(*NODE_COLUMNS)
    return Manifest(
        unpack_rows(
            leaves, leaf=F.col("leaf"), subroot=_to_hex("hash"), node=F.col("node")
        ),
        nodes,
    )


def build_inclusion_proofs(
    manifest: Manifest, claims: DataFrame | None = None, claimed_col: str = "leaf"
) -> DataFrame:
    """Build and verify an inclusion proof for each row of ``claims``.

    ``claims`` must be distinct rows of the manifest's leaves, and defaults to all of them.

    Adds ``root``; ``proof``, the siblings ``before`` and ``after`` at each level from the leaf up; ``folded_root``, the
    root recomputed from the proof and the hash in ``claimed_col``; and ``verified``, whether the two roots match. A null
    claim gives a null ``folded_root`` and is not verified. In a single-row dataset the leaf is the root and its proof
    is empty.

    The links are partitioned once and cached, so each step shuffles only one hash per claim. Nodes near the root are
    hot join keys, so they are salted: each is replicated in proportion to its leaf count and each leaf joins one copy.
    """
    claims = manifest.leaves if claims is None else claims
    spark, (root_node, root_hash) = claims.sparkSession, manifest.root()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def num_copies(leaf_count_col: str) -> Column:
        return least(
            ceil(F.col(leaf_count_col) / LEAVES_PER_COPY),
            lit(COPIES_PER_TASK * num_partitions),
        )

    salted = manifest.nodes.where("path IS NOT NULL").select(
        *("node", "ancestor", "path"),
        explode(sequence(lit(0), num_copies("leaves") - 1)).alias("copy"),
        num_copies("ancestor_leaves").alias("ancestor_copies"),
    )
    links = (
        salted.repartition(num_partitions, "node", "copy")
        .sortWithinPartitions("node", "copy")
        .persist()
    )
    try:
        links.count()
        start_nodes = claims.select("node", unhex(claimed_col).alias("claimed"))
        # Spark uncaches a DataFrame that is passed directly to spark.sql, so pass a filtered one to keep the cache.
        steps = spark.sql(
            PROOF_PATH_SQL,
            {"root_node": root_node},
            claims=start_nodes,
            links=links.where("ancestor IS NOT NULL"),
        )
        # Each task holds at most one step per leaf, so partial aggregation before the shuffle would gain nothing.
        proof_paths = (
            steps.repartition("leaf_node")
            .groupBy("leaf_node")
            .agg(
                expr(
                    "flatten(sort_array(collect_list(struct(step, path))).path) AS proof"
                ),
                F.max("folded").alias("folded"),
            )
        )
        proofs = materialize(
            pack_rows(claims, leaf_node=F.col("node")).join(proof_paths, "leaf_node")
        )
    finally:
        links.unpersist()
    return unpack_rows(
        proofs,
        root=lit(root_hash).cast("string"),
        proof=F.col("proof"),
        folded_root=_to_hex("folded"),
        verified=coalesce(_to_hex("folded") == lit(root_hash), lit(False)),
    )


def audit_documents(
    manifest: Manifest,
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Compare a dataset with its manifest and return each id that is ``missing``, ``added`` or ``changed``.

    The rows of each id, including null, are compared as a multiset, so an extra duplicate counts as a change.
    """
    expected = manifest.leaves.select(
        F.col(id_col).alias("id"), "leaf", lit(1).alias("listed"), lit(0).alias("held")
    )
    combined = expected.union(
        docs.select(id_col, compute_leaf_hash(*fields), lit(0), lit(1))
    )
    hash_counts = combined.groupBy("id", "leaf").agg(
        F.sum("listed").alias("listed"), F.sum("held").alias("held")
    )
    finding_expr = """CASE WHEN sum(held) = 0 THEN 'missing' WHEN sum(listed) = 0 THEN 'added'
                      WHEN any(listed != held) THEN 'changed' END AS finding"""
    return (
        hash_counts.groupBy("id")
        .agg(expr(finding_expr))
        .where("finding IS NOT NULL")
        .toDF(id_col, "finding")
    )


def _build_trees(
    leaf_nodes: DataFrame, fanout: int, levels_per_step: int
) -> tuple[DataFrame, DataFrame]:
    """Build each ``tree`` from its ``width`` leaves, ordered by ``position``. Return the non-root nodes and the roots."""
    levels_per_tile = max(1, int(math.log(TILE_NODES, fanout)))
    schema = to_arrow_schema(StructType.fromDDL(TILE_SCHEMA))

    def build_tile(tile: pa.Table) -> pa.Table:
        levels = [tile.sort_by("position").to_pylist()]
        while len(levels) <= levels_per_tile and levels[-1][0]["width"] > 1:
            levels.append(
                [
                    _build_parent_node(levels[-1][i : i + fanout], fanout)
                    for i in range(0, len(levels[-1]), fanout)
                ]
            )
        for start in range(0, len(levels) - 1, levels_per_step):
            for i, node in enumerate(levels[start]):
                step_levels = levels[start : start + levels_per_step + 1]
                *path_nodes, ancestor = (
                    level[i // fanout**height]
                    for height, level in enumerate(step_levels)
                )
                node.update(
                    ancestor=ancestor["node"],
                    ancestor_leaves=ancestor["leaves"],
                    path=[n["siblings"] for n in path_nodes],
                )
        return pa.Table.from_pylist(
            [node for level in levels for node in level], schema
        )

    rounds = []
    frontier = leaf_nodes.select("tree", "position", "width", "node", "leaves", "hash")
    while not rounds or not frontier.isEmpty():
        tiles = frontier.groupBy(
            "tree", expr(f"position DIV {fanout**levels_per_tile}")
        )
        rounds.append(materialize(tiles.applyInArrow(build_tile, TILE_SCHEMA)))
        frontier = rounds[-1].where("parent IS NULL AND width > 1")
    nodes = reduce(DataFrame.union, rounds)
    return nodes.where("parent IS NOT NULL"), nodes.where("width = 1")


def _build_parent_node(children: list[dict], fanout: int) -> dict:
    """Return the parent of consecutive nodes, and set each child's ``parent`` and ``siblings`` in place."""
    first_child = children[0]
    hashes = [child["hash"] for child in children]
    parent_id = first_child["node"] + 1
    leaf_count = sum(child["leaves"] for child in children)
    for i, child in enumerate(children):
        child.update(
            parent=parent_id, siblings=(b"".join(hashes[:i]), b"".join(hashes[i + 1 :]))
        )
    return {
        "tree": first_child["tree"],
        "position": first_child["position"] // fanout,
        "width": -(-first_child["width"] // fanout),
        "node": parent_id,
        "leaves": leaf_count,
        "hash": hashlib.sha256(b"".join(hashes).hex().encode()).digest(),
    }


def _to_hex(col: Column | str) -> Column:
    return lower(F.hex(col))
