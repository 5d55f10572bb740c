"""Build the trie for one shard of conversations from padded matrices of turn ids.

Each matrix has one row per depth and one column per conversation. After the columns are sorted, the conversations that
share a node are contiguous, and a new node starts wherever the value changes in that row or any row above it.
``reduceat`` over those start indices then aggregates the nodes at all depths at once.

Depths are processed in bands that double in height, each containing only the conversations long enough to reach it.
This avoids padding every conversation to the length of the longest.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buzzledger.llm.arrays import lengths_to_offsets

FIRST_BAND, DEEPEST_BAND = 16, 4096
PADDING = -1


class Paths(NamedTuple):
    """The flattened turns of all conversations, each prefixed with a root turn. ``codes`` preserve turn id order."""

    conv_ids: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    turn_ids: pa.Array
    words: np.ndarray

    @classmethod
    def of(cls, shard: pa.Table) -> "Paths":
        turn_lists = shard["turns"].combine_chunks()
        lengths = pc.list_value_length(turn_lists).to_numpy()
        turns = turn_lists.flatten()
        indices = np.insert(np.arange(len(turns)), lengths_to_offsets(lengths)[:-1], -1)
        turn_ids, word_counts = turns.take(
            pa.array(indices, mask=indices < 0)
        ).flatten()
        codes = pc.rank(turn_ids, tiebreaker="dense").to_numpy().astype(np.int64)
        return cls(
            shard["conv_id"].to_numpy(),
            lengths_to_offsets(lengths + 1),
            codes,
            turn_ids,
            word_counts.fill_null(0).to_numpy(),
        )

    def places(self, conv_idx: int) -> slice:
        return slice(self.offsets[conv_idx], self.offsets[conv_idx + 1])


class DepthBand(NamedTuple):
    """The sorted matrix for a range of depths, with one column per conversation in ``members``.

    ``heads`` holds the start index of each segment of the flattened matrix. A segment is either a node or padding.
    """

    members: np.ndarray
    height: int
    heads: np.ndarray
    is_node: np.ndarray
    nodes: slice

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-cell or per-conversation values by node."""
        flat_values = np.broadcast_to(values, (self.height, len(self.members))).ravel()
        return ufunc.reduceat(flat_values, self.heads)[self.is_node]


def shard_nodes(shard: pa.Table) -> pa.Table:
    """Build the trie of a shard's ``conv_id`` and ``turns``, and return one row per node.

    The shard also includes the last conversation of the previous shard, flagged ``is_visitor``. Adjacent tries overlap
    in exactly that path, so excluding it from the counts here makes all node metrics additive across shards. Nodes
    that other shards may share, those on the overlap path or the last path, get a ``key`` that is stable across shards.
    """
    paths = Paths.of(shard)
    is_overlap = shard["is_visitor"].to_numpy()
    turn_to_node = np.empty(len(paths.codes), np.int64)
    bands = list(_iter_sorted_bands(paths, turn_to_node))
    n_nodes = bands[-1].nodes.stop

    def aggregate_by_node(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [band.reduce(ufunc, values[band.members]) for band in bands]
        )

    node_to_turn = np.empty(n_nodes, np.int64)
    node_to_turn[turn_to_node] = np.arange(len(turn_to_node))
    depth = (
        node_to_turn
        - paths.offsets[np.searchsorted(paths.offsets, node_to_turn, "right") - 1]
    )
    parent = pa.array(turn_to_node[node_to_turn - 1], mask=depth == 0)
    conv_id = pa.array(aggregate_by_node(np.minimum, paths.conv_ids))
    conv_counts = aggregate_by_node(np.add, np.ones_like(paths.conv_ids))
    overlap_counts = aggregate_by_node(np.add, is_overlap.astype(np.int64))
    parent_ids = parent.drop_null().to_numpy()
    last_conv_idx = max(
        range(len(is_overlap)),
        key=lambda conv_idx: paths.codes[paths.places(conv_idx)].tolist(),
    )
    key = _compute_path_digests(
        paths, [*np.flatnonzero(is_overlap), last_conv_idx], turn_to_node, n_nodes
    )
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], n_nodes),
            "key": key,
            "parent_key": key.take(parent),
            "conv_id": conv_id,
            "depth": depth,
            "parent_conv_id": conv_id.take(parent),
            "n_convs": conv_counts - overlap_counts,
            "n_children": np.bincount(
                parent_ids[overlap_counts[depth > 0] == 0], minlength=n_nodes
            ),
            "n_leaves": _compute_subtree_sums(
                bands, np.bincount(parent_ids, minlength=n_nodes) == 0
            )
            - overlap_counts,
            "saved_tokens": _compute_subtree_sums(
                bands, (conv_counts - 1) * paths.words[node_to_turn]
            ),
            "ends": _join_ids_by_node(
                paths.conv_ids[~is_overlap],
                turn_to_node[paths.offsets[1:] - 1][~is_overlap],
                n_nodes,
            ),
            "turn_id": paths.turn_ids.take(node_to_turn),
        }
    )


def _iter_sorted_bands(paths: Paths, turn_to_node: np.ndarray) -> Iterator[DepthBand]:
    """Yield the bands from the root down, numbering nodes in depth order and filling ``turn_to_node`` in place."""
    members = np.arange(len(paths.conv_ids))
    parents = np.zeros(len(paths.conv_ids), np.int64)
    lengths = np.diff(paths.offsets)
    depth = 0
    n_nodes = 0
    while len(members):
        height = min(max(depth, FIRST_BAND), DEEPEST_BAND, lengths.max() - depth)
        indices = paths.offsets[members] + np.arange(depth, depth + height)[:, None]
        codes = np.where(
            indices < paths.offsets[members + 1],
            paths.codes.take(indices, mode="clip"),
            PADDING,
        )
        # Prepend a row of parent node ids, which identify the whole prefix above this band.
        matrix = np.vstack([parents, codes])
        order = np.lexsort(matrix[::-1])
        members = members[order]
        indices = indices[:, order]
        is_turn = codes[:, order] != PADDING
        is_start = np.logical_or.accumulate(
            np.diff(matrix[:, order], prepend=PADDING - 1) != 0
        )[1:]

        nodes = n_nodes - 1 + np.cumsum(is_start & is_turn).reshape(is_start.shape)
        turn_to_node[indices[is_turn]] = nodes[is_turn]
        starts = np.flatnonzero(is_start)
        yield DepthBand(
            members,
            height,
            starts,
            is_turn.ravel()[starts],
            slice(n_nodes, nodes[-1, -1] + 1),
        )
        depth, n_nodes = depth + height, nodes[-1, -1] + 1
        members, parents = (
            members[lengths[members] > depth],
            nodes[-1, lengths[members] > depth],
        )


def _compute_subtree_sums(bands: list[DepthBand], values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node's subtree.

    Each node's value is stored in its first cell, so its subtree sum is the total of all cells in and below its segment.
    """
    sums = np.empty(len(values), np.int64)
    carry = np.zeros(len(bands[0].members), np.int64)
    for band in reversed(bands):
        cells = np.zeros((band.height, len(band.members)), np.int64)
        cells.flat[band.heads[band.is_node]] = values[band.nodes]
        cells = cells[::-1].cumsum(axis=0)[::-1] + carry[band.members]
        sums[band.nodes], carry[band.members] = band.reduce(np.add, cells), cells[0]
    return sums


def _compute_path_digests(
    paths: Paths, conv_indices: list[int], turn_to_node: np.ndarray, n_nodes: int
) -> pa.Array:
    """Return the SHA-256 of the turn id prefix of each node on the given conversations' paths; null for other nodes."""
    keys = np.full(n_nodes, None, object)
    for turn_slice in map(paths.places, conv_indices):
        hasher = hashlib.sha256()
        for node, turn_id in zip(
            turn_to_node[turn_slice], paths.turn_ids[turn_slice].to_pylist()
        ):
            hasher.update(turn_id or b"")
            keys[node] = hasher.digest()
    return pa.array(keys, pa.binary())


def _join_ids_by_node(
    conv_ids: np.ndarray, nodes: np.ndarray, n_nodes: int
) -> pa.Array:
    """Group conversation ids by node, returning one comma-separated string of ascending ids per node."""
    sorted_ids = pa.array(conv_ids[np.lexsort((conv_ids, nodes))]).cast(pa.string())
    return pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(nodes, minlength=n_nodes)), sorted_ids
        ),
        ",",
    )
