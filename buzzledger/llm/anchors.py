"""Link 64-bit fingerprints within a small Hamming distance, using the anchor-point method of Afrati et al. (ICDT 2014).

The anchors are the codewords of a covering code. Each fingerprint has a home anchor within the covering radius, and is
also replicated as a guest to every anchor within that radius plus the distance threshold. All fingerprints within the
threshold of a given fingerprint are therefore present at its home anchor.

A single code over all 64 bits would need about 10,000 replicas per fingerprint for a threshold of 3. However, two
fingerprints within distance d are within d // 2 in at least one half. So 31 bits of each half are covered by the
perfect Hamming code, which has radius 1 and 2 ** 26 codewords. For a threshold of 3, this gives 16 anchors per half.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, from_json, lit, pmod, posexplode

from buzzledger.llm.arrays import iter_slices_by_size, concat_ranges
from buzzledger.operators.skew import fits_broadcast, lookup_join
from buzzledger.sources.tables import materialize

CODE_BITS = 31
CHECK_BITS = 5
COVERING_RADIUS = 1
# Above this threshold, each fingerprint would have over 10,000 replicas.
MAX_DISTANCE = 7
# Expected number of sampled fingerprints for a tile-sized anchor when estimating skew.
SAMPLES_PER_TILE = 256
PAIRS_PER_STEP = 1 << 19


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int = 16384
) -> DataFrame:
    """Return edges ``high`` > ``low`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints_df`` must have distinct ``fingerprint`` values, and is scanned twice. Comparisons at a skewed anchor
    are split into independent tiles of about ``tile_rows`` by ``tile_rows``, so no pair is skipped and no task holds an
    entire cluster. Each task emits only a spanning forest of the pairs it finds.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits")
    sample_factor = max(tile_rows // SAMPLES_PER_TILE, 1)
    sample_df = replicate_to_anchors(
        fingerprints_df.filter(pmod(F.hash("fingerprint"), lit(sample_factor)) == 0),
        max_distance,
    )
    split_counts_df = sample_df.groupBy("anchor").agg(
        expr(
            f"greatest(int(ceil(count_if(is_home) * {sample_factor} / {tile_rows})), 1) AS home_parts"
        ),
        expr(
            f"int(ceil(count_if(NOT is_home) * {sample_factor} / {tile_rows})) AS guest_parts"
        ),
    )
    skewed_anchors_df = materialize(split_counts_df.filter("guest_parts > 1"))

    replicas_df = replicate_to_anchors(fingerprints_df, max_distance)
    if fits_broadcast(skewed_anchors_df):
        replicas_df = replicas_df.join(broadcast(skewed_anchors_df), "anchor", "left")
    else:
        replicas_df = lookup_join(replicas_df, skewed_anchors_df, "anchor", "left")
    # In each anchor's tile grid, replicate a home fingerprint across one row and a guest across one column.
    exploded_df = replicas_df.fillna(1, ["home_parts", "guest_parts"]).selectExpr(
        "*", "explode(sequence(0, if(is_home, guest_parts, home_parts) - 1)) AS across"
    )
    salt_expr = "pmod(xxhash64(fingerprint), if(is_home, home_parts, guest_parts))"
    tile_expr = f"int(if(is_home, {salt_expr} * guest_parts + across, across * guest_parts + {salt_expr})) AS tile"
    tiled_df = exploded_df.selectExpr(
        "anchor", tile_expr, "is_home", "fingerprint"
    ).repartition("anchor", "tile")
    return tiled_df.sortWithinPartitions("anchor", "tile", "fingerprint").mapInArrow(
        lambda batches: _compare_fingerprints(batches, max_distance),
        "high long, low long",
    )


def replicate_to_anchors(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Emit each ``fingerprint`` once per half with ``is_home`` set, and as a guest of every ``anchor`` in range.

    The home anchor also receives a guest replica. A word's syndrome is the XOR of the 1-based positions of its set
    bits, and codewords have syndrome 0. The anchors in range are therefore found by applying each low-weight flip mask
    that has the same syndrome as the word.
    """
    bit_positions = range(1, CODE_BITS + 1)
    masks_by_syndrome: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for num_flips in range(COVERING_RADIUS + max_distance // 2 + 1):
        for flipped in combinations(bit_positions, num_flips):
            masks_by_syndrome[reduce(xor, flipped, 0)].append(
                sum(1 << pos - 1 for pos in flipped)
            )
    # The lowest-weight mask gives the home anchor. Prepend it again to produce the home replica.
    mask_table = from_json(
        lit(str([[masks[0], *masks] for masks in masks_by_syndrome])),
        "array<array<bigint>>",
    )

    halves_df = fingerprints_df.selectExpr(
        "fingerprint", "explode(array(0L, 1L)) AS half"
    ).selectExpr(
        "*", f"shiftright(fingerprint, int(32 * half)) & {(1 << CODE_BITS) - 1} AS word"
    )
    parity_masks = [
        sum(1 << pos - 1 for pos in bit_positions if pos >> bit & 1)
        for bit in range(CHECK_BITS)
    ]
    syndrome = expr(
        " | ".join(
            f"shiftleft(bit_count(word & {mask}) & 1, {bit})"
            for bit, mask in enumerate(parity_masks)
        )
    )
    flipped = halves_df.select(
        "*", posexplode(mask_table[syndrome]).alias("number", "flip")
    )
    anchor_expr = f"shiftleft(half, {CODE_BITS}) | (word ^ flip) AS anchor"
    return flipped.selectExpr(anchor_expr, "number = 0 AS is_home", "fingerprint")


def _compare_fingerprints(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for tile_ids, is_home, fingerprints in _iter_complete_tiles(batches):
        unique_values, node_ids = np.unique(fingerprints, return_inverse=True)
        home_rows = np.flatnonzero(is_home)
        guest_rows = np.flatnonzero(~is_home)
        # Matching fingerprints are guests at each other's home anchor, so only later guests need to be compared.
        first_guest = np.searchsorted(guest_rows, home_rows)
        pair_counts = (
            np.searchsorted(tile_ids[guest_rows], tile_ids[home_rows], "right")
            - first_guest
        )
        roots = np.arange(len(unique_values))
        for chunk in iter_slices_by_size(pair_counts, PAIRS_PER_STEP):
            left = np.repeat(home_rows[chunk], pair_counts[chunk])
            right = guest_rows[concat_ranges(first_guest[chunk], pair_counts[chunk])]
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_sets(
                roots, node_ids[left[is_match]], node_ids[right[is_match]]
            )
        has_parent = roots != np.arange(len(unique_values))
        yield pa.record_batch(
            {"high": unique_values[has_parent], "low": unique_values[roots[has_parent]]}
        )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Re-chunk sorted batches on tile boundaries, assigning sequential tile ids within each chunk."""
    carryover = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        anchors, tiles, is_home, fingerprints = columns = (
            list(map(np.append, carryover, columns)) if carryover else columns
        )
        tile_ids = np.cumsum(
            np.append(False, (anchors[1:] != anchors[:-1]) | (tiles[1:] != tiles[:-1]))
        )
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        carryover = [column[last_tile_start:] for column in columns]
        yield tile_ids[:last_tile_start], is_home[:last_tile_start], fingerprints[
            :last_tile_start
        ]
    if carryover:
        yield np.zeros(len(carryover[0]), np.int64), carryover[2], carryover[3]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on pairs of nodes. On input and output, ``roots`` maps each node to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
