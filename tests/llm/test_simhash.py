import random
from collections import defaultdict
from functools import reduce
from operator import xor

import pyarrow as pa
import pytest

from buzzledger.llm.anchors import link_fingerprints, replicate_to_anchors
from buzzledger.operators.graphs import connected_components_by_joins
from tests.helpers import as_tuples, assert_same_rows, settings
from tests.llm import brute_force


def generate_fingerprints() -> list[int]:
    """Return signed 64-bit fingerprints: chains that flip up to five bits per step, and a dense cluster around 0."""
    rng, fingerprints = random.Random(5), set()
    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(31, 64), rng.randint(0, 4)))
        for _ in range(400)
    }
    return [
        fingerprint - 2**64 * (fingerprint >= 2**63) for fingerprint in fingerprints
    ]


def assert_components_are_exact(spark, max_distance: int, tile_rows: int) -> None:
    fingerprints = generate_fingerprints()
    edges_df = link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        max_distance,
        tile_rows,
    )
    components = brute_force.find_connected_components(fingerprints, max_distance)
    assert_same_rows(
        connected_components_by_joins(edges_df),
        [
            (x, min(component))
            for component in components
            for x in component
            if x != min(component)
        ],
    )


@pytest.mark.parametrize("name", [0, 1, 3, 4])
def test_components_match_brute_force_at_each_distance(spark, side_by_side, name):
    side_by_side(
        lambda distance: assert_components_are_exact(spark, distance, tile_rows=16384)
    )


def test_components_match_brute_force_with_small_tiles_and_batches(spark, tight_limits):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        assert_components_are_exact(spark, 3, tile_rows=40)


def test_anchors_are_codewords_within_radius_plus_threshold(spark):
    replicas = defaultdict(list)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": generate_fingerprints()})
    )
    for anchor, is_home, fingerprint in as_tuples(
        replicate_to_anchors(fingerprints_df, 3)
    ):
        half, codeword = divmod(anchor, 2**31)
        assert (
            reduce(
                xor,
                (bit_pos for bit_pos in range(1, 32) if codeword >> bit_pos - 1 & 1),
                0,
            )
            == 0
        )
        replicas[fingerprint, half].append(
            (((fingerprint >> 32 * half) % 2**31 ^ codeword).bit_count(), is_home)
        )
    expected_at_codeword = [(0, False), (0, True)]
    expected_one_bit_away = [(1, False), (1, True), *[(2, False)] * 15]
    assert all(
        sorted(actual) in (expected_at_codeword, expected_one_bit_away)
        for actual in replicas.values()
    )
