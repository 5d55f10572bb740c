"""Similarity digests from the quartiles of hashed byte triplets, based on Oliver, Cheng and Chen's TLSH (2013).

A digest is 134 hex digits: one byte for the length, one byte each for the ratios of the first and second quartiles to the
third, and two bits per bucket encoding how many of the three quartiles its count exceeds. It is not compatible with TLSH.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from buzzledger.llm.arrays import to_byte_buffer, splitmix64
from buzzledger.llm.frames import (
    add_struct_fields,
    make_sliced_arrow_udf,
    to_struct_array,
    to_valid_utf8,
)

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
WINDOW = 5
# Each byte starts six triplets. These are the offsets of their second and third bytes.
TRIPLETS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))
HEADER_BYTES = 3
DIGEST_BYTES = HEADER_BYTES + BUCKETS // 4
LENGTH_STEPS_PER_DOUBLING = 8
# Weights of the bucket, length and quartile ratio terms in the distance.
BUCKET_SHARE = 0.875
LENGTH_SHARE = 0.09375
RATIO_SHARE = 0.03125
MAX_LENGTH_DIFFERENCE = 4 * LENGTH_STEPS_PER_DOUBLING
SLICE_BYTES = 1 << 17


def add_digests(
    docs: DataFrame, text_col: str = "text", digest_col: str = "fingerprint"
) -> DataFrame:
    """Add the digest of each full text as ``digest_col``, without a shuffle.

    There is no minimum text length, and equal texts have equal digests. A null or empty text has an all-zero digest.
    """

    def digest_batch(texts: pa.Array) -> pa.StructArray:
        return to_struct_array({digest_col: compute_batch_digests(texts)})

    return add_struct_fields(
        docs,
        make_sliced_arrow_udf(digest_batch, f"`{digest_col}` string", SLICE_BYTES)(
            to_valid_utf8(text_col)
        ),
    )


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 (equal) to at most 1, or null if either is null or malformed.

    The main term is the distance between the bucket codes, normalized by the larger code of each bucket, so buckets that
    are empty in two short texts do not make them look similar. The length term saturates at a length ratio of 16.
    """
    return arrow_udf(difference_batch, "double")(left, right)


def compute_batch_digests(texts: pa.Array) -> pa.Array:
    counts = _compute_bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2, dtype=np.uint8)
    log_length = np.ceil(
        LENGTH_STEPS_PER_DOUBLING * np.log2(pc.binary_length(texts).to_numpy() + 1.0)
    )
    ratios = 255 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    body = (
        codes[:, 0::4] << 6 | codes[:, 1::4] << 4 | codes[:, 2::4] << 2 | codes[:, 3::4]
    )
    digests = np.column_stack(
        [log_length.astype(np.uint8), ratios.astype(np.uint8), body]
    )
    return pa.array([digest.tobytes().hex() for digest in digests], pa.string())


def _compute_bucket_counts(texts: pa.Array) -> np.ndarray:
    # Padding lets the last bytes of a text start triplets too. Triplets that start in the padding go to a discarded row.
    padding, separator = (
        pa.scalar(value, pa.large_binary()) for value in (b"\xff" * (WINDOW - 1), b"")
    )
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), padding, separator)
    )
    row_starts = np.repeat(
        np.arange(len(texts), dtype=np.uint32) * BUCKETS, np.diff(offsets)
    )
    row_starts[offsets[1:, None] - np.arange(1, WINDOW)] = len(texts) * BUCKETS
    multipliers = splitmix64(np.arange(len(TRIPLETS))).astype(np.uint32) | 1

    counts = np.zeros((len(texts) + 1) * BUCKETS, np.int64)
    for start in range(0, len(data) - WINDOW + 1, SLICE_BYTES):
        chunk = data[start : start + SLICE_BYTES + WINDOW - 1].astype(np.uint32)
        size = len(chunk) - WINDOW + 1
        leading, middle = chunk[:size] << 16, chunk << 8
        for (second, third), multiplier in zip(TRIPLETS, multipliers):
            hashes = (
                leading | middle[second : second + size] | chunk[third : third + size]
            ) * multiplier
            counts += np.bincount(
                row_starts[start : start + size] | hashes >> 32 - BUCKET_BITS,
                minlength=len(counts),
            )
    return counts.reshape(-1, BUCKETS)[:-1]


def difference_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    (left_valid, left_header, left_codes), (right_valid, right_header, right_codes) = (
        _parse_digests(left),
        _parse_digests(right),
    )
    max_code_sum = np.maximum(left_codes, right_codes).sum(axis=1)
    bucket_distance = np.abs(left_codes - right_codes).sum(axis=1) / np.maximum(
        max_code_sum, 1
    )
    header_diff = np.abs(left_header - right_header)
    length_distance = np.minimum(header_diff[:, 0] / MAX_LENGTH_DIFFERENCE, 1)
    ratio_distance = header_diff[:, 1:].mean(axis=1) / 255
    distance = (
        BUCKET_SHARE * bucket_distance
        + LENGTH_SHARE * length_distance
        + RATIO_SHARE * ratio_distance
    )
    return pa.array(distance, mask=~(left_valid & right_valid))


def _parse_digests(digests: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    is_valid = pc.match_substring_regex(
        digests, f"^[0-9a-f]{{{2 * DIGEST_BYTES}}}$"
    ).fill_null(False)
    hex_digits = "".join(pc.if_else(is_valid, digests, "00" * DIGEST_BYTES).to_pylist())
    raw = (
        np.frombuffer(bytes.fromhex(hex_digits), np.uint8)
        .reshape(-1, DIGEST_BYTES)
        .astype(np.int16)
    )
    codes = np.concatenate(
        [raw[:, HEADER_BYTES:] >> shift & 3 for shift in (6, 4, 2, 0)], axis=1
    )
    return is_valid.to_numpy(zero_copy_only=False), raw[:, :HEADER_BYTES], codes
