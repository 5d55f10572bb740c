"""Byte-level BPE encoding and decoding, implemented as binary tree reductions.

Encodings form a monoid: combining the encodings of two adjacent spans gives the encoding of the whole span. Each text
is pre-tokenized and recursively split into small leaves, whose encodings are then combined bottom-up. All nodes at the
same height, across all texts in a batch, are processed in one vectorized step.

To combine two halves, a token-aligned window around their boundary is re-encoded. The window doubles until each end
either reaches the edge of the pre-token or node, or keeps its outermost token. At that point no token outside the
window can change, because a token sequence is the encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes: the first merge to cross a token boundary would also occur between those two tokens in
isolation. After combining, every adjacent pair is also adjacent in the encoding of either the window or one half.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from buzzledger.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    decode_code_points,
    enumerate_segments,
    lengths_to_offsets,
    iter_slices_by_size,
    concat_ranges,
)
from buzzledger.llm.bpe_vocabulary import TOKEN_CONTINUATION, Vocabulary
from buzzledger.llm.frames import (
    add_struct_fields,
    make_sliced_arrow_udf,
    to_struct_array,
    to_valid_utf8,
)

SLICE_BYTES = 1 << 20
SLICE_TOKENS = 1 << 19


def encode_texts(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    leaf_bytes: int = 128,
    verify: bool = False,
) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of each full text. Does not require a shuffle.

    Each pre-token is encoded independently, and special tokens are treated as plain text. Null or empty text produces
    no tokens. ``leaf_bytes`` affects the shape of the tree but never the result. If ``verify`` is set, the same task
    decodes the ids and adds ``round_trips``, which indicates whether the decoded text matches the input.
    """
    if leaf_bytes < 1:
        raise ValueError("A leaf has at least one byte")

    def encode(texts: pa.Array) -> pa.StructArray:
        fields = {"token_ids": encode_batch(texts, vocabulary, leaf_bytes)}
        if verify:
            fields["round_trips"] = pc.equal(
                decode_batch(fields["token_ids"], vocabulary.tokens), texts
            )
        return to_struct_array(fields)

    return_type = "token_ids array<int>" + (", round_trips boolean" if verify else "")
    return add_struct_fields(
        docs_df,
        make_sliced_arrow_udf(encode, return_type, SLICE_BYTES)(
            to_valid_utf8(text_col)
        ),
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the bytes for each list of token ids. It is binary because a list may end mid-character.

    A null or empty list decodes to empty bytes. A list containing a null or out-of-vocabulary id decodes to null.
    """
    tokens = vocabulary.tokens

    def decode(id_lists: pa.Array) -> pa.StructArray:
        return to_struct_array({"decoded": decode_batch(id_lists, tokens)})

    ids = coalesce(col(ids_col), array().cast("array<int>"))
    return add_struct_fields(
        df, make_sliced_arrow_udf(decode, "decoded binary", SLICE_TOKENS)(ids)
    )


def encode_batch(
    texts: pa.Array, vocabulary: Vocabulary, leaf_bytes: int
) -> pa.ListArray:
    """Encode each text to token ids. A node's left subtree has the largest power of two of leaves below its total."""
    data, offsets = to_byte_buffer(texts)
    pretoken_offsets = _find_pretoken_offsets(data, offsets, vocabulary)
    text_indices, leaf_indices = enumerate_segments(-(-np.diff(offsets) // leaf_bytes))
    boundaries = offsets[text_indices] + leaf_indices * leaf_bytes
    next_pretoken = np.searchsorted(pretoken_offsets, boundaries)
    # No re-encoding is needed where a leaf boundary coincides with the start of a pre-token.
    splits_pretoken = pretoken_offsets[next_pretoken] != boundaries
    boundaries = boundaries[splits_pretoken]
    next_pretoken = next_pretoken[splits_pretoken]
    leaf_indices = leaf_indices[splits_pretoken]

    encoding = _encode_leaves(
        vocabulary, data, np.insert(pretoken_offsets, next_pretoken, boundaries)
    )
    half_sizes = (leaf_indices & -leaf_indices) * leaf_bytes
    for half_size in np.unique(half_sizes):
        mid = boundaries[half_sizes == half_size]
        pretoken_idx = next_pretoken[half_sizes == half_size]
        low = np.maximum(pretoken_offsets[pretoken_idx - 1], mid - half_size)
        high = np.minimum(pretoken_offsets[pretoken_idx], mid + half_size)
        _merge_halves(vocabulary, data, encoding, low, mid, high)

    _apply_unmergeable_tokens(vocabulary, data, pretoken_offsets, encoding)
    token_starts = np.flatnonzero(encoding[:-1] != TOKEN_CONTINUATION)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_starts, offsets), encoding[token_starts]
    )


def _find_pretoken_offsets(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    is_char_start = data & 0xC0 != 0x80
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_pretoken_start = is_text_start.copy()
    is_pretoken_start[:-1][is_char_start] = vocabulary.piece_starts(
        decode_code_points(data), is_text_start[:-1][is_char_start]
    )
    return np.flatnonzero(is_pretoken_start)


def _encode_leaves(
    vocabulary: Vocabulary, data: np.ndarray, split_offsets: np.ndarray
) -> np.ndarray:
    """Encode each span between consecutive offsets independently. The end of the data counts as a token start."""
    encoding = np.zeros(len(data) + 1, np.int32)
    for chunk in iter_slices_by_size(np.diff(split_offsets), SLICE_BYTES):
        chunk_offsets = split_offsets[chunk.start : chunk.stop + 1]
        encoding[chunk_offsets[0] : chunk_offsets[-1]] = vocabulary.merge(
            from_byte_buffer(data, chunk_offsets)
        )
    return encoding


def _merge_halves(
    vocabulary: Vocabulary,
    data: np.ndarray,
    encoding: np.ndarray,
    low: np.ndarray,
    mid: np.ndarray,
    high: np.ndarray,
) -> None:
    """Combine the encodings of ``low:mid`` and ``mid:high`` into that of ``low:high``, in place and for many nodes."""
    radius = 8
    while len(mid):
        start = _find_token_start(encoding, np.maximum(mid - radius, low), -1)
        end = _find_token_start(encoding, np.minimum(mid + radius, high), 1)
        last_token_start = _find_token_start(encoding, end - 1, -1)
        positions = concat_ranges(start, end - start)
        offsets = lengths_to_offsets(end - start)
        window = vocabulary.merge(from_byte_buffer(data[positions], offsets))
        is_left_stable = (start == low) | (window[offsets[:-1]] == encoding[start])
        is_right_stable = (end == high) | (
            window[offsets[:-1] + last_token_start - start]
            == encoding[last_token_start]
        )
        is_stable = is_left_stable & is_right_stable
        update_mask = np.repeat(is_stable, end - start)
        encoding[positions[update_mask]] = window[update_mask]
        low = low[~is_stable]
        mid = mid[~is_stable]
        high = high[~is_stable]
        radius = 2 * radius


def _find_token_start(
    encoding: np.ndarray, positions: np.ndarray, direction: int
) -> np.ndarray:
    """Return the nearest token start to each position, scanning in ``direction`` (1 or -1)."""
    while (is_continuation := encoding[positions] == TOKEN_CONTINUATION).any():
        positions = positions + direction * is_continuation
    return positions


def _apply_unmergeable_tokens(
    vocabulary: Vocabulary,
    data: np.ndarray,
    pretoken_offsets: np.ndarray,
    encoding: np.ndarray,
) -> None:
    if len(ids := vocabulary.unmergeable_ids):
        match_indices = (
            pc.index_in(
                from_byte_buffer(data, pretoken_offsets), vocabulary.tokens.take(ids)
            )
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(match_indices >= 0)
        encoding[
            concat_ranges(pretoken_offsets[matched], np.diff(pretoken_offsets)[matched])
        ] = TOKEN_CONTINUATION
        encoding[pretoken_offsets[matched]] = ids[match_indices[matched]]


def decode_batch(
    id_lists: pa.Array, tokens: pa.Array, leaf_tokens: int = 64
) -> pa.Array:
    """Decode each list of ids to bytes by concatenating tokens into leaves, then reducing adjacent nodes pairwise."""
    ids = id_lists.flatten()
    is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    nodes = tokens.take(pc.if_else(is_in_range, ids, None))
    node_counts = pc.list_value_length(id_lists).to_numpy()
    fan_in = leaf_tokens
    while (node_counts != 1).any():
        parent_counts = np.maximum(-(-node_counts // fan_in), 1)
        row_indices, parent_indices = enumerate_segments(parent_counts)
        children = pa.ListArray.from_arrays(
            np.append(
                lengths_to_offsets(node_counts)[row_indices] + parent_indices * fan_in,
                len(nodes),
            ),
            nodes,
        )
        nodes = pc.binary_join(children, pa.scalar(b"", nodes.type))
        node_counts = parent_counts
        fan_in = 2
    return nodes.cast(pa.binary())
