"""BPE encoding and decoding with the ordered merges of a ``tokenizer.json``, using contiguous rank arrays.

Each word is stored as an array of token boundaries and a parallel array with the rank of the merge that would remove
each boundary. A merge step finds the lowest rank, deletes that boundary and recomputes the two adjacent ranks. Words
with the same number of remaining tokens are stacked into one matrix, so each step is vectorized over the whole batch.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8, struct

from buzzledger.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    decode_code_points,
    lengths_to_offsets,
    concat_ranges,
)
from buzzledger.llm.bpe_vocabulary import Vocabulary
from buzzledger.llm.frames import (
    add_struct_fields,
    make_sliced_arrow_udf,
    to_valid_utf8,
)

SLICE_BYTES = 1 << 20
SLICE_TOKENS = 1 << 19
# Scanning and compacting a word's arrays on every merge is quadratic in the word length.
SHORT_WORD_BYTES = 128
NO_RANK = (1 << 31) - 1
# Sentinel in per-byte arrays for positions where no token starts.
MERGED_MARKER = -1
# Bytes that a byte-level tokenizer file stores as themselves. The rest map to characters starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class MergeTokenizer:
    """Byte-level BPE tokenizer defined by an ordered list of merges.

    The merge with rank r combines the two ids packed in ``pairs[r]`` into ``merged_ids[r]``. ``tokens[id]`` holds a
    token's bytes. ``added`` tokens are matched before pre-tokenization, and ``splitter`` finds the word boundaries.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray
    added: dict[bytes, int]
    splitter: Vocabulary

    @classmethod
    def read(cls, path: str, special_tokens: bool = True) -> "MergeTokenizer":
        """Load a tokenizer file on the driver; executors do not need access to it.

        If ``special_tokens`` is false, special tokens are encoded as ordinary text.
        """
        with open(path, encoding="utf-8") as file:
            return cls.from_description(json.load(file), special_tokens)

    @classmethod
    def from_description(
        cls, config: dict, special_tokens: bool = True
    ) -> "MergeTokenizer":
        """Build a tokenizer from a parsed ``tokenizer.json``, ignoring its truncation and padding settings.

        Raises ``ValueError`` for anything other than plain byte-level BPE.
        """
        _validate_tokenizer(config)
        vocab = config["model"]["vocab"]
        added = config.get("added_tokens", [])
        unprintable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
            chr(256 + n): b for n, b in enumerate(unprintable)
        }
        if not char_to_byte.keys() <= vocab.keys():
            raise ValueError("A byte-level vocabulary must hold all 256 bytes")

        def to_bytes(token: str) -> bytes:
            return (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )

        id_to_token = {i: token for token, i in vocab.items()} | {
            token["id"]: token["content"] for token in added
        }
        raw_merges = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in config["model"]["merges"]
        ]
        # Deduplicate merges, keeping the last occurrence of each pair.
        merges = list(dict.fromkeys(reversed(raw_merges)))[::-1]
        return cls(
            tokens=pa.array(
                [to_bytes(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)],
                pa.large_binary(),
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pairs=np.array(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            added={
                token["content"].encode(): token["id"]
                for token in added
                if special_tokens or not token["special"]
            },
            splitter=Vocabulary.from_ranks(
                {bytes([byte]): byte for byte in range(256)}
            ),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts to token ids. Each distinct word in the batch is encoded only once."""
        data, offsets = to_byte_buffer(texts)
        starts = self._word_starts(data, offsets)
        words = from_byte_buffer(data, np.append(starts, len(data))).dictionary_encode()
        ids, id_offsets = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        counts = np.diff(id_offsets)[codes]
        text_offsets = lengths_to_offsets(counts)[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(
            text_offsets, ids[concat_ranges(id_offsets[codes], counts)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode non-null lists of token ids to bytes, skipping null and unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, offsets = to_byte_buffer(
            self.tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens))))
        )
        return from_byte_buffer(
            data, offsets[lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())]
        ).cast(pa.binary())

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return word start offsets. An added token is one word, and the segments around it are split independently."""
        spans = []
        if self.added:
            find_added = re.compile(
                b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            ).finditer
            spans = [
                m.span()
                for start, end in pairwise(offsets.tolist())
                for m in find_added(data.data, start, end)
            ]
        span_bounds = np.array(spans, np.int64).ravel()
        is_segment_start = np.zeros(len(data) + 1, bool)
        is_segment_start[offsets] = is_segment_start[span_bounds] = True
        is_char_start = data & 0xC0 != 0x80
        is_word_start = np.zeros(len(data), bool)
        is_word_start[is_char_start] = self.splitter.piece_starts(
            decode_code_points(data), is_segment_start[:-1][is_char_start]
        )
        is_word_start[
            concat_ranges(
                span_bounds[::2] + 1, span_bounds[1::2] - span_bounds[::2] - 1
            )
        ] = False
        return np.flatnonzero(is_word_start)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's offset into that array."""
        data, offsets = to_byte_buffer(words)
        ids = self.byte_ids[data]
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        added_indices = (
            pc.index_in(words, pa.array(list(self.added), words.type))
            .fill_null(-1)
            .to_numpy()
        )
        is_added = added_indices >= 0
        ids[concat_ranges(starts[is_added], sizes[is_added])] = MERGED_MARKER
        ids[starts[is_added]] = np.array(list(self.added.values()), np.int32)[
            added_indices[is_added]
        ]

        starts = starts[~is_added]
        sizes = sizes[~is_added]
        is_short = sizes <= SHORT_WORD_BYTES
        self._merge_short_words(ids, starts[is_short], sizes[is_short])
        for start, size in zip(starts[~is_short], sizes[~is_short]):
            self._merge_long_word(ids[start : start + size])
        boundaries = np.flatnonzero(ids != MERGED_MARKER)
        return ids[boundaries], np.searchsorted(boundaries, offsets)

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply merges in place. Each step appends the words of the current width, then drops one matrix column."""
        max_width = int(sizes.max(initial=1))
        boundaries = np.empty((0, max_width), np.int64)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_boundaries = starts[sizes == width, None] + np.arange(width)
            boundaries = np.vstack([boundaries, new_boundaries])
            ranks = np.vstack(
                [
                    ranks,
                    self._ranks(
                        ids[new_boundaries[:, :-1]], ids[new_boundaries[:, 1:]]
                    ),
                ]
            )

            pos = ranks.argmin(axis=1)
            rows = np.flatnonzero(ranks[np.arange(len(pos)), pos] != NO_RANK)
            pos = pos[rows]
            ids[boundaries[rows, pos]], ids[boundaries[rows, pos + 1]] = (
                self.merged_ids[ranks[rows, pos]],
                MERGED_MARKER,
            )
            boundaries = _drop_entry_per_row(boundaries[rows], pos + 1)
            ranks = _drop_entry_per_row(ranks[rows], pos)
            for neighbour in (pos - 1, pos):
                rows = np.flatnonzero((neighbour >= 0) & (neighbour < width - 2))
                left = neighbour[rows]
                ranks[rows, left] = self._ranks(
                    ids[boundaries[rows, left]], ids[boundaries[rows, left + 1]]
                )

    def _merge_long_word(self, ids: np.ndarray) -> None:
        """Apply the same merges in place to one long word.

        Uses square root decomposition to find the lowest rank. Deleted positions are set to ``NO_RANK``.
        """
        size, block_size = len(ids), isqrt(len(ids)) + 1
        ranks = np.full(block_size * block_size, NO_RANK, np.int32)
        ranks[: size - 1] = self._ranks(ids[:-1], ids[1:])
        blocks = ranks.reshape(block_size, block_size)
        block_mins = blocks.min(axis=1)
        ids_view = ids.data
        prev_pos = np.arange(-1, size).data
        next_pos = np.arange(1, size + 1).data
        while block_mins[block := int(block_mins.argmin())] != NO_RANK:
            pos = block * block_size + int(blocks[block].argmin())
            deleted = next_pos[pos]
            left = max(prev_pos[pos], 0)
            ids[pos], ids[deleted], ranks[deleted] = (
                self.merged_ids[ranks[pos]],
                MERGED_MARKER,
                NO_RANK,
            )
            next_pos[pos], prev_pos[next_pos[deleted]] = next_pos[deleted], pos
            for i in (left, pos):
                pair = (
                    ids_view[i] << 32 | ids_view[next_pos[i]]
                    if next_pos[i] < size
                    else None
                )
                ranks[i] = self._rank_of_pair.get(pair, NO_RANK)
            for dirty_block in {left // block_size, block, deleted // block_size}:
                block_mins[dirty_block] = blocks[
                    dirty_block, blocks[dirty_block].argmin()
                ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pair_index.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return (
            np.where(indices < 0, NO_RANK, indices).astype(np.int32).reshape(left.shape)
        )

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}


def encode_texts(
    docs: DataFrame, tokenizer: MergeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, the encoding of each full text with no BOS/EOS tokens added. Does not shuffle.

    Null or empty text yields no tokens, and empty input yields no rows. Rank ties within a word are merged leftmost
    first. Texts and words can be any length; a task processes about 1 MB of text at a time, or a single larger text.
    """
    ids = make_sliced_arrow_udf(tokenizer.encode, "array<int>", SLICE_BYTES)(
        to_valid_utf8(text_col)
    )
    return add_struct_fields(docs, struct(ids.alias("token_ids")))


def decode_tokens(
    df: DataFrame, tokenizer: MergeTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the decoded text of each list of token ids, including special tokens.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    ids = coalesce(col(ids_col), array().cast("array<int>"))
    text = make_sliced_arrow_udf(tokenizer.decode, "binary", SLICE_TOKENS)(ids).cast(
        "string"
    )
    return add_struct_fields(df, struct(make_valid_utf8(text).alias("decoded")))


def _drop_entry_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with the entry at ``columns[i]`` removed from each row ``i``."""
    height, width = matrix.shape
    return matrix[np.arange(width) != columns[:, None]].reshape(height, width - 1)


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [option for option in UNSUPPORTED_OPTIONS if model.get(option)]
    if model.get("type", "BPE") != "BPE":
        unsupported.append("model")
    if config.get("normalizer"):
        unsupported.append("normalizer")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    ):
        unsupported.append("pre_tokenizer")
    for option in ("single_word", "lstrip", "rstrip"):
        if any(token.get(option) for token in config.get("added_tokens", [])):
            unsupported.append(option)
    if unsupported:
        raise ValueError(
            f"Only plain byte-level BPE is supported, not this tokenizer's {', '.join(unsupported)}"
        )
