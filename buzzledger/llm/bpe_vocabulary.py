"""A byte-level BPE vocabulary, with pre-tokenization and the merging of each pre-token's bytes into tokens."""

import base64
import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from buzzledger.llm.arrays import to_byte_buffer, lengths_to_offsets, concat_ranges

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE, NOTHING = range(5)

# An encoding is an array with one entry per byte: the id of the token that starts there, or this sentinel otherwise.
TOKEN_CONTINUATION = -1
NO_MERGE = (1 << 31) - 1
# Fragments up to this length use vectorized merging, one pair per fragment per iteration. Longer fragments would need
# too many iterations.
SHORT_FRAGMENT_BYTES = 128


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``tokens[id]`` is a token's bytes, or None for an unused id. Lower ids are merged first."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ids: np.ndarray
    character_kinds: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a rank file with one base64 token and its rank per line. Only the driver needs access to the file."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from token ranks. All 256 bytes must have a rank so that any text can be encoded."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 bytes")
        token_by_id = {rank: token for token, rank in ranks.items()}
        merge_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            tokens=pa.array(
                [token_by_id.get(rank) for rank in range(max(token_by_id) + 1)],
                pa.large_binary(),
            ),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pair_keys=np.array(list(merge_ranks), np.int64),
            pair_ids=np.array([*merge_ranks.values(), NO_MERGE], np.int64),
            character_kinds=_build_char_class_table(),
        )

    def piece_starts(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a pre-token, i.e. a match of ``SPLIT_PATTERN``.

        ``is_text_start`` marks the first character of each text. A boundary depends only on the previous four
        characters and the next one, so all positions are evaluated at once.
        """
        char_class = self.character_kinds[code_points]
        prev_class = np.roll(char_class, 1)
        next_class = np.roll(char_class, -1)
        prev_class[is_text_start], next_class[np.roll(is_text_start, -1)] = (
            NOTHING,
            SPACE,
        )
        follows_space = np.roll(code_points == ord(" "), 1) & ~is_text_start
        is_whitespace = char_class == SPACE
        # Split a whitespace run before its last character. If that is a space, it prefixes the following run.
        is_start = (char_class != prev_class) & ~follows_space | is_whitespace & (
            next_class != SPACE
        )

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        is_start = np.append(is_start, True)
        is_text_boundary = np.append(is_text_start, True)
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start[:-1]

    def merge(self, fragments: pa.Array) -> np.ndarray:
        """Apply BPE merges to each non-empty byte string independently and concatenate the encodings."""
        dict_array = fragments.dictionary_encode()
        data, offsets = to_byte_buffer(dict_array.dictionary)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        encoding = self.byte_ids[data]
        is_short = sizes <= SHORT_FRAGMENT_BYTES
        self._merge_in_step(
            encoding, concat_ranges(starts[is_short], sizes[is_short]), sizes[is_short]
        )
        for start, size in zip(starts[~is_short], sizes[~is_short]):
            encoding[start : start + size] = self._merge_by_heap(
                encoding[start : start + size].tolist()
            )
        dict_indices = dict_array.indices.to_numpy()
        return encoding[concat_ranges(starts[dict_indices], sizes[dict_indices])]

    @cached_property
    def unmergeable_ids(self) -> np.ndarray:
        """Ids of tokens that merging cannot produce. They are emitted only for a pre-token that matches exactly."""
        lengths = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        ids = np.flatnonzero(lengths)
        return ids[
            self.merge(self.tokens.take(ids))[lengths_to_offsets(lengths[ids])[:-1]]
            != ids
        ]

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pair_keys)

    @cached_property
    def _pairs(self) -> dict[int, int]:
        return dict(zip(self.pair_keys.tolist(), self.pair_ids.tolist()))

    def _merge_in_step(
        self, encoding: np.ndarray, positions: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge fragments in place. ``positions`` locates the tokens of unfinished fragments; ``sizes`` counts them."""

        def lookup_pair_ranks(left: np.ndarray, offset: int) -> np.ndarray:
            keys = (
                encoding[positions[left]].astype(np.int64) << 32
                | encoding[positions[left + offset]]
            )
            return self.pair_ids[self._pair_index.get_indexer(keys)]

        ranks = np.full(len(positions), NO_MERGE)
        ranks[:-1] = lookup_pair_ranks(np.arange(len(positions) - 1), 1)
        ranks[np.cumsum(sizes) - 1] = NO_MERGE
        while len(sizes):
            offsets = lengths_to_offsets(sizes)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != NO_MERGE
            idx = best_pairs[can_merge] & 0xFFFFFFFF
            encoding[positions[idx]], encoding[positions[idx + 1]], ranks[idx] = (
                ranks[idx],
                TOKEN_CONTINUATION,
                NO_MERGE,
            )
            left, right = (
                idx[idx > offsets[:-1][can_merge]] - 1,
                idx[idx + 2 < offsets[1:][can_merge]],
            )
            ranks[left], ranks[right] = lookup_pair_ranks(left, 1), lookup_pair_ranks(
                right, 2
            )
            keep_mask = np.repeat(can_merge, sizes)
            keep_mask[idx + 1] = False
            positions, ranks, sizes = (
                positions[keep_mask],
                ranks[keep_mask],
                sizes[can_merge] - 1,
            )

    def _merge_by_heap(self, encoding: list[int]) -> list[int]:
        size = len(encoding)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_pair_rank(pos: int) -> int:
            if pos < 0 or encoding[pos] == TOKEN_CONTINUATION or next_pos[pos] == size:
                return NO_MERGE
            return self._pairs.get(
                encoding[pos] << 32 | encoding[next_pos[pos]], NO_MERGE
            )

        heap = sorted(get_pair_rank(pos) << 32 | pos for pos in range(size))
        while heap and heap[0] >> 32 != NO_MERGE:
            merged_id, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_pair_rank(pos) == merged_id:
                encoding[pos], encoding[next_pos[pos]] = merged_id, TOKEN_CONTINUATION
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (new_rank := get_pair_rank(changed_pos)) != NO_MERGE:
                        heapq.heappush(heap, new_rank << 32 | changed_pos)
        return encoding


def _build_char_class_table() -> np.ndarray:
    code_points = np.r_[:0xD800, 0xE000:0x110000]
    characters = pa.array(
        map(chr, code_points.tolist()), pa.string(), size=len(code_points)
    )
    char_classes = np.full(0x110000, OTHER, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
        (SPACE, pc.utf8_is_space),
    ):
        char_classes[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    # The four ASCII separators do not have the Unicode White_Space property.
    char_classes[0x1C:0x20] = OTHER
    return char_classes
