"""Extract candidate tokens for a toxicity model: words, and letter windows that span or lie inside them."""

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buzzledger.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    decode_code_points,
    enumerate_segments,
    lengths_to_offsets,
    iter_slices_by_size,
    concat_ranges,
)

# Letter runs are split into overlapping windows to support scripts without spaces. Most runs fit in one window.
WINDOW, WINDOW_STEP = 16, 4
# Offsets of a word's first four letters: contiguous, or with one extra letter inserted.
PREFIX_SHAPES = ((0, 1, 2, 3), (0, 2, 3, 4), (0, 1, 3, 4), (0, 1, 2, 4))
MAX_INSERTED_LETTERS = 3
PREFIX_HASH_BITS = 20
SLICE_BYTES = 1 << 19


class WordOccurrences(NamedTuple):
    """Dictionary-encoded word occurrences.

    Word ``vocabulary[codes[i]]`` occurs in text ``rows[i]``, at offset ``starts[i]`` in the concatenated letters of all
    texts. ``is_hidden`` marks windows that span separators or are embedded in a letter run.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    is_hidden: np.ndarray


class Letters(NamedTuple):
    """The concatenated lowercase letters of a batch of texts, with the offsets of each letter run and each text."""

    points: np.ndarray
    runs: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Letters":
        lower = pc.utf8_lower(texts.cast(pa.string()))
        code_points = decode_code_points(to_byte_buffer(lower)[0])
        letter_indices = np.flatnonzero(_is_letter(code_points))
        offsets = np.searchsorted(
            letter_indices, lengths_to_offsets(pc.utf8_length(lower).to_numpy())
        )
        is_boundary = np.diff(letter_indices, prepend=-2, append=-2) != 1
        is_boundary[offsets] = True
        return cls(code_points[letter_indices], np.flatnonzero(is_boundary), offsets)

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        code_points = self.points[concat_ranges(starts, ends - starts)]
        data = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        return from_byte_buffer(
            data, char_offsets[lengths_to_offsets(ends - starts)]
        ).cast(pa.string())


def extract_words(
    texts: pa.Array, insults: Sequence[str] = (), embedded: Sequence[str] = ()
) -> WordOccurrences:
    """Return the windows of every letter run, plus windows that may contain an obfuscated insult.

    When a run starts with the prefix of one of the ``insults``, windows extend across whitespace and punctuation to the
    end of each nearby following run. The ``embedded`` insults are also searched for inside runs, using a window of the
    insult's length.
    """
    parts, letter_offset = [], 0
    for batch_slice in list(
        iter_slices_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    ) or [slice(0, 0)]:
        letters = Letters.of(texts[batch_slice])
        run_windows = _find_run_windows(letters)
        starts, ends = map(
            np.concatenate,
            zip(
                run_windows,
                _find_cross_run_windows(letters, insults),
                _find_embedded_windows(letters, embedded),
            ),
        )
        rows = batch_slice.start + _find_segment_indices(letters.texts, starts)
        is_hidden = np.arange(len(starts)) >= len(run_windows[0])
        parts.append(
            (letters.strings(starts, ends), rows, letter_offset + starts, is_hidden)
        )
        letter_offset += len(letters.points)
    strings, *columns = zip(*parts)
    encoded = pa.concat_arrays(strings).dictionary_encode()
    return WordOccurrences(
        encoded.dictionary, encoded.indices.to_numpy(), *map(np.concatenate, columns)
    )


def _find_run_windows(letters: Letters) -> tuple[np.ndarray, np.ndarray]:
    run_idx, window_idx = enumerate_segments(
        1 + -(-np.maximum(np.diff(letters.runs) - WINDOW, 0) // WINDOW_STEP)
    )
    starts = letters.runs[run_idx] + window_idx * WINDOW_STEP
    return starts, np.minimum(starts + WINDOW, letters.runs[run_idx + 1])


def _find_cross_run_windows(
    letters: Letters, insults: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    max_lengths = np.zeros(len(letters.runs) - 1, np.int64)
    for width, length_table in _build_prefix_length_tables(tuple(insults)).items():
        for shape in {full_shape[:width] for full_shape in PREFIX_SHAPES}:
            max_lengths = np.maximum(
                max_lengths,
                length_table.take(
                    _hash_prefixes(letters.points, letters.runs[:-1], shape)
                ),
            )
    matched_runs = np.flatnonzero(max_lengths)
    starts = letters.runs[matched_runs]
    text_ends = letters.texts[_find_segment_indices(letters.texts, starts) + 1]
    max_ends = np.minimum(
        starts + max_lengths[matched_runs] + MAX_INSERTED_LETTERS, text_ends
    )
    match_idx, run_offset = enumerate_segments(
        np.maximum(_find_segment_indices(letters.runs, max_ends) - matched_runs - 1, 0)
    )
    return starts[match_idx], letters.runs[matched_runs[match_idx] + run_offset + 2]


def _find_embedded_windows(
    letters: Letters, insults: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    max_lengths = np.zeros(len(letters.points), np.uint8)
    all_positions = slice(len(letters.points))
    for width, length_table in _build_prefix_length_tables(tuple(insults)).items():
        max_lengths = np.maximum(
            max_lengths,
            length_table.take(
                _hash_prefixes(letters.points, all_positions, range(width))
            ),
        )
    starts = np.flatnonzero(max_lengths)
    return starts, np.minimum(
        starts + max_lengths[starts],
        letters.runs[_find_segment_indices(letters.runs, starts) + 1],
    )


@lru_cache(maxsize=4)
def _build_prefix_length_tables(insults: tuple[str, ...]) -> dict[int, np.ndarray]:
    """Build one lookup table per prefix width, mapping a prefix hash to the length of the longest matching insult."""
    tables: dict[int, np.ndarray] = {}
    for insult in sorted(insults, key=len):
        prefix = np.array(
            [ord(letter) for letter in insult[: len(PREFIX_SHAPES[0])]], np.uint32
        )
        if len(prefix) not in tables:
            tables[len(prefix)] = np.zeros(1 << PREFIX_HASH_BITS, np.uint8)
        tables[len(prefix)][_hash_prefixes(prefix, slice(1), range(len(prefix)))] = len(
            insult
        )
    return tables


def _hash_prefixes(
    code_points: np.ndarray, starts: np.ndarray | slice, shape: Sequence[int]
) -> np.ndarray:
    hashes = np.uint32(0)
    padded = np.append(code_points, np.zeros(max(shape) + 1, np.uint32))
    for offset in shape:
        hashes = (hashes + padded[offset:][starts]) * np.uint32(0x9E3779B1)
    return hashes >> 32 - PREFIX_HASH_BITS


def _find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _is_letter(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the letters and combining marks. Each distinct code point is tested only once."""
    table = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    table[code_points] = True
    characters = pa.array(list(map(chr, np.flatnonzero(table))), pa.string())
    table[np.flatnonzero(table)] = pc.match_substring_regex(characters, r"[\pL\pM]")
    return table[code_points]
