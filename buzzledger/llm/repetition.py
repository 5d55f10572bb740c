"""Quality rules based on the fraction of a text covered by duplicate word n-grams and duplicate lines."""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, struct, when

from buzzledger.llm.arrays import to_byte_buffer, flatten_string_lists, splitmix64
from buzzledger.llm.frames import (
    add_struct_fields,
    make_sliced_arrow_udf,
    to_struct_array,
    to_valid_utf8,
)

SYMBOLS = b"#*$%&|<>"
ROLLING_HASH_BASE = np.uint64(0x100000001B3)
SLICE_BYTES = 1 << 20
# Maximum fraction of a text's characters allowed in duplicate n-grams, keyed by n.
NGRAM_LIMITS = {3: 0.40, 5: 0.20, 7: 0.18, 10: 0.15}


def measure_repetition(
    docs: DataFrame,
    ngram_sizes: tuple[int, ...] = tuple(NGRAM_LIMITS),
    text_col: str = "text",
):
    """Add repetition counts and coverage ratios computed over each full text. Does not shuffle.

    Words are split on ASCII whitespace. Character counts include only the code points inside words.

    - ``n_words``, ``word_chars`` and ``n_symbols``: the number of words, characters and symbols (``# * $ % & | < >``).
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line. ``dup_line_coverage``: the
      fraction of characters in those lines.
    - ``n_repeat_words``: the number of words in a 3-gram that occurs more than once, including its first occurrence.
    - ``dup_<n>gram_coverage`` for each n in ``ngram_sizes``: the fraction of characters covered by an n-gram that
      occurred earlier in the text. Characters in overlapping n-grams are counted once.

    All metrics are zero for null, empty or blank text.
    """
    if min(ngram_sizes, default=1) < 1:
        raise ValueError("An n-gram has at least one word")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    coverage_cols = [
        "dup_line_coverage",
        *(f"dup_{n}gram_coverage" for n in ngram_sizes),
    ]
    schema = ", ".join(
        [
            *(f"{name} long" for name in count_cols),
            *(f"{name} double" for name in coverage_cols),
        ]
    )
    metrics_udf = make_sliced_arrow_udf(
        lambda texts: _measure_batch(texts, ngram_sizes), schema, SLICE_BYTES
    )
    return add_struct_fields(docs, metrics_udf(to_valid_utf8(text_col)))


def apply_quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_line_coverage: float = 0.20,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
) -> DataFrame:
    """Add the columns of :func:`measure_repetition` and the quality filter result for each text.

    ``base_failed`` is true if a text has fewer than ``min_words`` words (null or empty text has none) or more than
    ``max_repeat_percent`` of its words in repeated 3-grams. ``failed_rules`` lists the coverage columns that exceed
    their limits, and ``kept`` is true if all checks pass.
    """
    limits = {"dup_line_coverage": max_line_coverage} | {
        f"dup_{n}gram_coverage": x for n, x in ngram_limits.items()
    }
    exceeded = {name: col(name) > limit for name, limit in limits.items()}
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    rule_results = struct(
        base_failed.alias("base_failed"),
        (~reduce(lambda a, b: a | b, exceeded.values(), base_failed)).alias("kept"),
        array_compact(
            array(*(when(cond, name) for name, cond in exceeded.items()))
        ).alias("failed_rules"),
    )
    return add_struct_fields(
        measure_repetition(docs, tuple(ngram_limits), text_col), rule_results
    )


def _measure_batch(texts: pa.Array, ngram_sizes: tuple[int, ...]) -> pa.StructArray:
    def count_per_text(
        row_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_ids, weights, len(texts)).astype(np.int64)

    words, row_ids = flatten_string_lists(pc.ascii_split_whitespace(texts))
    word_lengths = pc.utf8_length(words).to_numpy()
    word_chars = count_per_text(row_ids, word_lengths)
    repeats = _find_repeated_ngrams(words, row_ids, max([3, *ngram_sizes]))

    def build_ngram_mask(starts: np.ndarray, n: int) -> np.ndarray:
        mask = np.zeros(len(row_ids), bool)
        for offset in range(n):
            mask[starts + offset] = True
        return mask

    def compute_coverage(n: int) -> np.ndarray:
        starts, is_first = repeats[n]
        mask = build_ngram_mask(starts[~is_first], n)
        return count_per_text(row_ids[mask], word_lengths[mask]) / np.maximum(
            word_chars, 1
        )

    data, offsets = to_byte_buffer(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    line_row_ids, line_chars = _find_repeated_lines(texts)
    return to_struct_array(
        {
            "n_words": count_per_text(row_ids),
            "word_chars": word_chars,
            "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
            "n_dup_lines": count_per_text(line_row_ids),
            "n_repeat_words": count_per_text(
                row_ids[build_ngram_mask(repeats[3][0], 3)]
            ),
            "dup_line_coverage": count_per_text(line_row_ids, line_chars)
            / np.maximum(word_chars, 1),
            **{f"dup_{n}gram_coverage": compute_coverage(n) for n in ngram_sizes},
        }
    )


def _find_repeated_ngrams(
    words: pa.Array, row_ids: np.ndarray, max_n: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return, for each n, the start positions of n-grams repeated within their text and a first-occurrence mask.

    The rolling hash is seeded with the text's row index and extended by one word per iteration. An n-gram can only
    repeat if its (n - 1)-word prefix does, so each iteration checks only the candidates left by the previous one.
    """
    word_hashes = splitmix64(words.dictionary_encode().indices.to_numpy())
    text_ends = np.cumsum(np.bincount(row_ids))
    starts = np.arange(len(row_ids))
    hashes = splitmix64(~row_ids)
    repeats_by_n = {}
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[row_ids[starts]]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * ROLLING_HASH_BASE + word_hashes[starts + n - 1]
        ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        # Dictionary encoding assigns ids in order of first appearance.
        is_first = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) > 0
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        repeats_by_n[n] = starts, is_first[is_repeated]
    return repeats_by_n


def _find_repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word character count of each non-blank line that duplicates an earlier line."""
    lines, row_ids = flatten_string_lists(pc.split_pattern(texts, "\n"))
    _, first_indices = np.unique(
        row_ids << 32 | lines.dictionary_encode().indices.to_numpy(), return_index=True
    )
    dup_indices = np.delete(np.arange(len(row_ids)), first_indices)
    words, line_ids = flatten_string_lists(
        pc.ascii_split_whitespace(lines.take(dup_indices))
    )
    char_counts = np.bincount(
        line_ids, pc.utf8_length(words).to_numpy(), len(dup_indices)
    )
    return row_ids[dup_indices][char_counts > 0], char_counts[char_counts > 0]
