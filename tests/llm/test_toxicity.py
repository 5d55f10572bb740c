"""Toxicity classifier tests. The insults and surrounding sentences are synthetic."""

import math
import re
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from buzzledger.llm.string_kernel import SubsequenceKernel, fit_kernel_machine
from buzzledger.llm.training_sample import sample_texts, compute_text_keys

WORDS = ["a", "cat", "cart", "banana", "bandana", "aaaaaaa", "größe"]
# Matches the English insults in the sample tables.
SAMPLE_INSULT_PATTERN = re.compile(
    r"(?i)\b(clown|disgusting|idiot|loser|moron|pathetic|scum|stupid|trash|worthless)\b"
)


def split_in_half(word: str) -> tuple[str, str]:
    return word[: len(word) // 2], word[len(word) // 2 :]


def vectorize_word(word: str) -> Counter:
    padded, features = f"|{word}|", Counter()
    for positions in combinations(range(len(padded)), 3):
        if (gap := positions[2] - positions[0] - 2) <= 3:
            features["".join(padded[pos] for pos in positions)] += 0.7**gap
    return features


def test_kernel_matches_sum_over_all_subsequences():
    dot_products = np.array(
        [
            [
                sum(v * vectorize_word(b)[key] for key, v in vectorize_word(a).items())
                for b in WORDS
            ]
            for a in WORDS
        ]
    )
    expected = dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
    assert SubsequenceKernel(3, 0.7, 3).matrix(
        pa.array(WORDS), pa.array(WORDS)
    ) == pytest.approx(expected, abs=1e-5)


def test_margins_match_kernel_expansion_over_landmarks():
    kernel = SubsequenceKernel()
    words = pa.array(WORDS)
    labels = np.array([-1.0, 1, 1, -1, -1, -1, -1])
    model = fit_kernel_machine(
        kernel, words[1:4], words, labels, np.full(len(words), 10.0)
    )
    expansion = kernel.matrix(words, words[1:4]) @ model.coefficients + model.bias
    assert model.margins(words) == pytest.approx(expansion, abs=1e-4)
    assert np.sign(expansion).tolist() == labels.tolist()


def test_training_sample_respects_size_limits_and_retains_rare_labels(spark):
    repeat_count_expr = "CASE WHEN id = 0 THEN 9000 WHEN id > 2500 THEN 49 ELSE 5 END"
    docs = spark.range(5000).selectExpr(
        f"repeat(string(1000 + id), {repeat_count_expr}) AS text", "id < 4 AS label"
    )
    row_limited_sample = sample_texts(
        docs,
        compute_text_keys(docs.union(docs), "label"),
        max_rows=100,
        max_bytes=20_000,
    )
    byte_limited_sample = sample_texts(
        docs, compute_text_keys(docs, "label"), max_rows=100, max_bytes=400
    )
    assert Counter(row_limited_sample["label"].to_pylist()) == {False: 50, True: 3}
    assert Counter(byte_limited_sample["label"].to_pylist()) == {False: 10, True: 3}
