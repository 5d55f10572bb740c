import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from buzzledger.llm.bpe_vocabulary import SPLIT_PATTERN, Vocabulary
from buzzledger.llm.byte_bpe import (
    decode_batch,
    decode_tokens,
    encode_batch,
    encode_texts,
)
from buzzledger.llm.recipe import load_multilingual_vocabulary
from tests.llm.brute_force import library_tokenizer

FRAGMENTS = [
    *"'''   \n\t\x1c\x85 　stmdS.1½é한😀́",
    "re",
    "ve",
    "ll",
    "the",
    "aaaa",
    "<|endoftext|>",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)
SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_multilingual_vocabulary()


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6), leaf=st.integers(1, 20))
def test_encoding_matches_tiktoken_and_round_trips_for_any_leaf_size(
    vocabulary, texts, leaf
):
    ids = encode_batch(pa.array(texts), vocabulary, leaf)
    assert ids.to_pylist() == [
        library_tokenizer().encode_ordinary(text) for text in texts
    ]
    assert decode_batch(ids, vocabulary.tokens, leaf + 1).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("unit", ["a", "w", "ha", "0", " ", "\n", ".", "ㅋ", "abc"])
def test_chunk_boundary_change_can_propagate_through_entire_pretoken(vocabulary, unit):
    texts = [f"{prefix}{unit * 3001}!" for prefix in ("", " ", "it ")]
    expected = [library_tokenizer().encode_ordinary(text) for text in texts]
    assert encode_batch(pa.array(texts), vocabulary, 37).to_pylist() == expected


def test_pretokenization_matches_tiktoken_across_code_points(vocabulary):
    texts = [
        f"{chr(code_point)}'s"
        for code_point in range(0x32000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert encode_batch(pa.array(["".join(texts)]), vocabulary, 128)[
        0
    ].as_py() == library_tokenizer().encode_ordinary("".join(texts))


@pytest.mark.parametrize("seed", range(20))
def test_random_ranks_with_unreachable_tokens_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(25)
    )
    ranks = SINGLE_BYTE_VOCAB | {token: 256 + 2 * i for i, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "random", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        "".join(rng.choices("ab\n", [9, 9, weight], k=400)) for weight in (0, 0, 1, 5)
    ]
    for leaf in (1, 5, 1000):
        ids = encode_batch(pa.array(texts), Vocabulary.from_ranks(ranks), leaf)
        assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.from_ranks({b"a": 0})
