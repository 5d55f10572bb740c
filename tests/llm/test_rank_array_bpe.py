import json
import os
import random
import string

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from buzzledger.llm import recipe
from buzzledger.llm.rank_array_bpe import (
    SHORT_WORD_BYTES,
    MergeTokenizer,
    decode_tokens,
    encode_texts,
)
from tests.llm.brute_force import library_merges

END_OF_TEXT = "<|endoftext|>"
FRAGMENTS = [
    *"the re 's 'll ' 12 aaa é 한 😀 ! <| |>".split(),
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\0",
    END_OF_TEXT,
    END_OF_TEXT[:-1],
]


@pytest.fixture(scope="module")
def tokenizer() -> MergeTokenizer:
    return recipe.load_english_tokenizer()


def assert_same_encoding(
    merge_tokenizer: MergeTokenizer, reference: tokenizers.Tokenizer, texts: list[str]
) -> None:
    ids = merge_tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert merge_tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(tokenizer, texts):
    assert_same_encoding(tokenizer, library_merges(), texts)


def test_encodes_words_below_and_above_short_word_threshold(tokenizer):
    rng = random.Random(1)
    lengths = [*range(SHORT_WORD_BYTES - 2, SHORT_WORD_BYTES + 3), 144, 20_000]
    alphabets = ["a", "ab", string.ascii_letters, string.digits, "-=", " ", "가나é"]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in lengths
    ]
    assert_same_encoding(tokenizer, library_merges(), texts)


def test_merges_are_ranked_by_pair_not_by_merged_token():
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    vocab = {
        token: token_id
        for token_id, token in enumerate(["abc", "ab", "aab", "bc", *alphabet])
    }
    reference = tokenizers.Tokenizer(
        tokenizers.models.BPE(vocab, [("a", "ab"), ("b", "c"), ("a", "b"), ("ab", "c")])
    )
    reference.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    rng = random.Random(2)
    texts = ["abc", *("".join(rng.choices("abc", k=length)) for length in range(300))]
    assert_same_encoding(
        MergeTokenizer.from_description(json.loads(reference.to_str())),
        reference,
        texts,
    )


def test_special_tokens_can_be_encoded_as_plain_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], recipe.MERGE_FILE)
    reference = tokenizers.Tokenizer.from_file(path)
    reference.encode_special_tokens = True
    assert_same_encoding(
        MergeTokenizer.read(path, special_tokens=False),
        reference,
        [f"a {END_OF_TEXT} b"],
    )


def test_rejects_unsupported_tokenizer_config():
    with pytest.raises(
        ValueError, match="end_of_word_suffix, normalizer, pre_tokenizer"
    ):
        MergeTokenizer.read(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
