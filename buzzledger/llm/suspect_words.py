"""Derive sentence labels from document labels, using words that occur mostly in toxic documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buzzledger.llm.arrays import (
    to_byte_buffer,
    decode_code_points,
    enumerate_segments,
    flatten_string_lists,
    lengths_to_offsets,
    splitmix64,
)
from buzzledger.llm.letter_windows import WordOccurrences, extract_words

NGRAM_SIZE = 4
# Minimum class-balanced fraction of occurrences in toxic texts for a word or n-gram to count as suspicious.
MIN_PURITY = 0.9


def argmax_per_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the maximum value for each distinct row in ``rows``, taking the first on ties."""
    row_max = np.full(rows.max(initial=0) + 1, -np.inf)
    np.maximum.at(row_max, rows, values)
    indices = np.flatnonzero(values == row_max[rows])
    return indices[np.unique(rows[indices], return_index=True)[1]]


def compute_suspicion_scores(
    words: WordOccurrences, is_toxic: np.ndarray
) -> np.ndarray:
    """Score each word by how strongly it, or one of its character 4-grams, is associated with toxic texts.

    The score is a log-likelihood ratio, or 0 for a word below ``MIN_PURITY``. Each word counts once per text, and
    repeated passages are ignored, so ordinary words in a heavily duplicated toxic text are not flagged.
    """
    vocab_size = len(words.vocabulary)
    is_novel = ~_is_in_repeated_passage(2 * words.codes + is_toxic[words.rows])
    rows, codes = np.divmod(
        np.unique_counts((words.rows * vocab_size + words.codes)[is_novel]).values,
        max(vocab_size, 1),
    )
    n_toxic, n_clean = (
        np.bincount(codes[mask], minlength=vocab_size)
        for mask in (is_toxic[rows], ~is_toxic[rows])
    )
    prior = (n_toxic.sum() + 1) / (len(codes) + 2)

    def compute_llr(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        toxic_rate = (n_toxic + prior / 1000) / (n_toxic + n_clean + 1 / 1000)
        llr = n_toxic * np.log(toxic_rate / prior) + n_clean * np.log(
            (1 - toxic_rate) / (1 - prior)
        )
        return np.where(
            n_toxic / prior >= MIN_PURITY * (n_toxic / prior + n_clean / (1 - prior)),
            llr,
            0,
        )

    ngrams, word_ids = _encode_char_ngrams(words.vocabulary)
    word_llr = compute_llr(n_toxic, n_clean)
    max_llr = word_llr.copy()
    np.maximum.at(
        max_llr,
        word_ids,
        compute_llr(
            np.bincount(ngrams, n_toxic[word_ids]),
            np.bincount(ngrams, n_clean[word_ids]),
        )[ngrams],
    )
    return np.where((word_llr > 0) & (n_toxic > n_clean), max_llr, word_llr)


def label_sentences(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split labelled texts into labelled sentences. A single-sentence text keeps its label.

    Every sentence of a clean text is clean. In a toxic text, a sentence is toxic if it contains a word that scores
    above chance level; if none does, the sentence with the highest-scoring word is used. The remaining sentences are
    ambiguous and are dropped.
    """
    words = extract_words(texts)
    word_scores = compute_suspicion_scores(words, is_toxic)
    sentences, text_ids = flatten_string_lists(
        pc.split_pattern_regex(texts, r"[.!?]\s+|\n")
    )
    candidates = np.flatnonzero(is_toxic[text_ids])
    candidate_words = extract_words(sentences.take(candidates))
    scores = np.append(word_scores, 0)[
        pc.index_in(candidate_words.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()
    ]
    top_idx = argmax_per_row(candidate_words.rows, scores[candidate_words.codes])
    candidates = candidates[candidate_words.rows[top_idx]]
    sentence_scores = scores[candidate_words.codes[top_idx]]

    max_text_scores = np.zeros(len(texts))
    np.maximum.at(max_text_scores, text_ids[candidates], sentence_scores)
    # Among n words, chance alone gives a log-likelihood ratio of about log n.
    is_selected = sentence_scores >= np.minimum(
        np.log(len(word_scores) + 1), max_text_scores[text_ids[candidates]]
    )
    labelled_idx = np.append(
        np.flatnonzero(~is_toxic[text_ids]), candidates[is_selected]
    )
    return sentences.take(labelled_idx), is_toxic[text_ids[labelled_idx]]


def _is_in_repeated_passage(codes: np.ndarray, window_size: int = 4) -> np.ndarray:
    n_windows = max(len(codes) - window_size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        hashes = splitmix64(
            hashes + codes[offset : offset + n_windows].astype(np.uint64)
        )
    repeat_starts = np.delete(
        np.arange(n_windows), np.unique(hashes, return_index=True)[1]
    )
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(window_size)] = True
    return is_repeated


def _encode_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an id and a word index for each ``NGRAM_SIZE``-character n-gram of the space-padded words."""
    padded = pc.binary_join_element_wise(" ", vocabulary, " ", "")
    code_points = decode_code_points(to_byte_buffer(padded)[0])
    lengths = pc.utf8_length(padded).to_numpy()
    word_ids, positions = enumerate_segments(np.maximum(lengths - NGRAM_SIZE + 1, 0))
    positions += lengths_to_offsets(lengths)[word_ids]
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(NGRAM_SIZE):
        hashes = splitmix64(hashes + code_points[positions + offset])
    return pa.array(hashes).dictionary_encode().indices.to_numpy(), word_ids
