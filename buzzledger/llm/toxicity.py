"""Toxicity scoring with a subsequence string-kernel SVM trained on labelled sentences.

A sentence is scored by its most toxic word, so surrounding text does not dilute an insult. This makes training a
multiple-instance learning problem (Andrews, Tsochantaridis and Hofmann, 2002): every word of a clean sentence must lie
on the clean side of the margin, and one word of a toxic sentence, its witness, on the toxic side. There is no built-in
word list.

Witnesses are augmented by inserting a letter at each position. Any window from ``letter_windows`` counts as a word, so
the kernel also sees insults that are split by spaces or punctuation, or embedded in other letters.

A text's score is a logistic function of its top few margins. That function is also fitted, so the labels determine
whether a single ambiguous word is enough. Appending to a text never lowers its score.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from buzzledger.llm.frames import (
    add_struct_fields,
    make_sliced_arrow_udf,
    to_struct_array,
    to_valid_utf8,
)
from buzzledger.llm.letter_windows import extract_words
from buzzledger.llm.string_kernel import (
    KernelMachine,
    MarginCache,
    SubsequenceKernel,
    fit_kernel_machine,
)
from buzzledger.llm.suspect_words import (
    argmax_per_row,
    label_sentences,
    compute_suspicion_scores,
)
from buzzledger.llm.training_sample import sample_texts, compute_text_keys

SLICE_BYTES = 3 << 19
# Margins are clipped to this range so an obfuscated insult can count fully. Missing words get the clean margin.
CLEAN_MARGIN, TOXIC_MARGIN = -1.0, 1.0
# Windows that span spaces match by chance far more often than they form a real word, so they need a larger margin.
OBFUSCATION_PENALTY = 0.4
# Prior weights for a text's top margins, followed by the intercept.
PRIOR_CALIBRATION = (3.0, 0.0, 0.0, 0.0)
PRIOR_STRENGTH = 0.3


@dataclass(frozen=True)
class KernelMachineSettings:
    """SVM hyperparameters.

    Each of the ``passes`` of hard negative mining adds the ``hard_words`` clean words with the highest loss and
    reselects the landmarks.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 512
    cost: float = 5.0
    passes: int = 3
    hard_words: int = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier.

    ``harmless_parts`` are insults that also occur as substrings of clean words, so they only match as whole words.
    """

    machine: KernelMachine
    calibration: tuple[float, ...] = PRIOR_CALIBRATION
    harmless_parts: frozenset[str] = frozenset()

    @cached_property
    def insults(self) -> list[str]:
        """The landmarks classified as toxic."""
        landmarks = pa.array(self.machine.landmarks, pa.string())
        return landmarks.filter(self.machine.margins(landmarks) > 0).to_pylist()

    @cached_property
    def _memory(self) -> MarginCache:
        return MarginCache(self.machine)

    def worst_words(self, texts: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        """Return each text's top margins in descending order, and their words. Windows sharing a start count once."""
        words = extract_words(
            texts,
            self.insults,
            [word for word in self.insults if word not in self.harmless_parts],
        )
        margins = (
            self._memory.margins(words.vocabulary)[words.codes]
            - OBFUSCATION_PENALTY * words.is_hidden
        )
        shape = (len(self.calibration) - 1, len(texts))
        top_margins = np.full(shape, CLEAN_MARGIN)
        top_codes = np.full(shape, -1)
        for rank in range(len(top_margins)):
            idx = argmax_per_row(words.rows, margins)
            idx = idx[margins[idx] > -np.inf]
            top_margins[rank, words.rows[idx]], top_codes[rank, words.rows[idx]] = (
                margins[idx],
                words.codes[idx],
            )
            margins[np.isin(words.starts, words.starts[idx], kind="table")] = -np.inf
        top_words = [
            words.vocabulary.take(pa.array(codes, mask=codes < 0))
            for codes in top_codes
        ]
        return top_margins.T.clip(CLEAN_MARGIN, TOXIC_MARGIN), top_words

    def score(self, texts: pa.Array) -> pa.StructArray:
        margins, (witness, *_) = self.worst_words(texts)
        logits = (margins * self.calibration[:-1]).sum(axis=1) + self.calibration[-1]
        scores = np.where(
            np.asarray(witness.is_valid()), 1 / (1 + np.exp(-logits)), 0.0
        )
        return to_struct_array(
            {
                "score": scores,
                "predicted": (scores >= 0.5).astype(np.int32),
                "witness": witness,
            }
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 4000,
    max_bytes: int = 12 << 20,
    settings: KernelMachineSettings = KernelMachineSettings(),
) -> ToxicityModel:
    """Train on a stratified sample capped at ``max_rows`` texts and ``max_bytes``, with half the budget per class.

    ``labels`` maps ids to a label of 0 or 1. Texts may be single sentences or whole documents; sentence labels are
    derived by :func:`label_sentences`. Null ids, null labels and empty texts are ignored, and an id with conflicting
    labels is treated as toxic. If either class has no examples, the model predicts nothing as toxic.
    """
    texts_df = docs.select(
        col(id_col).alias("id"), to_valid_utf8(text_col).alias("text")
    ).filter("text != ''")
    labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("boolean").alias("label")
    ).dropna()
    keys_df = (
        compute_text_keys(texts_df, "id")
        .distinct()
        .join(labels_df.groupBy("id").agg(F.max("label").alias("label")), "id")
    )
    sample = sample_texts(texts_df, keys_df, max_rows, max_bytes)
    model = train_on_texts(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), settings
    )
    # Release the memory used for training, which the Spark driver would otherwise hold until the application exits.
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Score each full text, adding ``score``, ``predicted`` and ``witness`` columns.

    ``score`` ranges from 0 to 1, ``predicted`` is 1 if the score is at least 0.5, and ``witness`` is the most toxic
    word. Texts without letters, including null and empty ones, get score 0 and a null witness. Empty input returns no
    rows. No shuffle is needed, and frequent words are scored only once per task.
    """
    score_udf = make_sliced_arrow_udf(
        model.score, "score double, predicted int, witness string", SLICE_BYTES
    )
    return add_struct_fields(docs, score_udf(to_valid_utf8(text_col)))


def train_on_texts(
    texts: pa.Array, is_toxic: np.ndarray, settings: KernelMachineSettings
) -> ToxicityModel:
    machine = train_on_sentences(*label_sentences(texts, is_toxic), settings)
    if not machine.landmarks:
        return ToxicityModel(machine)
    clean_words = extract_words(texts.filter(~is_toxic)).vocabulary
    model = ToxicityModel(machine)
    harmless = frozenset(
        word
        for word in model.insults
        if pc.any(pc.match_substring(clean_words, word)).as_py()
    )
    model = replace(model, harmless_parts=harmless)

    # Use every text twice to preserve the class balance. In the second copy, toxic texts' top words are obfuscated.
    margins, top_words = model.worst_words(texts)
    obfuscated_margins = [
        machine.margins(
            _generate_obfuscations(words.filter(is_toxic), every_place=False)[0]
        )
        for words in top_words
    ]
    augmented_margins = margins.copy()
    augmented_margins[is_toxic] = -np.sort(
        -np.column_stack(obfuscated_margins).clip(CLEAN_MARGIN, TOXIC_MARGIN)
    )
    return replace(
        model,
        calibration=_calibrate(
            np.vstack([margins, augmented_margins]), np.tile(is_toxic, 2)
        ),
    )


def train_on_sentences(
    sentences: pa.Array, is_toxic: np.ndarray, settings: KernelMachineSettings
) -> KernelMachine:
    """Train the SVM, alternating between fitting and mining hard negatives from the clean words.

    The witness of a toxic sentence is its word with the highest suspicion score. Up to half of the landmarks are the
    most frequent witnesses; the rest are the clean words closest to being misclassified.
    """
    witnesses, counts = _count_witness_words(sentences, is_toxic)
    top_witnesses = witnesses[: settings.landmarks // 2]
    # Adjacent words in clean sentences can also form windows by chance, and those must be classified as clean too.
    negatives, codes, *_ = extract_words(
        sentences.filter(~is_toxic), witnesses.filter(counts > 1).to_pylist()
    )
    if not len(negatives) or not len(witnesses):
        return KernelMachine(settings.kernel)
    negative_costs = np.sqrt(np.bincount(codes))

    obfuscations, witness_idx = _generate_obfuscations(witnesses, every_place=True)
    # A witness's obfuscations share the weight of its count minus one, as one occurrence may be chance or label noise.
    positive_costs = np.append(
        np.sqrt(counts), (np.sqrt(counts - 1) / np.bincount(witness_idx))[witness_idx]
    )
    positives = pa.concat_arrays([witnesses, obfuscations]).filter(positive_costs > 0)

    def fit(hard_idx: np.ndarray) -> KernelMachine:
        landmarks = pa.concat_arrays([top_witnesses, negatives.take(hard_idx)])[
            : settings.landmarks
        ]
        labels = np.repeat([1.0, -1.0], [len(positives), len(hard_idx)])
        costs = settings.cost * np.append(
            positive_costs[positive_costs > 0], negative_costs[hard_idx]
        )
        return fit_kernel_machine(
            settings.kernel,
            landmarks,
            pa.concat_arrays([positives, negatives.take(hard_idx)]),
            labels,
            costs,
        )

    # Start with the most frequent clean words, since a false positive on one of them would affect every text.
    hard_idx = np.argsort(-negative_costs, kind="stable")[: settings.hard_words]
    machine = fit(hard_idx)
    for _ in range(settings.passes):
        margins = machine.margins(negatives)
        losses = negative_costs * np.maximum(1 + margins, 0) ** 2
        losses[hard_idx] = 0
        hard_idx = np.union1d(
            hard_idx, np.argsort(-losses, kind="stable")[: settings.hard_words]
        )
        machine = fit(hard_idx[np.argsort(-margins[hard_idx], kind="stable")])
    return machine


def _count_witness_words(
    sentences: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the witness words of the toxic sentences and their sentence counts, most frequent first."""
    words = extract_words(sentences)
    top_idx = argmax_per_row(
        words.rows, compute_suspicion_scores(words, is_toxic)[words.codes]
    )
    codes, counts = np.unique(
        words.codes[top_idx[is_toxic[words.rows[top_idx]]]], return_counts=True
    )
    order = np.argsort(-counts, kind="stable")
    return words.vocabulary.take(codes[order]), counts[order]


def _generate_obfuscations(
    words: pa.Array, every_place: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return variants of each word with one random letter inserted, and the source row of each variant.

    The letter is inserted in the middle or, with ``every_place``, at each interior position in turn.
    """
    rng, variants = np.random.default_rng(0), []
    for row, word in enumerate(words.fill_null("").to_pylist()):
        for position in (
            range(1, max(len(word), 2)) if every_place else [len(word) // 2]
        ):
            variants.append(
                (
                    word[:position]
                    + chr(rng.integers(ord("a"), ord("z") + 1))
                    + word[position:],
                    row,
                )
            )
    obfuscations, rows = zip(*variants)
    return pa.array(obfuscations, pa.string()), np.array(rows)


def _calibrate(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression by projected gradient descent, keeping the margin weights non-negative."""
    features = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array(PRIOR_CALIBRATION)
    learning_rate = 1 / ((features**2).sum() / 4 + PRIOR_STRENGTH)
    weights = prior.copy()
    for _ in range(2000):
        errors = 1 / (1 + np.exp(-features @ weights)) - is_toxic
        weights -= learning_rate * (
            errors @ features + PRIOR_STRENGTH * (weights - prior)
        )
        weights[:-1] = weights[:-1].clip(min=0)
    return tuple(weights.tolist())
