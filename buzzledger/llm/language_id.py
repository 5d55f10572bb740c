"""Language identification with a byte-level convolutional neural network.

Each text is lowercased and split into fixed-length windows. Filters of several widths are convolved over a window's
one-hot encoded bytes, followed by ReLU, global max pooling and a softmax layer that outputs the window's probabilities.
A text's probabilities are the mean over all its windows, weighted by the number of letter bytes in each.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from buzzledger.llm.arrays import to_byte_buffer, enumerate_segments
from buzzledger.llm.frames import (
    add_struct_fields,
    make_sliced_arrow_udf,
    to_struct_array,
    to_valid_utf8,
)
from buzzledger.llm.training_sample import sample_texts, compute_text_keys

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"
# Pads short windows. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF
WINDOWS_PER_BATCH = 128
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class NetworkSettings:
    window: int = 64
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 24
    steps: int = 500
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """CNN weights. ``filters`` has one (width, 256, filters) array per width. The last row of ``dense`` is the bias."""

    languages: tuple[str, ...]
    window: int
    filters: tuple[np.ndarray, ...]
    dense: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Convolve windows of shape (position, window). With one-hot input, each filter tap is a table lookup."""
        feature_maps = []
        for kernel in self.filters:
            output_length = self.window - len(kernel) + 1
            feature_map = kernel[0].take(windows[:output_length], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    windows[offset : offset + output_length], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def classify(self, feature_maps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's pooled features, including a constant bias input, and its class probabilities."""
        pooled = [feature_map.max(axis=0).clip(min=0) for feature_map in feature_maps]
        features = np.concatenate([*pooled, np.ones_like(pooled[0][:, :1])], axis=1)
        logits = np.einsum("wf,fl->wl", features, self.dense)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        is_scorable = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        labels = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if is_scorable.any():
            probs = self._probabilities(texts.filter(is_scorable))
            labels[is_scorable], scores[is_scorable] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ], probs.max(axis=1)
        return to_struct_array(
            {"lang_pred": pa.array(labels, pa.string()), "score": scores}
        )

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_byte_buffer(pc.utf8_lower(texts))
        row_indices, window_indices = enumerate_segments(
            -(-np.diff(offsets) // self.window)
        )
        starts = offsets[row_indices] + window_indices * self.window
        ends = offsets[row_indices + 1]
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(row_indices), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            windows = _extract_windows(data, starts[batch], ends[batch], self.window)
            np.add.at(
                totals,
                row_indices[batch],
                self.classify(self.responses(windows))[1]
                * _extract_letter_bytes(windows)[:, None],
            )
        return totals / totals.sum(axis=1, keepdims=True)


def fit_language_model(
    docs_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageModel:
    """Train on a sample of labeled texts, with the ``max_rows`` and ``max_bytes`` limits split evenly across languages.

    Rows with a null label or no letters are excluded. If no rows remain, the model has no languages.
    """
    labeled_df = docs_df.select(
        to_valid_utf8(text_col).alias("text"),
        col(label_col).cast("string").alias("label"),
    )
    labeled_df = labeled_df.filter(
        col("label").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    sample = sample_texts(
        labeled_df, compute_text_keys(labeled_df, "label"), max_rows, max_bytes
    )
    return train_network(
        sample["text"].combine_chunks(), sample["label"].to_pylist(), settings
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and ``score``, its probability.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties
    are broken by the code point order of the language labels. Does not require a shuffle.
    """
    predict_udf = make_sliced_arrow_udf(
        model.predict, "lang_pred string, score double", SLICE_BYTES
    )
    return add_struct_fields(docs_df, predict_udf(to_valid_utf8(text_col)))


def train_network(
    texts: pa.Array, labels: list[str], settings: NetworkSettings
) -> LanguageModel:
    """Minimize the cross-entropy of random windows with Adam, sampling each language with equal probability."""
    languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    num_filters = settings.filters_per_width
    shapes = [
        *((width, 256, num_filters) for width in settings.widths),
        (len(settings.widths) * num_filters + 1, len(languages)),
    ]
    weights = [0.05 * rng.standard_normal(shape, np.float32) for shape in shapes]
    model = LanguageModel(
        tuple(languages), settings.window, tuple(weights[:-1]), weights[-1]
    )
    if len(languages) < 2:
        return model

    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    # Weight by the square root of length: longer texts are more informative but should not dominate their language.
    sampling_probs = np.sqrt(np.diff(offsets))
    sampling_probs /= len(languages) * np.bincount(class_ids, sampling_probs)[class_ids]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, settings.steps + 1):
        rows = rng.choice(len(class_ids), WINDOWS_PER_BATCH, p=sampling_probs)
        # Truncate some windows to simulate short texts and the final window of a text.
        lengths = np.minimum(
            rng.integers(4, 2 * settings.window, len(rows)), np.diff(offsets)[rows]
        )
        starts = rng.integers(
            offsets[rows], offsets[rows + 1] - np.minimum(lengths, settings.window) + 1
        )
        gradients = compute_gradients(
            model,
            _extract_windows(data, starts, starts + lengths, model.window),
            class_ids[rows],
        )
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
    return model


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, class_ids: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy for each filter array, followed by the dense layer's."""
    feature_maps = model.responses(windows)
    features, logit_grads = model.classify(feature_maps)
    logit_grads[np.arange(len(class_ids)), class_ids] -= 1
    logit_grads /= len(class_ids)
    pooled_grads = (np.einsum("wl,fl->wf", logit_grads, model.dense) * (features > 0))[
        :, :-1
    ]
    gradients = []
    for kernel, feature_map, pooled_grad in zip(
        model.filters, feature_maps, np.split(pooled_grads, len(feature_maps), axis=1)
    ):
        # Max pooling backpropagates only through the argmax position.
        max_positions, num_filters = feature_map.argmax(axis=0), kernel.shape[2]
        input_indices = np.stack(
            [
                np.take_along_axis(windows.T, max_positions + offset, axis=1)
                + 256 * offset
                for offset in range(len(kernel))
            ]
        )
        weight_indices = input_indices * num_filters + np.arange(num_filters)
        grad_values = np.broadcast_to(pooled_grad, input_indices.shape)
        gradients.append(
            np.bincount(
                weight_indices.ravel(), grad_values.ravel(), kernel.size
            ).reshape(kernel.shape)
        )
    return [*gradients, np.einsum("wf,wl->fl", features, logit_grads)]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_size: int
) -> np.ndarray:
    positions = starts + np.arange(window_size)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), PADDING_BYTE
    ).astype(np.intp)


def _extract_letter_bytes(windows: np.ndarray) -> np.ndarray:
    """Count the bytes in each lowercased window that can be part of a letter."""
    return (
        (windows >= ord("a")) & (windows <= ord("z"))
        | (windows >= 0x80) & (windows != PADDING_BYTE)
    ).sum(axis=0)
