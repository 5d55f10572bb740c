"""An SVM using the gap-weighted subsequence kernel of Lodhi et al. (2002) with a Nystroem approximation."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buzzledger.llm.arrays import (
    to_byte_buffer,
    decode_code_points,
    lengths_to_offsets,
    splitmix64,
)

# Subsequences are hashed to feature ids of this many bits. In sort keys, the bits below the id hold the gap size.
FEATURE_BITS = 21
GAP_BITS = 4
WORDS_PER_STEP = 1024
NEWTON_STEPS = 30
MARGIN_CACHE_SIZE = 1 << 17


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of ``length`` characters, including a boundary marker at each end.

    Each occurrence is weighted by ``decay`` to the power of the number of skipped characters, and is ignored if it
    skips more than ``max_gap``. The kernel is normalised, so identical words have similarity 1.
    """

    length: int = 3
    decay: float = 0.7
    max_gap: int = 3

    def occurrences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, hashed subsequence features and normalised weights for batches of equal-length words."""
        code_points = decode_code_points(to_byte_buffer(words)[0])
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        multipliers = splitmix64(np.arange(self.length)).astype(np.uint32) | 1
        decays = (self.decay ** np.arange(self.max_gap + 1)).astype(np.float32)
        patterns = np.array(
            [
                (0, *rest)
                for rest in combinations(
                    range(1, self.length + self.max_gap), self.length - 1
                )
            ]
        )
        for length in np.unique(lengths[lengths + 2 >= self.length]):
            positions = (np.arange(length + 2)[:, None, None] + patterns).reshape(
                -1, self.length
            )
            positions = positions[positions[:, -1] < length + 2]
            gaps = (positions[:, -1] - positions[:, 0] + 1 - self.length).astype(
                np.uint32
            )
            bucket_rows = np.flatnonzero(lengths == length)
            for rows in np.split(
                bucket_rows, range(WORDS_PER_STEP, len(bucket_rows), WORDS_PER_STEP)
            ):
                padded = np.ones((len(rows), length + 2), np.uint32)
                padded[:, 1:-1] = code_points[offsets[rows, None] + np.arange(length)]
                hashes = sum(
                    (padded * factor).take(idx, axis=1)
                    for factor, idx in zip(multipliers, positions.T)
                )
                features = hashes >> 32 - FEATURE_BITS
                yield rows, features, decays[gaps] / _compute_norms(
                    features, gaps, decays
                )[:, None]

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        landmark_batches = list(self.occurrences(landmarks))
        unique_features = np.unique(
            np.concatenate([features.ravel() for _, features, _ in landmark_batches])
        )
        slots = np.full(1 << FEATURE_BITS, len(unique_features), np.int32)
        slots[unique_features] = np.arange(len(unique_features))
        vectors = np.zeros((len(unique_features) + 1, len(landmarks)), np.float32)
        for rows, features, weights in landmark_batches:
            np.add.at(vectors, (slots[features], rows[:, None]), weights)
        values = np.zeros((len(words), len(landmarks)), np.float32)
        for rows, features, weights in self.occurrences(words):
            values[rows] = sum(
                vectors[slot] * weight[:, None]
                for slot, weight in zip(slots[features].T, weights.T)
            )
        return values


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM. A word's margin is ``bias`` plus the coefficient-weighted sum of its landmark kernel values."""

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0

    def margins(self, words: pa.Array) -> np.ndarray:
        result = np.full(len(words), self.bias)
        for rows, features, weights in self.kernel.occurrences(words):
            result[rows] += (self._subsequence_weights.take(features) * weights).sum(
                axis=1, dtype=np.float64
            )
        return result

    @cached_property
    def _subsequence_weights(self) -> np.ndarray:
        """Feature weights summed over all landmarks up front, so scoring cost is independent of the landmark count."""
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        coefficients = np.array(self.coefficients, np.float32)
        for rows, features, weights in self.kernel.occurrences(
            pa.array(self.landmarks, pa.string())
        ):
            np.add.at(table, features, weights * coefficients[rows, None])
        return table


class MarginCache:
    """Cache the margins of the first ``capacity`` words seen, without eviction. Frequent words tend to appear early."""

    def __init__(self, machine: KernelMachine, capacity: int = MARGIN_CACHE_SIZE):
        self.machine, self.capacity = machine, capacity
        self.words = pa.array([], pa.string())
        self._margins = np.empty(0)

    def margins(self, words: pa.Array) -> np.ndarray:
        indices = pc.index_in(words, self.words)
        is_new = np.asarray(indices.is_null())
        new_words = words.filter(is_new)
        result = np.empty(len(words))
        result[~is_new], result[is_new] = self._margins[
            indices.drop_null().to_numpy()
        ], self.machine.margins(new_words)
        if free_slots := self.capacity - len(self.words):
            self.words = pa.concat_arrays([self.words, new_words[:free_slots]])
            self._margins = np.append(self._margins, result[is_new][:free_slots])
        return result


def fit_kernel_machine(
    kernel: SubsequenceKernel,
    landmarks: pa.Array,
    words: pa.Array,
    labels: np.ndarray,
    costs: np.ndarray,
) -> KernelMachine:
    """Fit an SVM to words with ``labels`` of 1 or -1, weighting each word's squared hinge loss by ``costs``.

    The Nystroem feature map multiplies a word's kernel values against the landmarks by the inverse square root of the
    landmark kernel matrix. The SVM is linear in that space and is solved by Newton's method (Keerthi and DeCoste, 2005).
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(landmarks, landmarks).astype(np.float64)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    samples = labels[:, None] * np.column_stack(
        [kernel.matrix(words, landmarks) @ whitening, np.ones(len(words))]
    )
    # Regularise the bias towards -1 so that a word unlike any landmark is classified as negative.
    prior = np.append(np.zeros(whitening.shape[1]), -1.0)

    def objective(params: np.ndarray) -> float:
        return (
            np.sum((params - prior) ** 2)
            + costs @ np.maximum(1 - samples @ params, 0) ** 2
        )

    params = prior
    for _ in range(NEWTON_STEPS):
        active = samples @ params <= 1
        weighted = samples[active].T * costs[active]
        step = (
            np.linalg.solve(
                np.eye(len(params)) + weighted @ samples[active],
                prior + weighted.sum(axis=1),
            )
            - params
        )
        prev_loss, params = objective(params), min(
            (params + step / 2**i for i in range(6)), key=objective
        )
        if objective(params) > 0.999 * prev_loss:
            break
    coefficients = whitening @ params[:-1]
    return KernelMachine(
        kernel,
        tuple(landmarks.to_pylist()),
        tuple(coefficients.tolist()),
        float(params[-1]),
    )


def _compute_norms(
    features: np.ndarray, gaps: np.ndarray, decays: np.ndarray
) -> np.ndarray:
    """Compute the L2 norm of each word's feature vector, after summing repeated occurrences of a subsequence."""
    keys = np.sort(features << GAP_BITS | gaps, axis=1)
    is_run_start = np.ones(keys.shape, bool)
    is_run_start[:, 1:] = keys[:, 1:] ^ keys[:, :-1] >= 1 << GAP_BITS
    run_ids = np.cumsum(is_run_start) - 1
    sums = np.bincount(run_ids, decays.take(keys.ravel() & (1 << GAP_BITS) - 1))
    return np.sqrt(np.add.reduceat(sums**2, run_ids[:: keys.shape[1]])).astype(
        np.float32
    )
