import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from buzzledger.llm.language_id import (
    LanguageModel,
    NetworkSettings,
    compute_gradients,
    train_network,
)


def languages(model: LanguageModel, texts: list[str]) -> list[str]:
    return model.predict(pa.array(texts)).field("lang_pred").to_pylist()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    filters = (rng.normal(size=(2, 256, 3)), rng.normal(size=(3, 256, 3)))
    model = LanguageModel(("aa", "bb"), 8, filters, rng.normal(size=(7, 2)))
    windows = rng.integers(0, 6, (8, 5))
    labels = rng.integers(0, 2, 5)

    def compute_loss() -> float:
        return -np.log(
            model.classify(model.responses(windows))[1][np.arange(5), labels]
        ).mean()

    for weights, gradient in zip(
        (*filters, model.dense), compute_gradients(model, windows, labels)
    ):
        baseline_loss = compute_loss()
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_training_handles_single_language_and_empty_input():
    assert languages(
        train_network(pa.array(["abc"]), ["aa"], NetworkSettings()), ["한", "1"]
    ) == ["aa", "und"]
    assert languages(
        train_network(pa.array([], pa.string()), [], NetworkSettings()), ["abc"]
    ) == ["und"]
