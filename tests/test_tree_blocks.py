"""Tests for block-wise scoring of tree splits across many windows."""

import tracemalloc

import numpy as np
import pytest

from orbitherm.models.ensembles import CANDIDATES
from orbitherm.models.trees import EnsembleTrainer


@pytest.fixture(scope="module")
def windows():
    rng = np.random.RandomState(0)
    x = rng.rand(96, 29, 40) * (rng.rand(96, 1, 40) < rng.rand(96, 1, 1))
    return x, rng.rand(96, 29), np.tile(np.arange(29) < 23, (96, 1))


@pytest.mark.parametrize("name", CANDIDATES)
def test_batched_and_single_window_training_produce_same_trees(windows, name):
    batched_model = EnsembleTrainer(*windows, seed=1).fit(CANDIDATES[name])
    for window_idx in (0, 50, 95):
        single_model = EnsembleTrainer(
            *(array[[window_idx]] for array in windows), seed=1
        ).fit(CANDIDATES[name])
        for batched_array, single_array in zip(batched_model, single_model):
            np.testing.assert_array_equal(batched_array[window_idx], single_array[0])


def test_split_scoring_peak_memory_is_bounded(windows):
    trainer = EnsembleTrainer(*windows, seed=1)
    tracemalloc.start()
    trainer.fit(CANDIDATES["forest"])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 30e6
