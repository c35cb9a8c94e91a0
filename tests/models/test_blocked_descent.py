"""Test that blocked training, which keeps large models' weights on the executors, matches training with collected gradients."""

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pytest import approx

from chartloom.models import blocked_descent, training
from chartloom.models.network import TrainingConfig, initial_weights
from chartloom.models.training import trainer_for
from chartloom.sources.tables import create_local_table


@pytest.fixture(scope="module")
def samples(spark):
    codes = np.random.default_rng(0).integers(0, 45, (500, 4))
    rows = [(bag.tolist(), [0] * int((bag < 5).any())) for bag in codes]
    return create_local_table(
        spark, [*rows, ([], [0])], "inputs array<int>, targets array<int>"
    )


def train_collected_and_blocked(samples, monkeypatch, init_weights, config):
    with trainer_for(samples, init_weights) as trainer:
        collected_fit = trainer.train(init_weights, config)
        monkeypatch.setattr(training, "MAX_GATHERED_NUMBERS", 0)
        monkeypatch.setattr(blocked_descent, "WEIGHTS_PER_BLOCK", 60)
        monkeypatch.setattr(
            training, "sum_gradients", lambda *_: pytest.fail("a gradient was gathered")
        )
        return collected_fit, trainer.train(init_weights, config)


def test_blocked_training_matches_baseline_without_collecting_gradients(
    samples, monkeypatch
):
    init_weights = initial_weights(50, 3, np.array([0.4]), 0)
    config = TrainingConfig(margins=(0.1, 0.2), penalty=10.0)
    collected_fit, blocked_fit = train_collected_and_blocked(
        samples, monkeypatch, init_weights, config
    )
    assert blocked_fit.progress.converged and blocked_fit.progress.losses == approx(
        collected_fit.progress.losses, rel=1e-6
    )
    assert all(
        blocked_fit.weights[name] == approx(array, abs=1e-5)
        for name, array in collected_fit.weights.items()
    )


def test_blocked_training_learns_costs_without_updating_frozen_layer(
    samples, monkeypatch
):
    init_weights = initial_weights(50, 3, np.array([0.4]), 0)
    config = TrainingConfig(miss_ratio=1.5, freeze_hidden=True)
    collected_fit, blocked_fit = train_collected_and_blocked(
        samples, monkeypatch, init_weights, config
    )
    assert np.array_equal(blocked_fit.weights["embedding"], init_weights["embedding"])
    assert (
        config.costs(blocked_fit.weights)
        == approx(config.costs(collected_fit.weights), rel=1e-6)
        != config.costs(init_weights)
    )


def test_large_frozen_layer_is_not_collected_to_driver(samples, monkeypatch):
    init_weights = initial_weights(50_000, 3, np.array([0.4]), 0)
    collected_bytes = []

    def spy_collect(rdd, original_collect=RDD.collect):
        collected_bytes.append(len(pickle.dumps(rows := original_collect(rdd))))
        return rows

    monkeypatch.setattr(training, "MAX_GATHERED_NUMBERS", 0)
    monkeypatch.setattr(RDD, "collect", spy_collect)
    with trainer_for(samples, init_weights) as trainer:
        frozen_fit = trainer.train(init_weights, TrainingConfig(freeze_hidden=True))
    assert np.array_equal(frozen_fit.weights["embedding"], init_weights["embedding"])
    assert 0 < sum(collected_bytes) < init_weights["embedding"].nbytes / 10
