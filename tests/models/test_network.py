import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from chartloom.models import descent
from chartloom.models.descent import minimise
from chartloom.models.network import (
    TrainingConfig,
    accumulate_gradient,
    initial_weights,
    predict,
)
from chartloom.models.training import (
    apply_networks,
    binary_targets,
    compute_base_rates,
    trainer_for,
)
from chartloom.sources.tables import create_local_table
from tests.support import compute_auc_from_rows, collect_rows

INPUTS = pa.array([[0, 2, 2], [], [1, 3], [3]])
TARGETS = pa.array([[0], [], [0, 1], [1]])
MULTI_HOT_TARGETS = np.array([[1, 0], [0, 0], [1, 1], [0, 1]])


def in_two_sequences(lists):
    return pa.ListArray.from_arrays([0, 3, 4], lists)


def generate_random_weights():
    rng = np.random.default_rng(10)
    return {
        name: rng.normal(size=array.shape)
        for name, array in initial_weights(5, 4, np.ones(2) / 2, 0).items()
    }


def compute_loss_and_gradient(weights, config, inputs, targets):
    gradient = {name: np.zeros_like(array) for name, array in weights.items()}
    return accumulate_gradient(gradient, weights, config, inputs, targets), gradient


@pytest.mark.parametrize(
    "arrange", [lambda lists: lists, in_two_sequences], ids=["bags", "sequences"]
)
@pytest.mark.parametrize(
    "recipe",
    [
        TrainingConfig(),
        TrainingConfig(margins=(0.1, 0.4)),
        TrainingConfig(None, (0.1, 0.4), 2.0, 0.3),
    ],
)
def test_gradient_matches_finite_differences_of_reference_loss(recipe, arrange):
    def compute_reference_loss(weights):
        probabilities = predict(weights, arrange(INPUTS))[1]
        signed_logits = np.log(probabilities / (1 - probabilities)) * (
            2 * MULTI_HOT_TARGETS - 1
        )
        adjusted_logits = (
            signed_logits - np.array(recipe.margins)[MULTI_HOT_TARGETS]
        ) * np.array(recipe.costs(weights))[MULTI_HOT_TARGETS]
        return np.log1p(np.exp(-adjusted_logits)).sum()

    base_weights = generate_random_weights()
    rng = np.random.default_rng(11)
    loss, gradient = compute_loss_and_gradient(
        base_weights, recipe, arrange(INPUTS), arrange(TARGETS)
    )
    assert loss == pytest.approx(compute_reference_loss(base_weights))
    for name, array in base_weights.items():
        delta = rng.normal(size=array.shape) * 1e-6
        loss_diff = compute_reference_loss(
            {**base_weights, name: array + delta}
        ) - compute_reference_loss({**base_weights, name: array - delta})
        assert np.sum(gradient[name] * delta) == pytest.approx(
            loss_diff / 2, rel=1e-4, abs=1e-14
        )


def test_frozen_hidden_layer_has_zero_gradient():
    _, gradient = compute_loss_and_gradient(
        generate_random_weights(), TrainingConfig(freeze_hidden=True), INPUTS, TARGETS
    )
    assert [name for name, array in gradient.items() if array.any()] == [
        "output",
        "output_bias",
    ]


@pytest.mark.parametrize("one, other", [(0, 1), (2, 3), (0, 40), (58, 59)])
def test_swapping_any_two_visits_changes_the_embedding(one, other):
    visits = [[code] for code in range(60)]
    swapped = [
        visits[{one: other, other: one}.get(index, index)] for index in range(60)
    ]
    hidden, _ = predict(
        initial_weights(60, 32, np.full(60, 0.1), 0),
        pa.array([visits, swapped, visits]),
    )
    assert np.abs(hidden[0] - hidden[1]).max() > 1e-3 and np.array_equal(
        hidden[0], hidden[2]
    )


def test_rejects_network_too_large_to_broadcast():
    with pytest.raises(ValueError, match="too many weights"):
        initial_weights(2**24, 8, np.ones(1), 0)


def test_minimise_finds_minimum_or_reports_non_convergence(monkeypatch):
    def rosenbrock(point):
        (x, y), residual = point, point[1] - point[0] ** 2
        return 1 + (1 - x) ** 2 + 100 * residual**2, np.array(
            [2 * (x - 1) - 400 * x * residual, 200 * residual]
        )

    result = minimise(rosenbrock, np.zeros(2), 1e-14)
    assert result.point == pytest.approx([1, 1], abs=1e-5) and result.progress.converged
    monkeypatch.setattr(descent, "MAX_ITERATIONS", 5)
    assert not minimise(rosenbrock, np.zeros(2), 1e-14).progress.converged


def test_small_steps_do_not_imply_convergence_and_descent_resumes_exactly():
    def quadratic(point):
        return 100 + point @ (point * [1, 30]), 2 * point * [1, 30]

    small_step_run = minimise(
        quadratic, np.ones(2), 1e-3, learning_rate=1e-6, n_iterations=9
    )
    assert (
        len(small_step_run.progress.losses) == 10
        and not small_step_run.progress.converged
    )
    full_run = minimise(quadratic, np.ones(2), 1e-3, learning_rate=1.0, n_iterations=5)
    partial_run = minimise(
        quadratic, np.ones(2), 1e-3, learning_rate=1.0, n_iterations=2
    )
    assert (
        minimise(
            quadratic, partial_run.point, 1e-3, learning_rate=1.0, n_iterations=3
        ).point
        == full_run.point
    ).all()


def test_failed_line_search_reports_non_convergence():
    assert not minimise(
        lambda point: (1 + point.sum(), -np.ones(1)), np.zeros(1), 1e-3
    ).progress.converged


def test_training_on_sparse_signal_matches_on_one_and_eight_cores(spark, monkeypatch):
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 400, (6_000, 6))
    labels = rng.random(6_000) < np.where((codes < 10).any(axis=1), 0.8, 0.02)
    rows = list(zip(range(6_000), codes.tolist(), labels.astype(int).tolist()))
    samples_df = create_local_table(spark, rows, "id int, inputs array<int>, label int")
    train_df = samples_df.filter("id < 5000").withColumn(
        "targets", binary_targets("label")
    )
    assert compute_base_rates(train_df, 1) == pytest.approx(
        [labels[:5_000].mean()], abs=1e-3
    )
    prior = initial_weights(400, 4, compute_base_rates(train_df, 1), 0)

    def train_and_score_holdout(n_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        with trainer_for(train_df, prior) as trainer:
            network = trainer.train(prior, TrainingConfig())
            assert (
                trainer.shards.rdd.getNumPartitions() == n_cores
                and network.progress.converged
            )
        scored_df = apply_networks(
            samples_df.filter("id >= 5000"), [network.weights]
        ).orderBy("id")
        return collect_rows(scored_df.selectExpr("label", "probabilities[0] AS score"))

    serial_rows = train_and_score_holdout(1)
    parallel_rows = train_and_score_holdout(8)
    assert [row["score"] for row in parallel_rows] == pytest.approx(
        [row["score"] for row in serial_rows], abs=1e-9
    )
    assert compute_auc_from_rows(parallel_rows) > 0.88
