import pytest

from chartloom.models.halving import successive_halving


def test_top_half_of_candidates_resume_training_with_equal_budgets(spark):
    def train(rung, candidate, state):
        return [*(state or []), rung.added_epochs]

    def evaluate(rung, states):
        return {candidate: scores[candidate][rung.number - 1] for candidate in states}

    scores = {
        "a": [0.5, 0.6, 0.9],
        "b": [0.7, 0.8, 0.8],
        "c": [None],
        "d": [0.5, 0.6],
        "e": [0.5],
    }
    history = successive_halving(spark, list(scores), [1, 3, 9], train, evaluate)
    assert ["".join(trial.setting for trial in ranking) for ranking in history] == [
        "badec",
        "bad",
        "ab",
    ]
    assert [trial.state for trial in history[-1]] == [[1, 2, 6]] * 2


@pytest.mark.parametrize(
    "settings, budgets", [([], [1]), (["a"], []), (["a"], [0, 1]), (["a"], [2, 2])]
)
def test_rejects_empty_settings_and_invalid_budgets(spark, settings, budgets):
    with pytest.raises(ValueError, match="budgets that rise"):
        successive_halving(spark, settings, budgets, print, print)
