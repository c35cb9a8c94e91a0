"""Test that large bag-of-tokens logistic regression keeps its weights on the executors and matches the MLlib fit."""

import numpy as np
import pytest
from pytest import approx

from chartloom.models import classifiers
from chartloom.models.classifiers import fit_classifier
from chartloom.sources.tables import create_local_table


@pytest.fixture(scope="module")
def bags(spark):
    codes = np.random.default_rng(0).integers(0, 30, (500, 4))
    rows = [
        (row_id, bag.tolist(), int((bag < 3).any())) for row_id, bag in enumerate(codes)
    ]
    return create_local_table(
        spark, [*rows, (-1, [], 1)], "id int, features array<int>, label int"
    )


@pytest.fixture(scope="module")
def large(bags):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(classifiers, "MAX_GATHERED_NUMBERS", 0)
        monkeypatch.setattr(
            classifiers,
            "LogisticRegression",
            lambda **_: pytest.fail("gradients would be gathered"),
        )
        return fit_classifier(bags, penalty=3.0)


def collect_scores(classifier, df):
    return classifier.score(df).toArrow().sort_by("id")["score"].to_pylist()


def test_large_regression_matches_mllib_loss_and_scores(bags, large):
    mllib_model = fit_classifier(bags, penalty=3.0)
    assert large.progress.converged and large.progress.losses[-1] == approx(
        mllib_model.progress.losses[-1], rel=1e-5
    )
    assert collect_scores(large, bags) == approx(
        collect_scores(mllib_model, bags), abs=1e-3
    )


def test_saved_large_regression_preserves_scores_and_ignores_unseen_tokens(
    spark, bags, large, tmp_path
):
    large.save(str(tmp_path / "model"))
    loaded_model = classifiers.Classifier.load(spark, str(tmp_path / "model"))
    assert collect_scores(
        loaded_model, bags.selectExpr("id", "array_append(features, 99) AS features")
    ) == collect_scores(large, bags)
