import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from chartloom.models import classifiers
from chartloom.models.classifiers import Classifier, fit_classifier, grid_search
from chartloom.models.clustering import kmeans_clusters
from chartloom.models.linear import fit_linear, fit_principal_axes
from chartloom.models.scoring import SavedModel, score_batches
from chartloom.models.word_vectors import fit_word2vec
from chartloom.sources.tables import create_local_table
from tests.support import assert_same_rows, compute_auc_from_rows, collect_rows


@pytest.fixture(scope="module")
def points(spark):
    matrix = np.random.default_rng(11).normal(size=(400, 2))
    rows = [(n, row, int(row[0] > row[1])) for n, row in enumerate(matrix)]
    return create_local_table(spark, rows, "id int, features array<double>, label int")


def test_least_squares_recovers_true_coefficients(points):
    a, b = F.col("features")[0], F.col("features")[1]
    columns = {
        "a": a,
        "b": b,
        "both": a + 2 * b,
        "flat": F.lit(0.1),
        "y": 3 * a - 0.5 * b + 7,
    }
    train_df = points.withColumns(columns)
    fit = fit_linear(train_df, ["a", "b"], "y")
    assert (fit.intercept, fit.weights) == (approx(7), approx({"a": 3, "b": -0.5}))
    assert fit_linear(train_df, ["a", "b", "both"], "y") is None
    assert fit_linear(train_df, ["a", "flat"], "y") is None


@pytest.mark.parametrize("hidden", [(), (4,)])
def test_saved_classifier_has_high_holdout_auc(spark, points, tmp_path, hidden):
    fit_classifier(points.filter("id < 300"), width=2, hidden=hidden).save(
        str(tmp_path / "model")
    )
    assert (
        compute_auc_from_rows(
            collect_rows(
                Classifier.load(spark, str(tmp_path / "model")).score(
                    points.filter("id >= 300")
                )
            )
        )
        > 0.98
    )


@pytest.mark.parametrize("label", [0, 1])
def test_classifier_handles_single_class_training_data(spark, label):
    train_df = create_local_table(
        spark,
        [(["a"], label), (["b"], label), ([], label)],
        "features array<string>, label int",
    )
    assert all(
        0 < abs(row["score"] - label) < 0.5
        for row in collect_rows(fit_classifier(train_df, width=16).score(train_df))
    )


def test_saved_model_maps_each_token_to_distinct_feature(spark, tmp_path):
    train_df = spark.range(3_000).selectExpr(
        "array(concat('code', id)) AS features", "int(id % 2) AS label"
    )
    model = fit_classifier(train_df, penalty=0.01)
    assert (
        model.progress.converged
        and model.progress.losses[-1] < model.progress.losses[0] / 2
    )
    model.save(str(tmp_path / "model"))
    loaded_model = Classifier.load(spark, str(tmp_path / "model"))
    assert all(
        abs(row["score"] - row["label"]) < 0.1
        for row in collect_rows(loaded_model.score(train_df))
    )
    assert loaded_model.score(
        spark.range(1).selectExpr("array('unseen') AS features")
    ).first()[0] == approx(0.5)


def test_grid_search_selects_best_candidate_by_validation_metric(points):
    param_grid = [{"width": 2, "penalty": 1e7}, {"width": 2, "penalty": 0.1}]
    best_model, results_df = grid_search(
        points.filter("id < 300"), points.filter("id >= 300"), param_grid, "brier_skill"
    )
    assert dict(results_df.select("candidate", "is_best").collect()) == {
        0: False,
        1: True,
    }
    assert max(row["score"] for row in collect_rows(best_model.score(points))) > 0.9


def test_rejects_vocabulary_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_FEATURES", 5)
    with pytest.raises(ValueError, match="distinct tokens"):
        fit_classifier(
            spark.range(9).selectExpr("array(id) AS features", "int(id % 2) AS label")
        )


def test_clusters_do_not_depend_on_row_order(points):
    def assign_clusters(df):
        return kmeans_clusters(df, "id", "features", size=2, k=3)

    assert_same_rows(
        assign_clusters(points),
        assign_clusters(points.repartition(5).sortWithinPartitions(F.desc("id"))),
    )


def test_pca_and_kmeans_handle_zero_variance(spark):
    constant_df = create_local_table(
        spark, [(n, [0.1, 1e9]) for n in range(7)], "id int, v array<double>"
    )
    axes = fit_principal_axes(constant_df, "v", size=2, k=2)
    assert constant_df.select(axes.coordinates("v")).distinct().collect()[0][0] == [
        0.0,
        0.0,
    ]
    assert {
        row["cluster"]
        for row in collect_rows(kmeans_clusters(constant_df, "id", "v", size=2))
    } == {0}


def test_word2vec_separates_topics_regardless_of_partitioning(spark, crowded):
    rng = np.random.default_rng(12)
    texts = [
        ([f"{topic}{n}" for n in rng.integers(0, 10, 30)],) for topic in "ab" * 150
    ]
    texts += [*[(["lonely"],)] * 20, (["rare"],), ([],)]

    def fit_embeddings(session, n_partitions):
        corpus_df = create_local_table(
            session, texts, "words array<string>"
        ).repartition(n_partitions)
        return sorted(
            collect_rows(fit_word2vec(corpus_df, "words", size=32)),
            key=lambda row: row["token"],
        )

    embeddings = fit_embeddings(spark, 1)
    assert embeddings == fit_embeddings(crowded, 8)
    assert [row["token"] for row in embeddings[20:]] == ["lonely"] and any(
        embeddings[20]["vector"]
    )
    similarity = np.corrcoef([row["vector"] for row in embeddings[:20]])
    assert (
        min(similarity[:10, :10].min(), similarity[10:, 10:].min())
        > similarity[:10, 10:].max()
    )


def test_score_batches_supports_custom_model_loader(spark, tmp_path):
    (tmp_path / "factor.txt").write_text("3")

    def load_model(content):
        return lambda words: {
            "score": [int(content) * len(word) for word in words.to_pylist()]
        }

    words_df = create_local_table(spark, [(1, "ab"), (2, "")], "id int, word string")
    scored_df = score_batches(
        words_df,
        SavedModel(str(tmp_path / "factor.txt"), load_model, "score int"),
        ["word"],
    )
    assert dict(scored_df.collect()) == {1: 6, 2: 0}
