import csv
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pytest import approx

from chartloom.plans import diagnoses
from chartloom.plans.diagnoses.heart_failure import score_synthetic_records
from chartloom.plans.diagnoses.synthesis import generate_records
from chartloom.sources.tables import create_local_table
from tests.support import (
    assert_principal_coordinates,
    assert_same_rows,
    assert_valid_split,
    compute_auc_from_rows,
    group_rows,
    only,
    collect_rows,
    runs,
)


@runs(diagnoses.diagnosis_visit_table, "sf0.01", "awkward")
def test_visit_table_is_split_by_patient_and_exported(run):
    columns = run.table.column_names[:-1]
    expected = [
        {**row, "icd9": ";".join(map(str, row["codes"]))}
        for row in run.stated("diagnosis_visits")
    ]
    assert_same_rows(only(run.rows, *columns), only(expected, *columns))
    assert_valid_split(run.rows, "subject_id", train=8, test=2)
    for split, rows in group_rows(run.rows, "split").items():
        files = Path(run.workspace.root).glob(
            f"visit_table_csv/v0001/split={split}/*.csv"
        )
        exported = [
            line
            for file in files
            for line in csv.DictReader(file.read_text().splitlines())
        ]
        assert_same_rows(
            exported, [{name: str(row[name]) for name in columns} for row in rows]
        )
    assert len(run.stored("categories")) == len(
        {code for row in expected for code in row["codes"]}
    )
    assert [
        row["n_rows"] > 0 for row in run.stored("reports/visit_table_exclusions")
    ] == [True, True]


@runs(diagnoses.diagnosis_visit_table, "sf0.01", "awkward")
def test_visit_table_reports_excluded_diagnosis_count(run):
    retained_ids = {row["hadm_id"] for row in run.rows}
    codes = pq.read_table(f"{run.data_dir}/visit_codes.parquet").to_pylist()
    hadm_ids = [
        row["hadm_id"]
        for row in codes
        if row["source_table"] == "DIAGNOSES_ICD" and row["code"]
    ]
    exclusion_counts = {
        row["reason"]: row["n_rows"]
        for row in run.stored("reports/visit_table_exclusions")
    }
    assert exclusion_counts["diagnoses_without_kept_admission"] == sum(
        hadm_id not in retained_ids for hadm_id in hadm_ids
    )


@runs(diagnoses.last_visit_mortality_model, "sf0.1")
def test_last_visit_model_predicts_mortality(run):
    assert_valid_split(run.rows, "subject_id", train=8, test=2)
    assert all(
        compute_auc_from_rows(rows) > 0.6
        for rows in group_rows(run.rows, "split").values()
    )
    visits = sorted(run.stated("diagnosis_visits"), key=lambda visit: visit["visit_no"])
    last_codes = {visit["subject_id"]: frozenset(visit["codes"]) for visit in visits}
    assert len(run.rows) == len(last_codes)
    assert len(
        {(last_codes[row["subject_id"]], row["score"]) for row in run.rows}
    ) == len(set(last_codes.values()))


@runs(diagnoses.visit_history_mortality_model, "sf0.1")
def test_visit_history_model_predicts_mortality(run):
    assert_valid_split(run.rows, "subject_id", train=7, test=3)
    assert_same_rows(
        *(
            only(rows, "subject_id", "n_visits")
            for rows in (run.rows, run.stated("visit_sequences"))
        )
    )
    assert all(
        compute_auc_from_rows(rows) > 0.6
        for rows in group_rows(run.rows, "split").values()
    )


@runs(diagnoses.heart_failure_model, "sf0.1")
def test_other_diagnoses_predict_heart_failure_without_label_leakage(run):
    assert_valid_split(run.rows, "subject_id", train=8, val=2)
    assert all(
        0.7 < compute_auc_from_rows(rows) < 0.99
        for rows in group_rows(run.rows, "split").values()
    )


@runs(diagnoses.heart_failure_grid_search, "sf0.1")
def test_grid_search_metrics_match_stored_scores(run):
    scores = group_rows(
        run.stored("scores/heart_failure_grid"), "learning_rate", "width"
    )
    assert set(scores) == {(1.0, 4), (1.0, 128), (0.001, 4), (0.001, 128)}
    for row in run.rows:
        val_rows = scores[row["learning_rate"], row["width"]]
        assert (row["n_val"], row["val_auc"]) == (
            len(val_rows),
            approx(compute_auc_from_rows(val_rows)),
        )
    [best] = [row for row in run.rows if row["is_best"]]
    assert best["val_auc"] == max(row["val_auc"] for row in run.rows) > 0.7


@runs(diagnoses.heart_failure_grid_search, "sf0.1")
def test_grid_search_uses_equal_steps_and_successive_halving_selects_same_model(
    spark, run, tmp_path
):
    steps_by_model = group_rows(run.stored("reports/heart_failure_grid_fit"), "model")
    assert [len(steps) for steps in steps_by_model.values()] == [
        6
    ] * 4 and not steps_by_model["rate 0.001, width 4"][0]["converged"]

    halving_rows = collect_rows(
        diagnoses.halving_model_search(spark, run.data_dir, str(tmp_path))
    )
    trials = group_rows(halving_rows, "rung", "n_epochs", "learning_rate", "width")
    assert sorted(key[:2] for key in trials) == [*[(1, 1)] * 4, (2, 3), (2, 3), (3, 5)]
    assert all(
        list(group_rows(rows, "val_auc")) == [approx(compute_auc_from_rows(rows))]
        for rows in trials.values()
    )
    for rung, n_promoted in [(1, 2), (2, 1)]:
        ranked = sorted(
            (key for key in trials if key[0] == rung),
            key=lambda key: -trials[key][0]["val_auc"],
        )
        assert {key[2:] for key in ranked[:n_promoted]} == {
            key[2:] for key in trials if key[0] == rung + 1
        }

    [best_params] = [
        (row["learning_rate"], row["width"]) for row in run.rows if row["is_best"]
    ]
    grid_scores = group_rows(
        run.stored("scores/heart_failure_grid"), "learning_rate", "width"
    )[best_params]
    assert_same_rows(
        *(
            only(rows, "subject_id", "score")
            for rows in (trials[3, 5, *best_params], grid_scores)
        )
    )
    assert len(list(tmp_path.glob("checkpoints/*/*"))) == 7 and list(
        tmp_path.glob("models/*halving/*/weights.npz")
    )


@runs(diagnoses.mortality_perceptron, "sf0.1")
def test_perceptron_scores_match_output_layer_and_all_epochs_are_reported(run):
    assert_valid_split(run.rows, "subject_id", train=8, test=2)
    assert all(
        compute_auc_from_rows(rows) > 0.6
        for rows in group_rows(run.rows, "split").values()
    )
    hidden, weights = (
        np.array([row[name] for row in run.rows])
        for name in ("hidden", "output_weights")
    )
    logits = run.table["output_bias"].to_numpy() + (hidden.clip(0) * weights).sum(
        axis=1
    )
    assert hidden.shape[1] == 16 and hidden.min() < 0 and (weights == weights[0]).all()
    assert run.table["score"].to_numpy() == approx(1 / (1 + np.exp(-logits)))

    epochs = sorted(
        run.stored("reports/mortality_perceptron_epochs"),
        key=lambda row: row["epoch_no"],
    )
    assert [row["epoch_no"] for row in epochs] == list(range(1, 61))
    assert epochs[-1]["train_loss"] < epochs[0]["train_loss"]
    assert epochs[-1]["roc_auc"] == approx(
        compute_auc_from_rows(group_rows(run.rows, "split")["test"])
    )


@runs(diagnoses.heart_failure_explanations, "sf0.1", "awkward")
def test_contributions_reproduce_patient_scores(run):
    admission_keys = {
        (row["subject_id"], row["hadm_id"])
        for row in run.input("admissions", "subject_id", "hadm_id")
    }
    diagnosis_rows = [
        row
        for row in run.input("visit_codes")
        if row["source_table"] == "DIAGNOSES_ICD" and row["code"]
    ]
    visit_categories = {
        (
            row["subject_id"],
            row["hadm_id"],
            row["code"][: 3 + row["code"].startswith("E")],
        )
        for row in diagnosis_rows
    }
    positive_ids = {
        subject_id for subject_id, _, category in visit_categories if category == "428"
    }
    expected = [
        (*key, key[0] in positive_ids)
        for key in visit_categories
        if key[:2] in admission_keys and key[2] != "428"
    ]
    assert sorted(tuple(row.values())[:4] for row in run.rows) == sorted(expected)
    assert_valid_split(run.rows, "subject_id", train=8, val=2)
    for rows in group_rows(run.rows, "subject_id").values():
        [(bias, score)] = group_rows(rows, "bias", "score")
        assert sum(
            attention for _, attention in group_rows(rows, "hadm_id", "attention")
        ) == approx(1)
        assert score == approx(
            1 / (1 + np.exp(-bias - sum(row["contribution"] for row in rows)))
        )


@runs(diagnoses.heart_failure_explanations, "sf0.1")
def test_category_contributions_correlate_with_heart_failure_rate(run):
    patients = [rows[0] for rows in group_rows(run.rows, "subject_id").values()]
    assert all(
        compute_auc_from_rows(rows) > 0.7
        for rows in group_rows(patients, "split").values()
    )
    visits = group_rows(run.rows, "subject_id", "hadm_id")
    n_visits = Counter(subject_id for subject_id, _ in visits)
    assert any(
        abs(rows[0]["attention"] - 1 / n_visits[subject_id]) > 0.05
        for (subject_id, _), rows in visits.items()
    )

    visit_means = {
        key: np.mean([row["contribution"] for row in rows])
        for key, rows in visits.items()
    }
    frequent_groups = [
        rows for rows in group_rows(run.rows, "category").values() if len(rows) >= 200
    ]
    centred = [
        np.mean(
            [
                r["contribution"] - visit_means[r["subject_id"], r["hadm_id"]]
                for r in rows
            ]
        )
        for rows in frequent_groups
    ]
    assert (
        np.corrcoef(
            centred,
            [np.mean([row["label"] for row in rows]) for rows in frequent_groups],
        )[0, 1]
        > 0.5
    )


@runs(diagnoses.patient_sequence_embeddings, "sf0.1")
def test_patients_with_similar_embeddings_share_diagnoses(run):
    visits = group_rows(run.stated("diagnosis_visits"), "subject_id")
    assert {row["subject_id"]: row["n_visits"] for row in run.rows} == {
        subject_id: len(v) for subject_id, v in visits.items()
    }
    code_sets = [
        {code for visit in visits[row["subject_id"]] for code in visit["codes"]}
        for row in run.rows
    ]
    vectors = np.array([row["embedding"] for row in run.rows])
    nearest = (
        np.corrcoef(vectors - vectors.mean(axis=0)) - 2 * np.eye(len(code_sets))
    ).argmax(axis=1)

    def compute_mean_jaccard(indices):
        return np.mean(
            [
                len(codes & code_sets[i]) / len(codes | code_sets[i])
                for codes, i in zip(code_sets, indices)
            ]
        )

    assert compute_mean_jaccard(nearest) > 2 * compute_mean_jaccard(
        np.random.default_rng(0).permutation(len(code_sets))
    )


@runs(diagnoses.patient_sequence_embeddings, "sf0.1")
def test_reconstruction_metrics_cover_all_visits(run):
    assert all(len(row["visit_f1"]) == row["n_visits"] for row in run.rows)
    report = {
        row["visits_ago"]: row for row in run.stored("reports/visit_reconstruction")
    }
    assert set(report) == {None, *range(max(row["n_visits"] for row in run.rows))}
    assert report[None]["n_visits"] == sum(row["n_visits"] for row in run.rows)
    assert report[None]["micro_f1"] > 0.4 and report[1]["micro_f1"] > 0.2


@runs(diagnoses.patient_clusters, "awkward")
def test_every_patient_has_cluster_and_pca_coordinates(run):
    assert sorted(run.table["subject_id"].to_pylist()) == sorted(
        group_rows(run.stated("diagnosis_visits"), "subject_id")
    )
    vectors = {
        row["subject_id"]: row["embedding"] for row in run.stored("patient_embeddings")
    }
    assert_principal_coordinates(
        run.rows, [vectors[row["subject_id"]] for row in run.rows]
    )
    clusters = group_rows(run.rows, "cluster")
    assert (
        set(clusters) == {0, 1}
        and run.stored("reports/patient_cluster_separation")[0]["score"] > 1
    )
    for members in clusters.values():
        points = np.array([vectors[row["subject_id"]] for row in members])
        assert [row["sq_distance"] for row in members] == approx(
            ((points - points.mean(axis=0)) ** 2).sum(axis=1)
        )


@runs(diagnoses.diagnosis_category_vectors, "sf0.01", "awkward")
def test_every_frequent_category_has_vector(run):
    counts = Counter(
        code for visit in run.stated("diagnosis_visits") for code in visit["codes"]
    )
    sorted_rows = sorted(run.rows, key=lambda row: row["category"])
    assert [row["n_visits"] for row in sorted_rows] == [
        n for _, n in sorted(counts.items()) if n >= 5
    ]
    assert all(
        len(row["vector"]) == 32
        and np.isfinite(row["vector"]).all()
        and any(row["vector"])
        for row in run.rows
    )


@runs(diagnoses.diagnosis_category_vectors, "sf0.1")
def test_categories_with_similar_cooccurrence_have_similar_vectors(run):
    visits = [visit["codes"] for visit in run.stated("diagnosis_visits")]
    vocabulary = [
        code
        for code, n in sorted(
            Counter(code for codes in visits for code in codes).items()
        )
        if n >= 5
    ]
    multi_hot = np.array([np.isin(vocabulary, codes) for codes in visits])
    is_frequent = multi_hot.sum(axis=0) >= 100
    vectors = np.array(
        [row["vector"] for row in sorted(run.rows, key=lambda row: row["category"])]
    )[is_frequent]
    correlations = np.corrcoef(multi_hot[:, is_frequent].T) - np.eye(len(vectors))
    pairs = np.triu_indices(len(vectors), 1)
    assert (
        np.corrcoef(np.corrcoef(correlations)[pairs], (vectors @ vectors.T)[pairs])[
            0, 1
        ]
        > 0.2
    )


@runs(diagnoses.epoch_training_log, "sf0.1")
def test_epoch_metrics_match_scores_and_training_resumes_from_checkpoints(spark, run):
    assert_valid_split(run.rows, "subject_id", train=8, val=2)
    epoch_log = group_rows(run.rows, "epoch_no", "split")
    for rows in epoch_log.values():
        loss = -np.mean(
            [np.log(row["score"] if row["label"] else 1 - row["score"]) for row in rows]
        )
        assert list(group_rows(rows, "log_loss", "roc_auc")) == [
            approx((loss, compute_auc_from_rows(rows)))
        ]
    val_aucs = [epoch_log[epoch_no, "val"][0]["roc_auc"] for epoch_no in range(1, 6)]
    assert (
        epoch_log[5, "train"][0]["log_loss"] < epoch_log[1, "train"][0]["log_loss"]
        and val_aucs[-1] > 0.7
    )
    assert {row["epoch_no"] for row in run.rows if row["is_best"]} == {
        1 + np.argmax(val_aucs)
    }

    resumed_df = diagnoses.epoch_training_log(
        spark, run.data_dir, run.workspace.root, epochs=6, monitor="log_loss"
    )
    columns = ("epoch_no", "subject_id", "score")
    assert_same_rows(
        resumed_df.filter("epoch_no <= 5").select(*columns), only(run.rows, *columns)
    )
    assert [path.name for path in Path(run.workspace.root).glob("checkpoints/*/*")] == [
        "v0001"
    ] * 6


@runs(diagnoses.synthetic_patient_records, "sf0.1")
def test_synthetic_records_match_real_distribution_without_memorization(spark, run):
    real_rows = run.stated("heart_failure_records")
    categories = sorted(
        {category for row in real_rows for category in row["categories"]}
    )
    real_combinations = {tuple(row["categories"]) for row in real_rows}
    assert (
        np.mean(
            [
                tuple(row["categories"]) in real_combinations
                for row in run.rows
                if len(row["categories"]) >= 5
            ]
        )
        < 0.05
    )
    assert run.stored("reports/synthetic_records")[0]["roc_auc"] == approx(
        compute_auc_from_rows(run.rows, "intended_label")
    )
    assert compute_auc_from_rows(run.rows, "intended_label") > 0.7
    for label, synthetic_rows in group_rows(run.rows, "intended_label").items():
        assert sorted(row["record_no"] for row in synthetic_rows) == list(
            range(len(real_rows) // 2)
        )
        assert all(
            row["categories"] == sorted(set(row["categories"]) & set(categories))
            for row in synthetic_rows
        )
        synthetic_matrix, real_matrix = (
            np.array(
                [
                    [category in category_set for category in categories]
                    for category_set in (set(row["categories"]) for row in rows)
                ]
            )
            for rows in (synthetic_rows, group_rows(real_rows, "label")[label])
        )
        assert (
            np.abs(synthetic_matrix.mean(axis=0) - real_matrix.mean(axis=0)).max()
            < 0.06
        )
        assert synthetic_matrix.mean() == approx(real_matrix.mean(), rel=0.1)
        top_indices, pairs = np.argsort(-real_matrix.sum(axis=0))[:50], np.triu_indices(
            50, 1
        )
        assert (
            np.corrcoef(
                [
                    np.cov(matrix[:, top_indices].T)[pairs]
                    for matrix in (synthetic_matrix, real_matrix)
                ]
            )[0, 1]
            > 0.4
        )

    [generator_path] = Path(run.workspace.root).glob("models/patient_generator/*/*.npz")
    regenerated_df = generate_records(spark, str(generator_path), per_label=3)
    assert_same_rows(
        regenerated_df,
        only(
            (row for row in run.rows if row["record_no"] < 3), *regenerated_df.columns
        ),
    )


def test_synthetic_records_are_scored_by_model_trained_on_real_records(spark):
    real_df = create_local_table(
        spark, [(["401"], 1), (["250"], 0)] * 20, "categories array<string>, label int"
    )
    synthetic_rows = [(["401"], 1), (["250"], 0), (["250"], 0), (["250"], 1)]
    synthetic_df = create_local_table(
        spark, synthetic_rows, "categories array<string>, intended_label int"
    )
    assert list(
        group_rows(
            collect_rows(score_synthetic_records(real_df, synthetic_df)),
            "roc_auc",
            "accuracy",
        )
    ) == [(0.75, 0.75)]
