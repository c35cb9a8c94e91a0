import math

import numpy as np
from pytest import approx

from chartloom.plans import icu
from tests.support import (
    assert_same_rows,
    assert_valid_split,
    get_data_folder,
    group_rows,
    only,
    collect_rows,
    runs,
)


def finite(value) -> bool:
    return value is not None and math.isfinite(value)


def held_out(rows):
    return [row for row in rows if row["split"] != "train"]


@runs(icu.train_fitted_tokens, "sf0.01", "awkward")
def test_tokens_are_fitted_on_training_patients_only(run):
    assert_valid_split(run.rows, "subject_id", train=8, val=1, test=1)
    split_by_patient = {row["subject_id"]: row["split"] for row in run.rows}
    baseline_tokens = {
        (row["source"], row["row_id"]): row["token"]
        for row in run.stated("measurement_tokens")
    }
    measurements = [
        row
        for row in run.stated("windowed_measurements")
        if (row["source"], row["row_id"]) in baseline_tokens
    ]
    train_rows = [
        row
        for row in measurements
        if finite(row["valuenum"]) and split_by_patient[row["subject_id"]] == "train"
    ]
    values_by_item = {
        item: sorted(r["valuenum"] for r in rows)
        for item, rows in group_rows(train_rows, "source", "itemid").items()
    }

    for row in measurements:
        row["split"], row["token"] = (
            split_by_patient[row["subject_id"]],
            baseline_tokens[row["source"], row["row_id"]],
        )
        if finite(row["valuenum"]):
            train_values = values_by_item.get((row["source"], row["itemid"]))
            edges = (
                [
                    train_values[((len(train_values) - 1) * k + 5) // 10]
                    for k in range(1, 11)
                ]
                if train_values
                else []
            )
            row["token"] = (
                f"{row['itemid']}_{sum(edge <= row['valuenum'] for edge in edges)}"
                if train_values
                else "<unk>"
            )
    train_tokens = sorted(
        {row["token"] for row in measurements if row["split"] == "train"}
    )
    vocabulary = {
        token: index for index, token in enumerate(["<pad>", "<unk>", *train_tokens])
    }
    expected = [
        {**row, "token_idx": vocabulary.get(row["token"], 1)} for row in measurements
    ]
    assert_same_rows(run.rows, only(expected, *run.table.column_names))
    assert {
        row["token"]: row["token_idx"] for row in run.stored("train_vocabulary")
    } == vocabulary


@runs(icu.approx_decile_edges, "sf0.1", "awkward")
def test_approximate_decile_edges_are_within_rank_tolerance(run):
    values_by_item = {}
    for source, column in {
        "chart": "valuenum",
        "lab": "valuenum",
        "output": "value",
    }.items():
        valid_rows = [
            row
            for row in run.input(f"{source}events", "itemid", column)
            if finite(row[column])
        ]
        for item, rows in group_rows(valid_rows, "itemid").items():
            values_by_item[source, item] = np.sort([row[column] for row in rows])
    assert {(row["source"], row["itemid"]): row["n"] for row in run.rows} == {
        k: len(v) for k, v in values_by_item.items()
    }
    for row in run.rows:
        values = values_by_item[row["source"], row["itemid"]]
        tolerance = 0.001 * row["n"] + 1
        exact_ranks = ((row["n"] - 1) * np.arange(1, 11) + 5) // 10
        min_ranks = np.searchsorted(values, row["edges"])
        max_ranks = np.searchsorted(values, row["edges"], "right") - 1
        assert np.all(
            (min_ranks <= max_ranks)
            & (min_ranks - tolerance <= exact_ranks)
            & (exact_ranks <= max_ranks + tolerance)
        )
        assert row["edges"] == sorted(row["edges"]) and row["edges"][-1] == values[-1]


@runs(icu.approx_item_coverage, "sf0.1", "awkward")
def test_coverage_estimates_are_within_five_percent(run):
    def approx_distinct_count(values):
        return approx(len(set(values)), rel=0.05)

    expected = {}
    for source, table in (("chart", "chartevents"), ("lab", "labevents")):
        for item, rows in group_rows(
            run.input(table, "itemid", "subject_id", "value", "valuenum"), "itemid"
        ).items():
            texts = [
                row["value"].lower()
                for row in rows
                if row["valuenum"] is None and row["value"] is not None
            ]
            expected[source, item] = [
                len(rows),
                len(texts),
                approx_distinct_count(row["subject_id"] for row in rows),
                approx_distinct_count(texts),
            ]
    assert {
        (source, item): counts for source, item, *counts in map(dict.values, run.rows)
    } == expected


def test_saved_scorer_reuses_fitted_edges_and_time_window_on_new_data(
    spark, awkward, tmp_path
):
    icu.train_mortality_scorer(
        spark, get_data_folder("sf0.001"), str(tmp_path / "model"), time_h=5
    )
    model_paths = sorted(tmp_path.glob("model/**/*"))
    scores = collect_rows(
        icu.score_patients(
            spark, str(awkward), str(tmp_path / "model"), str(tmp_path / "scored")
        )
    )
    assert scores and all(
        0 <= row["score"] <= 1 and len(row["itemidx"]) <= 6 for row in scores
    )
    assert {index for row in scores for hour in row["itemidx"] for index in hour} == {1}
    assert sorted(tmp_path.glob("model/**/*")) == model_paths and not list(
        tmp_path.glob("scored/*edges")
    )


@runs(icu.episode_patient_map, "sf0.01", "awkward")
def test_patient_map_matches_pca_of_multi_hot_tokens(run):
    token_sets = {
        row["subject_id"]: {n for hour in row["itemidx"] for n in hour}
        for row in run.stated("episode_sequences")
    }
    assert {row["subject_id"]: row["n_tokens"] for row in run.rows} == {
        subject_id: len(token_set) for subject_id, token_set in token_sets.items()
    }
    tokens = sorted(run.stored("patient_map_tokens"), key=lambda row: row["token_idx"])
    multi_hot = np.array(
        [
            np.isin(np.arange(len(tokens)), list(token_sets[row["subject_id"]]))
            for row in run.rows
        ]
    )
    centred = multi_hot - [row["mean"] for row in tokens]
    coordinates = np.array([run.table["x"], run.table["y"]])
    variances = np.linalg.eigvalsh(centred @ centred.T)[::-1][:2] / len(multi_hot)
    assert np.allclose(coordinates.mean(axis=1), 0) and np.cov(
        coordinates, bias=True
    ) == approx(np.diag(variances), 1e-3, 1e-9)
    assert np.allclose(
        coordinates.T, centred @ [[row["x_weight"], row["y_weight"]] for row in tokens]
    )
