import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartloom.operators.images import add_noise
from chartloom.operators.sampling import (
    TRAIN_VAL_TEST,
    assign_batches,
    balanced_sample,
    bootstrap_sample,
    split_by_patient,
    split_rows,
)
from tests.support import assert_same_rows, assert_valid_split, group_rows, collect_rows


@pytest.fixture(scope="module")
def samples(spark):
    """Return 1,000 rows, of which the first 130 have a positive label."""
    return spark.range(1_000).withColumn("label", (F.col("id") < 130).cast("int"))


def reorder_rows(df):
    return df.repartition(5).sortWithinPartitions(F.desc("id"))


def test_split_sizes_are_exact_despite_floating_point_error(spark):
    assert math.floor(90 * 0.7) == 62
    assert_valid_split(
        collect_rows(split_rows(spark.range(90), "id", {"train": 0.7, "test": 0.3})),
        "id",
        train=7,
        test=3,
    )


def test_split_depends_on_seed_but_not_row_order(samples):
    def get_split_assignments(df, seed):
        return {
            row["id"]: row["split"]
            for row in collect_rows(split_rows(df, "id", TRAIN_VAL_TEST, seed))
        }

    baseline = get_split_assignments(samples, 1)
    assert (
        baseline
        == get_split_assignments(reorder_rows(samples), 1)
        != get_split_assignments(samples, 2)
    )
    assert (
        400
        < np.mean([row_id for row_id, split in baseline.items() if split == "test"])
        < 600
    )


@pytest.mark.parametrize(
    "ratios", [{"train": 0.8, "test": 0.1}, {"train": 1.2, "test": -0.2}]
)
def test_ratios_must_sum_to_one(samples, ratios):
    with pytest.raises(ValueError, match="sum to 1"):
        split_rows(samples, "id", ratios)


def test_adding_rows_for_existing_patients_preserves_split_assignments(spark):
    def get_split_assignments(n_rows):
        rows = collect_rows(
            split_by_patient(
                spark.range(n_rows).withColumn("who", F.col("id") % 57),
                "who",
                TRAIN_VAL_TEST,
            )
        )
        assert len(rows) == n_rows
        assert_valid_split(rows, "who", train=8, val=1, test=1)
        return {row["who"]: row["split"] for row in rows}

    assert get_split_assignments(57) == get_split_assignments(400)


def test_only_last_batch_is_partial(samples):
    ordered_rows = collect_rows(assign_batches(samples, "id", 32))
    assert all(row["batch_no"] == row["id"] // 32 for row in ordered_rows)
    shuffled_rows = collect_rows(assign_batches(samples, "id", 32, seed=1))
    assert Counter(row["batch_no"] for row in shuffled_rows) == {
        **dict.fromkeys(range(31), 32),
        31: 8,
    }
    assert any(row["batch_no"] != row["id"] // 32 for row in shuffled_rows)


def test_balanced_sample_oversamples_minority_class_evenly(samples):
    sampled_rows = collect_rows(balanced_sample(samples, "id", "label"))
    rows_by_label = group_rows(sampled_rows, "label")
    assert all(
        sorted(row["draw_no"] for row in rows) == list(range(500))
        for rows in rows_by_label.values()
    )
    assert len({row["id"] for row in rows_by_label[0]}) == 500
    minority_counts = Counter(row["id"] for row in rows_by_label[1])
    assert len(minority_counts) == 130 and set(minority_counts.values()) == {3, 4}
    assert_same_rows(
        balanced_sample(reorder_rows(samples), "id", "label"), sampled_rows
    )


@pytest.mark.parametrize(
    "class_probs, chance", [(None, 0.13), ({0: 0.5, 1: 0.5, 2: 9.0}, 0.5)]
)
def test_bootstrap_draws_are_independent(samples, class_probs, chance):
    sampled_rows = collect_rows(
        bootstrap_sample(samples, "id", "label", class_probs=class_probs)
    )
    assert sorted(row["draw_no"] for row in sampled_rows) == list(range(1_000))
    negative_ids = [row["id"] for row in sampled_rows if row["label"] == 0]
    assert abs(len(negative_ids) - 1_000 * (1 - chance)) < 4 * math.sqrt(
        1_000 * chance * (1 - chance)
    )
    assert (
        abs(len(set(negative_ids)) - 870 * (1 - (1 - 1 / 870) ** len(negative_ids)))
        < 40
    )
    assert_same_rows(
        bootstrap_sample(reorder_rows(samples), "id", "label", class_probs=class_probs),
        sampled_rows,
    )


def test_noise_is_gaussian_and_uncorrelated_across_rows(spark):
    ones_df = spark.range(50).withColumn("v", F.array_repeat(F.lit(1.0), 2_000))
    noise = (
        np.array(
            [
                row["noisy"]
                for row in collect_rows(add_noise(ones_df, "id", "v", "noisy", std=0.1))
            ]
        )
        - 1
    )
    assert abs(noise.mean()) < 0.002 and abs(noise.std() - 0.1) < 0.002
    assert np.mean(np.abs(noise) < 0.1) == pytest.approx(0.6827, abs=0.01)
    assert np.abs(np.corrcoef(noise) - np.eye(50)).max() < 0.12
