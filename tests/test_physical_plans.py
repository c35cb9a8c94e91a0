"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from chartloom.operators import ordering
from chartloom.operators.joins import attach_summary
from chartloom.operators.measurements import add_hours_since_first, tokenize_events
from chartloom.operators.sampling import TRAIN_VAL_TEST, split_by_patient, split_rows
from chartloom.operators.sequences import pad_batches
from chartloom.plans import evaluation, icu
from chartloom.session import JOB_SETTINGS, apply_default_settings
from tests.support import get_data_folder


def get_physical_plan(df, capsys) -> str:
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def hot_readings(spark):
    """Return skewed readings (one patient has a third) in a session with AQE thresholds scaled down to kilobytes."""
    session = spark.newSession()
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    apply_default_settings(session, JOB_SETTINGS | skew_settings)
    subject_id = (
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.col("id") % 1_000)
        .alias("subject_id")
    )
    charttime = (
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(10**8)))
        .cast("timestamp_ntz")
        .alias("charttime")
    )
    return session.range(30_000, numPartitions=8).select(subject_id, charttime)


def test_add_hours_since_first_uses_skew_join_for_hot_key(hot_readings, capsys):
    hourly_counts_df = (
        add_hours_since_first(hot_readings).groupBy("subject_id", "hour").count()
    )
    assert "skew=true" in get_physical_plan(hourly_counts_df, capsys)


def test_attach_summary_uses_skew_join_for_hot_key(hot_readings, capsys):
    counts_df = hot_readings.groupBy("subject_id").count()
    assert "skew=true" in get_physical_plan(
        attach_summary(hot_readings, counts_df, ["subject_id"]), capsys
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, capsys):
    plan = get_physical_plan(
        evaluation.classification_metrics(spark, get_data_folder("sf0.001")), capsys
    )
    assert "EqualTo(task,binary)" in re.search(r"PushedFilters: .*", plan)[0]
    assert "array" not in re.search(r"ReadSchema: .*", plan)[0]


def test_tokenization_runs_in_jvm_without_shuffling_readings(spark, capsys):
    plan = get_physical_plan(
        tokenize_events(icu.windowed_measurements(spark, get_data_folder("sf0.001"))),
        capsys,
    )
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize(
    "deal, n_payload_shuffles",
    [
        (lambda df: split_rows(df, "id", TRAIN_VAL_TEST), 0),
        (lambda df: split_by_patient(df, "id", TRAIN_VAL_TEST), 0),
        (lambda df: pad_batches(df, "id", "itemidx", 8), 1),
    ],
    ids=["split_rows", "split_by_patient", "pad_batches"],
)
def test_splitting_and_batching_sort_only_key_columns(
    crowded, monkeypatch, capsys, deal, n_payload_shuffles
):
    def snapshot_spy(df):
        sorted_columns.extend(df.columns)
        return snapshot(df)

    sorted_columns, snapshot = [], ordering.snapshot
    monkeypatch.setattr(ordering, "snapshot", snapshot_spy)
    deal(
        snapshot(crowded.range(50).selectExpr("id", "array(array(int(id))) AS itemidx"))
    ).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert "id" in sorted_columns and "itemidx" not in sorted_columns
    assert sum("itemidx" in columns for columns in shuffle_inputs) == n_payload_shuffles
