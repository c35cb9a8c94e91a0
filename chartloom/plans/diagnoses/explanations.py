"""Attribute heart failure predictions to individual visits and diagnoses."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.arrays import collect_in_order
from chartloom.functions.codes import icd9_category
from chartloom.models.attention import explain, fit_attention
from chartloom.operators.cohort import VISIT_KEYS
from chartloom.operators.sampling import DEFAULT_SEED, TRAIN, split_rows
from chartloom.operators.shaping import drop_incomplete
from chartloom.operators.vocabulary import build_vocabulary, encode_tokens
from chartloom.plans.diagnoses.heart_failure import HEART_FAILURE, TRAIN_VAL
from chartloom.plans.experiments import (
    filter_split,
    publish_scores,
    report_fits,
    save_network,
)
from chartloom.session import run_concurrently
from chartloom.sources.coded_tables import DIAGNOSES, load_stacked_events
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import scan_tables
from chartloom.sources.workspace import Workspace

MODEL_NAME = "heart_failure_attention"


def heart_failure_explanations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict heart failure from visit histories with an attention model and attribute each score to diagnoses.

    Returns one row per admission and diagnosis category, excluding heart failure itself. A patient's ``attention``
    sums to 1 across visits, and the logit of their ``score`` equals ``bias`` plus the sum of their contributions.
    Categories unseen in training contribute zero. The model, scores and metrics are saved as
    ``heart_failure_attention``, and each category's ``effect`` and ``pull`` weights as ``heart_failure_effects``.
    """
    workspace = Workspace(spark, out_dir)
    admissions, visit_codes = scan_tables(spark, data_dir, "admissions", "visit_codes")
    diagnoses = drop_incomplete(
        load_stacked_events(visit_codes, [DIAGNOSES]), ["subject_id"]
    )
    tokens = snapshot(
        diagnoses.select(*VISIT_KEYS, icd9_category("code").alias("token")).distinct()
    )
    feature_tokens = tokens.filter(F.col("token") != HEART_FAILURE)
    vocabulary = build_vocabulary(feature_tokens)

    labels = tokens.groupBy("subject_id").agg(
        F.bool_or(F.col("token") == HEART_FAILURE).cast("int").alias("label")
    )
    histories = _collect_visits_latest_first(
        encode_tokens(feature_tokens, vocabulary), admissions
    ).join(labels, "subject_id")
    samples = split_rows(snapshot(histories), "subject_id", TRAIN_VAL, seed)
    weights, progress = fit_attention(filter_split(samples, TRAIN), vocabulary.count())

    token_weights = {
        "token_idx": np.arange(len(weights["effect"])),
        "effect": weights["effect"],
        "pull": weights["pull"],
    }
    effects = vocabulary.join(
        spark.createDataFrame(pa.table(token_weights)), "token_idx"
    )
    *_, patient_scores = run_concurrently(
        spark,
        lambda: save_network(workspace, MODEL_NAME, weights),
        lambda: report_fits(workspace, MODEL_NAME, {MODEL_NAME: progress}),
        lambda: workspace.write("heart_failure_effects", effects),
        lambda: publish_scores(workspace, MODEL_NAME, explain(samples, weights)),
    )
    patient_cols = ["subject_id", "label", "split", "score"]
    visits = patient_scores.select(
        *patient_cols,
        F.inline(F.arrays_zip("hadm_id", "attention", "categories", "contributions")),
    )
    codes = visits.select(
        "*",
        F.inline(F.arrays_zip("categories", "contributions")).alias(
            "category", "contribution"
        ),
    )
    bias = F.lit(float(weights["bias"][0])).alias("bias")
    return codes.select(
        *VISIT_KEYS,
        "category",
        "label",
        "split",
        "attention",
        "contribution",
        bias,
        "score",
    )


def _collect_visits_latest_first(
    encoded_tokens: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Collect ``hadm_id``, ``categories`` and ``inputs`` per patient, by descending admission time, then by ID."""
    visits = encoded_tokens.groupBy(VISIT_KEYS).agg(
        F.sort_array(F.collect_list("token")).alias("categories"),
        F.sort_array(F.collect_list("token_idx")).alias("inputs"),
    )
    timestamped = visits.join(
        admissions.groupBy(VISIT_KEYS).agg(F.max("admittime").alias("admittime")),
        VISIT_KEYS,
    )
    fields = ["hadm_id", "categories", "inputs"]
    sorted_visits = F.reverse(
        collect_in_order(F.struct(fields), "admittime", F.bitwise_not("hadm_id"))
    )
    return timestamped.groupBy("subject_id").agg(
        *(sorted_visits[name].alias(name) for name in fields)
    )
