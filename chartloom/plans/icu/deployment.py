"""Train a mortality model on one dataset and run batch inference on the raw tables of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.numeric import predict_label
from chartloom.models.classifiers import Classifier, fit_classifier
from chartloom.operators.measurements import fit_bin_edges, tokenize_events
from chartloom.operators.sequences import build_hourly_sequences
from chartloom.operators.vocabulary import PAD, UNKNOWN, build_vocabulary, encode_tokens
from chartloom.plans.experiments import publish_scores, report_fits
from chartloom.plans.icu.build import DEFAULT_HOURS
from chartloom.plans.icu.episodes import open_build
from chartloom.sources.scratch import freeing_snapshots, snapshot
from chartloom.sources.tables import create_local_table
from chartloom.sources.workspace import Workspace

SCORER_NAME = "mortality_scorer"

_SCORER_SCHEMA = "time_h int, model string, edges string, vocabulary string"


def train_mortality_scorer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
    penalty: float = 0.1,
) -> DataFrame:
    """Fit bin edges, a vocabulary and a mortality model on the full cohort, and save them for inference.

    Returns the single-row ``mortality_scorer`` manifest, which holds the window length and the three artifact paths
    relative to ``out_dir``. The manifest is written last so that artifacts from different runs are never mixed.
    """
    build = open_build(spark, data_dir, out_dir, time_h)
    workspace = build.workspace
    readings = build.window.rows
    edges = workspace.write("scorer_edges", fit_bin_edges(readings))
    with freeing_snapshots(spark):
        tokens = snapshot(
            tokenize_events(readings, edges).select(
                "subject_id", "mortality_tf", "hour", "token"
            )
        )
        vocabulary = workspace.write(
            "scorer_vocabulary", build_vocabulary(tokens, specials=[PAD, UNKNOWN])
        )
        classifier = fit_classifier(
            snapshot(_build_samples(tokens, vocabulary)), penalty=penalty
        )
    classifier.save(model_path := workspace.new_path(f"models/{SCORER_NAME}"))
    report_fits(workspace, SCORER_NAME, {SCORER_NAME: classifier.progress})

    artifact_paths = [
        model_path,
        *(
            workspace.current(name).path
            for name in ("scorer_edges", "scorer_vocabulary")
        ),
    ]
    manifest = [
        time_h,
        *(path.removeprefix(f"{workspace.root}/") for path in artifact_paths),
    ]
    return workspace.write(
        SCORER_NAME, create_local_table(spark, [manifest], _SCORER_SCHEMA)
    )


def score_patients(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score raw tables using the ``train_mortality_scorer`` artifacts in ``model_dir``, without refitting.

    Items and tokens not seen during training map to ``<unk>``. Writes the scores to ``scores/mortality_scorer``
    and reports their metrics.
    """
    manifest = Workspace(spark, model_dir).read(SCORER_NAME).first()
    edges, vocabulary = (
        spark.read.parquet(f"{model_dir}/{manifest[name]}")
        for name in ("edges", "vocabulary")
    )
    build = open_build(spark, data_dir, out_dir, manifest["time_h"])
    samples = _build_samples(tokenize_events(build.window.rows, edges), vocabulary)
    scores = Classifier.load(spark, f"{model_dir}/{manifest['model']}").score(samples)
    return publish_scores(
        build.workspace,
        SCORER_NAME,
        scores.withColumn("predicted", predict_label("score")),
        by=[],
    )


def _build_samples(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    indexed_tokens = encode_tokens(tokens, vocabulary, unknown="mark")
    sequences = build_hourly_sequences(
        indexed_tokens, ["subject_id", "mortality_tf"], "token_idx", "itemidx"
    )
    label = F.col("mortality_tf").cast("int").alias("label")
    return sequences.select(
        "subject_id", "itemidx", label, F.flatten("itemidx").alias("features")
    )
