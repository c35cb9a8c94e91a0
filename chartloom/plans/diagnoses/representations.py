"""Unsupervised diagnosis and patient embeddings learned from visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.numeric import ratio_or_zero
from chartloom.models.clustering import kmeans_clusters
from chartloom.models.linear import fit_principal_axes
from chartloom.models.network import TrainingConfig, initial_weights
from chartloom.models.training import compute_base_rates, reconstruct, trainer_for
from chartloom.models.word_vectors import fit_word2vec
from chartloom.operators.embeddings import cluster_separation
from chartloom.operators.sampling import DEFAULT_SEED
from chartloom.operators.sequences import collect_patient_visits
from chartloom.plans.diagnoses.visits import DiagnosisCohort
from chartloom.plans.experiments import report_fits, save_network
from chartloom.sources.scratch import snapshot
from chartloom.sources.workspace import Workspace

EMBEDDING_SIZE = 32
AUTOENCODER_RECIPE = TrainingConfig(penalty=3.0, output_penalty=3.0)


def diagnosis_category_vectors(
    spark: SparkSession,
    data_dir: str,
    size: int = EMBEDDING_SIZE,
    min_visits: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train Word2Vec embeddings on within-visit co-occurrence for categories in at least ``min_visits`` visits."""
    visits = (
        DiagnosisCohort(spark, data_dir)
        .categories.groupBy("hadm_id")
        .agg(F.collect_list("token").alias("found"))
    )
    vectors = fit_word2vec(visits, "found", size, min_visits, window=None, seed=seed)
    return vectors.toDF("category", "n_visits", "vector")


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def patient_sequence_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = EMBEDDING_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train an autoencoder on visit sequences and return one embedding per patient.

    The autoencoder encodes each visit's categories by sequence position and reconstructs every visit from a latent
    vector of length ``size``. Returns that vector as ``embedding``, with the reconstruction log loss and per-visit
    F1. Writes the embeddings to ``patient_embeddings``, saves the network to ``models/sequence_autoencoder``, and
    reports micro F1 by ``visits_ago``; the row with a null ``visits_ago`` is the rollup over all visits.
    """
    workspace = Workspace(spark, out_dir)
    cohort = DiagnosisCohort(spark, data_dir)
    n_categories = cohort.vocabulary.count()
    samples = snapshot(collect_patient_visits(cohort.visits, {"inputs": "codes"}))
    base_rates = compute_base_rates(
        cohort.visits.withColumnRenamed("codes", "targets"), n_categories
    )
    prior = initial_weights(n_categories, size, base_rates, seed)
    with trainer_for(samples.withColumn("targets", F.col("inputs")), prior) as trainer:
        network = trainer.train(prior, AUTOENCODER_RECIPE)
    save_network(workspace, "sequence_autoencoder", network.weights)
    report_fits(workspace, "sequence_autoencoder", {"autoencoder": network.progress})

    reconstructed = workspace.write(
        "patient_embeddings", reconstruct(samples, network.weights)
    )
    visits = reconstructed.select(
        F.posexplode(F.reverse("steps")).alias("visits_ago", "visit")
    )
    micro_f1 = _f1(F.sum("visit.tp"), F.sum("visit.fp"), F.sum("visit.fn")).alias(
        "micro_f1"
    )
    workspace.report(
        "visit_reconstruction",
        visits.rollup("visits_ago").agg(F.count("*").alias("n_visits"), micro_f1),
    )
    visit_f1 = F.transform(
        "steps", lambda visit: _f1(visit["tp"], visit["fp"], visit["fn"])
    )
    return reconstructed.withColumn("visit_f1", visit_f1).drop("steps")


def patient_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign patients to ``k`` clusters by k-means on their sequence embeddings, with PCA coordinates for plotting.

    Reports cluster separation as ``patient_cluster_separation``.
    """
    workspace = Workspace(spark, out_dir)
    embeddings = patient_sequence_embeddings(spark, data_dir, workspace.root, seed=seed)
    patients = embeddings.select("subject_id", "n_visits", "embedding")
    clustered = kmeans_clusters(
        patients, "subject_id", "embedding", EMBEDDING_SIZE, k, seed
    )
    workspace.report(
        "patient_cluster_separation",
        cluster_separation(clustered, "embedding", "cluster"),
    )
    coords = fit_principal_axes(patients, "embedding", EMBEDDING_SIZE, k=2).coordinates(
        "embedding"
    )
    return clustered.withColumns({"x": coords[0], "y": coords[1]}).drop("embedding")
