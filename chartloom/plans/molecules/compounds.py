"""Molecular graph statistics, embeddings and mutagenicity classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.numeric import predict_label
from chartloom.operators.graphs import embed_graphs, graph_stats, node_features
from chartloom.operators.sampling import DEFAULT_SEED, TRAIN_TEST, split_rows
from chartloom.operators.visits import summarise_measures
from chartloom.plans.experiments import run_experiment
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import scan_parquet
from chartloom.sources.workspace import Workspace

ATOM_TYPES = 7


def molecule_graph_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute graph statistics for each compound and report the range and mean of the node and edge counts."""
    workspace = Workspace(spark, out_dir)
    stats = workspace.write(
        "graph_stats", graph_stats(scan_parquet(spark, data_dir, "molecules"))
    )
    workspace.report(
        "graph_sizes",
        summarise_measures(
            {name: stats.select(name) for name in ("n_nodes", "n_edges")}
        ),
    )
    return stats


def propagate_node_features(
    spark: SparkSession, data_dir: str, hops: int = 1
) -> DataFrame:
    """Aggregate each atom's one-hot type with those of its neighbours using degree-weighted message passing."""
    return node_features(scan_parquet(spark, data_dir, "molecules"), ATOM_TYPES, hops)


def molecule_embeddings(spark: SparkSession, data_dir: str, hops: int = 3) -> DataFrame:
    """Embed each compound as the mean of its atoms' features after ``hops`` steps of message passing."""
    return embed_graphs(scan_parquet(spark, data_dir, "molecules"), ATOM_TYPES, hops)


def mutagenicity_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hops: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate a simplified graph convolution: message passing, mean pooling, logistic regression."""
    labelled = scan_parquet(spark, data_dir, "molecules").filter(
        F.col("label").isin(0, 1)
    )
    embeddings = embed_graphs(labelled, ATOM_TYPES, hops).withColumnRenamed(
        "embedding", "features"
    )
    samples = split_rows(snapshot(embeddings), "graph_id", TRAIN_TEST, seed)
    scores = run_experiment(
        Workspace(spark, out_dir), "mutagenicity", samples, width=ATOM_TYPES
    )
    return scores.withColumn("predicted", predict_label("score"))
