"""Similarity search, clustering and transformations for a table of patient or word embeddings.

Rows whose ``embedding`` does not have exactly ``size`` finite elements are filtered out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.vectors import (
    apply_activation,
    all_finite,
    is_nonzero,
    predict_class,
    score_linear,
)
from chartloom.models.clustering import kmeans_clusters
from chartloom.models.linear import fit_principal_axes
from chartloom.models.neighbour_map import N_STEPS, fit_layout
from chartloom.operators.cell_search import (
    MIN_RECALL,
    approximate_neighbours,
    neighbour_lists,
)
from chartloom.operators.embeddings import (
    cluster_separation,
    find_group_outliers,
    mean_cosines,
)
from chartloom.operators.neighbours import most_similar
from chartloom.sources.tables import scan_parquet, create_local_table, build_table_paths
from chartloom.sources.workspace import Workspace

VECTOR_SIZE = 64

# Default linear layer: four outputs whose weights follow a seven-step ramp, each with a different phase offset.
RAMP_WEIGHTS = tuple(
    tuple(((i + 3 * j) % 7 - 3) / 4 for j in range(4)) for i in range(VECTOR_SIZE)
)
RAMP_BIAS = tuple((j - 1) / 10 for j in range(4))


def read_valid_vectors(
    spark: SparkSession, data_dir: str, size: int = VECTOR_SIZE
) -> DataFrame:
    """Read the rows of ``embeddings`` with exactly ``size`` finite elements, in double precision."""
    return scan_parquet(spark, data_dir, "embeddings").filter(
        (F.size("embedding") == size) & all_finite("embedding")
    )


def _read_nonzero_vectors(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    nonzero = read_valid_vectors(spark, data_dir, size).filter(is_nonzero("embedding"))
    return nonzero.withColumnsRenamed({"vec_id": "id", "embedding": "vector"})


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 10, size: int = VECTOR_SIZE
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of the vector with the lowest ID in each label."""
    vectors = _read_nonzero_vectors(spark, data_dir, size)
    query_ids = (
        vectors.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.min("id").alias("id"))
    )
    return most_similar(vectors, vectors.join(query_ids, "id", "left_semi"), k)


def approx_nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    size: int = VECTOR_SIZE,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours of every vector without comparing all pairs.

    Searches until recall on a sample reaches ``min_recall``, and reports each step.
    """
    neighbours = search_and_report(
        Workspace(spark, out_dir),
        _read_nonzero_vectors(spark, data_dir, size),
        k,
        min_recall,
    )
    return neighbours.withColumnRenamed("query_id", "vec_id")


def update_nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    size: int = VECTOR_SIZE,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Incrementally refresh each vector's ``k`` approximate nearest neighbours after inserts, updates and deletes.

    Results are stored as ``neighbour_lists``. Later runs query only vectors that are new, changed or have lost a
    neighbour, and merge them into the other vectors' lists. The search expands to all vectors only if needed to reach
    ``min_recall``, and is skipped if no input file has changed.
    """
    workspace = Workspace(spark, out_dir, notice_changes=True)
    vectors = _read_nonzero_vectors(spark, data_dir, size)
    stored = workspace.current("neighbour_lists")

    def build_neighbour_lists() -> DataFrame:
        previous_lists = stored.read(spark) if stored else None
        return neighbour_lists(
            vectors,
            search_and_report(workspace, vectors, k, min_recall, previous_lists),
        )

    settings = {"k": k, "size": size, "min_recall": min_recall}
    stage = workspace.materialize(
        "neighbour_lists",
        build_neighbour_lists,
        settings,
        reads=build_table_paths(data_dir, "embeddings"),
    )
    matches = stage.rows.select(
        "id", F.posexplode("neighbours").alias("place", "match")
    )
    return matches.select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("rank"), "match.*"
    )


def search_and_report(
    workspace: Workspace,
    vectors: DataFrame,
    k: int,
    min_recall: float,
    previous_lists: DataFrame | None = None,
) -> DataFrame:
    """Run ``approximate_neighbours`` and report the sampled recall after each step as ``neighbour_search``."""
    steps = []
    neighbours = approximate_neighbours(
        vectors,
        k,
        min_recall=min_recall,
        after_step=steps.append,
        earlier=previous_lists,
    )
    rows = [(step_no, *step) for step_no, step in enumerate(steps, start=1)]
    step_metrics = create_local_table(
        workspace.spark,
        rows,
        "step_no int, kind string, n_probes bigint, recall double",
    )
    workspace.report("neighbour_search", step_metrics.coalesce(1))
    return neighbours


def odd_one_out(
    spark: SparkSession, data_dir: str, size: int = VECTOR_SIZE
) -> DataFrame:
    """For each label with at least three vectors, find the outlier that deviates most from their mean direction."""
    outliers = find_group_outliers(
        _read_nonzero_vectors(spark, data_dir, size), "id", "vector", "label", size
    )
    return outliers.withColumnRenamed("id", "vec_id")


def class_similarity(
    spark: SparkSession, data_dir: str, size: int = VECTOR_SIZE
) -> DataFrame:
    """Compute the mean cosine similarity within and between outcome classes."""
    return mean_cosines(
        _read_nonzero_vectors(spark, data_dir, size).filter(F.col("label").isNotNull()),
        "vector",
        "label",
        size,
    )


def cluster_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 2,
    size: int = VECTOR_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Assign the vectors to ``k`` clusters with k-means and report cluster separation."""
    vectors = read_valid_vectors(spark, data_dir, size).select("vec_id", "embedding")
    clustered = kmeans_clusters(vectors, "vec_id", "embedding", size, k, seed)
    Workspace(spark, out_dir).report(
        "cluster_separation", cluster_separation(clustered, "embedding", "cluster")
    )
    return clustered.drop("embedding")


def calinski_harabasz(
    spark: SparkSession, data_dir: str, size: int = VECTOR_SIZE
) -> DataFrame:
    """Compute the Calinski-Harabasz index: the ratio of between-label to within-label dispersion."""
    labelled = read_valid_vectors(spark, data_dir, size).filter(
        F.col("label").isNotNull()
    )
    return cluster_separation(labelled, "embedding", "label")


def project_embeddings(
    spark: SparkSession, data_dir: str, size: int = VECTOR_SIZE
) -> DataFrame:
    """Project each vector onto the first two principal components, as ``x`` and ``y`` for plotting."""
    vectors = read_valid_vectors(spark, data_dir, size)
    coords = fit_principal_axes(vectors, "embedding", size, k=2).coordinates(
        "embedding"
    )
    return vectors.select("vec_id", "label", coords[0].alias("x"), coords[1].alias("y"))


def embedding_neighbour_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    size: int = VECTOR_SIZE,
    n_steps: int = N_STEPS,
) -> DataFrame:
    """Compute a 2D layout (``x``, ``y``) that keeps each non-zero vector close to its ``k`` nearest neighbours.

    This can separate more clusters than the linear projection in ``project_embeddings``.
    """
    vectors = _read_nonzero_vectors(spark, data_dir, size)
    points = project_and_report(Workspace(spark, out_dir), vectors, size, k, n_steps)
    return vectors.join(points, "id").select(
        F.col("id").alias("vec_id"), "label", "x", "y"
    )


def project_and_report(
    workspace: Workspace, vectors: DataFrame, size: int, k: int, n_steps: int
) -> DataFrame:
    """Fit a PCA-initialised layout of the neighbour graph and report each step's loss as ``map_fit``."""
    coords = fit_principal_axes(vectors, "vector", size, k=2).coordinates("vector")
    graph = search_and_report(workspace, vectors, k, MIN_RECALL).withColumnRenamed(
        "query_id", "id"
    )
    layout = fit_layout(
        vectors.select("id", coords[0].alias("x"), coords[1].alias("y")), graph, n_steps
    )
    losses = create_local_table(
        workspace.spark,
        list(enumerate(layout.losses, start=1)),
        "step_no int, loss double",
    )
    workspace.report("map_fit", losses.coalesce(1))
    return layout.points


def linear_layer_scores(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[Sequence[float]] = RAMP_WEIGHTS,
    bias: Sequence[float] = RAMP_BIAS,
) -> DataFrame:
    """Apply a linear layer to each vector and return the logits, their ReLU, sigmoid and tanh, and the argmax."""
    vectors = read_valid_vectors(spark, data_dir, len(weights))
    return vectors.select(
        "vec_id", score_linear("embedding", weights, bias).alias("logits")
    ).select(
        "*",
        *(
            apply_activation("logits", kind).alias(f"{kind}_out")
            for kind in ("relu", "sigmoid", "tanh")
        ),
        predict_class("logits").alias("best_output"),
    )
