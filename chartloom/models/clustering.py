"""K-means clusters that do not depend on the order or partitioning of the input."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.vectors import squared_distance, vector_mean
from chartloom.operators.ordering import get_top_rows
from chartloom.session import DEFAULT_ROWS_PER_TASK
from chartloom.sources.scratch import snapshot

MAX_ITERATIONS = 300

# The search stops once no centre moves by more than this share of a coordinate's typical spread.
_RELATIVE_TOLERANCE = 5e-3


def kmeans_clusters(
    df: DataFrame, key: str, vector: str, size: int, k: int = 2, seed: int = 0
) -> DataFrame:
    """Add each row's ``cluster`` and its ``sq_distance`` to that cluster's mean.

    Clusters are numbered from 0 in the order of their smallest ``key``.
    """
    n_rows = df.count()
    if n_rows == 0:
        return df.withColumns({"cluster": F.lit(0), "sq_distance": F.lit(0.0)})
    # MLlib draws its first centres per partition, so the layout must follow from the rows, not from the cluster.
    n_tasks = math.ceil(max(math.sqrt(n_rows) / 20, n_rows / DEFAULT_ROWS_PER_TASK))
    laid_out = df.repartition(n_tasks, key).sortWithinPartitions(key)
    points = laid_out.withColumn("_point", array_to_vector(vector)).persist()
    try:
        spread = math.sqrt(
            points.agg(Summarizer.variance(F.col("_point"))).first()[0].toArray().mean()
        )
        search = KMeans(
            featuresCol="_point",
            predictionCol="_found",
            k=k,
            seed=seed,
            maxIter=MAX_ITERATIONS,
        )
        assigned = snapshot(
            search.setTol(_RELATIVE_TOLERANCE * spread)
            .fit(points)
            .transform(points)
            .drop("_point")
        )
    finally:
        points.unpersist()
    clusters = assigned.groupBy("_found").agg(
        F.min(key).alias("_first"), vector_mean(vector, size).alias("_mean")
    )
    numbered = F.broadcast(get_top_rows(clusters, ["_first"], k))
    return assigned.join(numbered, "_found").select(
        *df.columns,
        (F.col("rank") - 1).alias("cluster"),
        squared_distance(vector, "_mean").alias("sq_distance"),
    )
