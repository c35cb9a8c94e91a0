"""Pooling and evaluation of grouped vectors. Groups are reduced with sums, so they can be of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import collect_in_order
from chartloom.functions.vectors import dot, unit_vector, vector_mean, vector_sum
from chartloom.operators.joins import attach_summary
from chartloom.operators.shaping import repartition_before_expansion
from chartloom.sources.scratch import snapshot

# Cosines and norms that agree to this many decimals differ only by rounding error.
_DECIMALS = 12

LABELS_PER_BLOCK = 512


def sum_embeddings(
    codes: DataFrame, vectors: DataFrame, by: Sequence[str], size: int
) -> DataFrame:
    """Sum the ``vector`` of each distinct code per ``by`` group. ``n_codes`` counts the codes found in ``vectors``."""
    embedded = codes.select(*by, "code").distinct().join(vectors, "code")
    return embedded.groupBy(*by).agg(
        F.count("*").cast("int").alias("n_codes"),
        vector_sum("vector", size).alias("vector"),
    )


def attention_pool(
    steps: DataFrame,
    by: str,
    step: str,
    order: Sequence[str],
    size: int,
    gate: str | None = None,
) -> DataFrame:
    """Pool the ``vector`` of each group's steps, weighted by the softmax of their ``score``.

    Returns ``steps`` and their attention weights ``alphas``, in descending ``order``, and ``context``, the sum of
    alpha times ``gate`` times vector. The ``steps`` input is scanned twice.
    """
    max_scores = steps.groupBy(by).agg(F.max("score").alias("_peak"))
    weighted = attach_summary(steps, max_scores, [by]).withColumn(
        "_weight", F.exp(F.col("score") - F.col("_peak"))
    )
    gated = F.zip_with(gate, "vector", lambda g, v: g * v) if gate else F.col("vector")
    pooled = (
        weighted.withColumn(
            "_share", F.transform(gated, lambda value: value * F.col("_weight"))
        )
        .groupBy(by)
        .agg(
            F.reverse(collect_in_order(F.struct(step, "_weight"), *order)).alias(
                "_steps"
            ),
            F.sum("_weight").alias("_total"),
            vector_sum("_share", size).alias("_context"),
        )
    )
    return pooled.select(
        by,
        F.col("_steps")[step].alias("steps"),
        F.transform("_steps._weight", lambda weight: weight / F.col("_total")).alias(
            "alphas"
        ),
        F.transform("_context", lambda value: value / F.col("_total")).alias("context"),
    )


def find_group_outliers(
    df: DataFrame, key: str, vector: str, group: str, size: int, min_members: int = 3
) -> DataFrame:
    """Return the member of each group with the lowest ``cosine`` to the centroid of the group's unit vectors.

    Ties go to the smallest key. Groups with fewer than ``min_members`` members or a zero centroid are skipped.
    """
    members = df.select(group, key, unit_vector(vector).alias("_unit"))
    centroids = members.groupBy(group).agg(
        F.count("*").alias("n_members"), vector_mean("_unit", size).alias("_mean")
    )
    valid_centroids = centroids.filter(
        (F.col("n_members") >= min_members)
        & (dot("_mean", "_mean") > 10.0 ** (-2 * _DECIMALS))
    )
    unit_centroids = snapshot(valid_centroids.withColumn("_mean", unit_vector("_mean")))
    scored = members.join(unit_centroids, group).select(
        group, key, dot("_unit", "_mean").alias("cosine"), "n_members"
    )
    outlier = F.min_by(
        F.struct(key, "cosine", "n_members"),
        F.struct(F.round("cosine", _DECIMALS), key),
    )
    return scored.groupBy(group).agg(outlier.alias("least")).select(group, "least.*")


def mean_cosines(df: DataFrame, vector: str, label: str, size: int) -> DataFrame:
    """Return row counts and mean cosine similarity between and within labels, never comparing a row with itself.

    The sum of pairwise cosines equals the dot product of the two unit vector sums, so no row-level join is needed.
    Labels are hashed into blocks and joined by block pair, so the number of labels need not be bounded.
    """
    normalized = df.select(label, unit_vector(vector).alias("_unit"))
    sums = snapshot(
        normalized.groupBy(label).agg(
            F.count("*").alias("n"), vector_sum("_unit", size).alias("sum")
        )
    )
    last_block = sums.count() // LABELS_PER_BLOCK
    label_block = F.pmod(F.xxhash64(label), F.lit(last_block + 1))
    all_blocks = F.sequence(F.lit(0), F.lit(last_block))
    replicated = sums.select(
        "*", label_block.alias("home"), F.explode(all_blocks.cast("array<bigint>"))
    )
    left, right = (
        replicated.toDF(f"label_{x}", f"n_{x}", f"sum_{x}", f"block_{x}", f"block_{y}")
        for x, y in ("ab", "ba")
    )
    join_keys = ["block_a", "block_b"]
    n_self_pairs = F.when(F.col("label_a") == F.col("label_b"), F.col("n_a")).otherwise(
        0
    )
    mean = F.try_divide(
        dot("sum_a", "sum_b") - n_self_pairs,
        F.col("n_a").cast("double") * F.col("n_b") - n_self_pairs,
    )
    pairs = (
        repartition_before_expansion(left, *join_keys)
        .join(right, join_keys)
        .filter(F.col("label_a") <= F.col("label_b"))
    )
    return pairs.select("label_a", "label_b", "n_a", "n_b", mean.alias("mean_cosine"))


def cluster_separation(df: DataFrame, vector: str, cluster: str) -> DataFrame:
    """Return one row with ``n`` vectors, ``k`` clusters, between- and within-cluster sums of squares, and ``score``.

    ``score`` is the Calinski-Harabasz index. It is null when undefined: for one cluster or zero within-cluster variance.
    """
    values = df.select(cluster, F.posexplode(vector).alias("axis", "value"))
    variance = F.when(F.min("value") < F.max("value"), F.var_pop("value")).otherwise(
        0.0
    )
    cluster_stats = snapshot(
        values.groupBy(cluster, "axis").agg(
            F.count("*").alias("size"),
            F.avg("value").alias("mean"),
            variance.alias("variance"),
        )
    )
    size = F.col("size")
    is_first_axis = F.col("axis") == 0
    global_means = cluster_stats.groupBy("axis").agg(
        (F.sum(size * F.col("mean")) / F.sum(size)).alias("overall")
    )
    totals = attach_summary(cluster_stats, global_means, ["axis"]).agg(
        F.sum(F.when(is_first_axis, size)).alias("n"),
        F.count_if(is_first_axis).cast("int").alias("k"),
        F.sum(size * F.pow(F.col("mean") - F.col("overall"), 2)).alias("between_ss"),
        F.sum(size * F.col("variance")).alias("within_ss"),
    )
    between = F.try_divide("between_ss", F.col("k") - 1)
    within = F.try_divide("within_ss", F.col("n") - F.col("k"))
    return totals.fillna(0).withColumn("score", F.try_divide(between, within))
