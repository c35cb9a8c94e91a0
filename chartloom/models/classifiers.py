"""Binary risk classifiers built on MLlib, for bag-of-codes and dense vector features."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import (
    CountVectorizer,
    ElementwiseProduct,
    Normalizer,
    SQLTransformer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from chartloom.models.blocked_descent import minimise_in_blocks
from chartloom.models.descent import MAX_ITERATIONS, FitHistory
from chartloom.models.network import Weights, sigmoid
from chartloom.models.training import cached_shards
from chartloom.operators.batches import sum_over_partitions
from chartloom.operators.metrics import binary_metrics
from chartloom.operators.shaping import union_all
from chartloom.session import map_concurrently

# The vocabulary and weights are sent to every task, so exceeding this many distinct tokens raises an error.
MAX_FEATURES = 2**22
TOLERANCE = 1e-4
MIN_ROWS_PER_TASK = 5_000
# MLlib collects a gradient over all tokens in each iteration, and needs more iterations as the row count grows. When
# tokens times tasks exceeds this limit, bag-of-words regression keeps its weights on the executors instead.
MAX_GATHERED_NUMBERS = 2**16
_BLOCKED_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its vocabulary. Expects a ``features`` column of the same kind it was trained on."""

    pipeline: PipelineModel
    progress: FitHistory | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score``, the probability of label 1. Out-of-vocabulary tokens are ignored."""
        scored_df = self.pipeline.transform(_prepare_features(df))
        if "_terms" in scored_df.columns:
            logit = F.aggregate(
                F.unwrap_udt("_terms")["values"],
                "_intercept",
                lambda total, term: total + term,
            )
            probability = (1 + F.tanh(logit / 2)) / 2
        else:
            probability = vector_to_array("_chances")[1]
        return scored_df.select(
            *df.drop("features").columns, probability.alias("score")
        )

    def save(self, path: str) -> None:
        """Write the model and its vocabulary to a new directory in MLlib format."""
        self.pipeline.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a saved model."""
        return cls(PipelineModel.read().session(spark).load(path))


def _is_dense(df: DataFrame) -> bool:
    return isinstance(df.schema["features"].dataType.elementType, FractionalType)


def _prepare_features(df: DataFrame) -> DataFrame:
    if _is_dense(df):
        return df.withColumn("_vector", array_to_vector("features"))
    return df.withColumn(
        "_tokens", F.array_compact(F.col("features").cast("array<string>"))
    )


def _fit_bag_of_words(rows: DataFrame) -> list[Transformer]:
    """Fit a vocabulary on ``rows`` and return the pipeline stages that produce L2-normalised token counts."""
    vectorizer = CountVectorizer(
        inputCol="_tokens", outputCol="_counts", vocabSize=MAX_FEATURES + 1
    )
    # MLlib cannot fit a model with no features, so always include the empty token in the vocabulary.
    vectorizer_model = vectorizer.fit(
        rows.select(F.array_append("_tokens", "").alias("_tokens"))
    )
    if len(vectorizer_model.vocabulary) > MAX_FEATURES:
        raise ValueError(f"the features have more than {MAX_FEATURES} distinct tokens")
    return [vectorizer_model, Normalizer(inputCol="_counts", outputCol="_vector")]


def _accumulate_gradient(
    gradient: Weights, weights: Weights, batch: pa.RecordBatch
) -> float:
    inputs, values = (
        batch[name].flatten().to_numpy() for name in ("inputs", "amounts")
    )
    row_indices = np.repeat(np.arange(batch.num_rows), np.diff(batch["inputs"].offsets))
    labels = batch["label"].to_numpy()
    logits = (
        np.bincount(
            row_indices, values * weights["embedding"][:, 0][inputs], batch.num_rows
        )
        + weights["intercept"]
    )
    errors = sigmoid(logits) - labels
    np.add.at(gradient["embedding"][:, 0], inputs, values * errors[row_indices])
    gradient["intercept"] += errors.sum()
    return float(np.sum(np.logaddexp(0, logits) - labels * logits))


def _fit_logistic_in_blocks(
    features_df: DataFrame, n_inputs: int, penalty: float
) -> tuple[list[Transformer], FitHistory]:
    """Minimise MLlib's logistic regression loss, preconditioning each token by its sum of squared feature values."""
    vector = F.unwrap_udt("_vector")
    samples_df = features_df.select(
        vector["indices"].alias("inputs"), vector["values"].alias("amounts"), "label"
    )

    def compute_partition_stats(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(n_inputs + 2)
        for batch in batches:
            np.add.at(
                sums,
                batch["inputs"].flatten().to_numpy(),
                batch["amounts"].flatten().to_numpy() ** 2,
            )
            sums[-2:] += batch["label"].to_numpy().sum(), batch.num_rows
        return sums

    with cached_shards(samples_df, n_inputs) as shards:
        sum_squares, (n_positive, n_rows) = np.split(
            sum_over_partitions(shards, compute_partition_stats, n_inputs + 2),
            [n_inputs],
        )
        odds = n_positive / (n_rows - n_positive)
        variance = n_positive * (n_rows - n_positive) / n_rows**2
        prior = {"embedding": np.zeros((n_inputs, 1)), "intercept": np.log([odds])}
        scales = {
            "embedding": 1 / (sum_squares[:, None] * variance + (penalty or 1.0)),
            "intercept": 1 / (n_rows * variance),
        }
        penalties = {"embedding": penalty, "intercept": 0.0}
        weights, history = minimise_in_blocks(
            shards, prior, penalties, scales, _accumulate_gradient, _BLOCKED_TOLERANCE
        )
    coefficients, [intercept] = (
        Vectors.dense(weights["embedding"][:, 0]),
        weights["intercept"],
    )
    stages = [
        ElementwiseProduct(
            scalingVec=coefficients, inputCol="_vector", outputCol="_terms"
        ),
        SQLTransformer(
            statement=f"SELECT *, {intercept:.17e}D AS _intercept FROM __THIS__"
        ),
    ]
    return stages, FitHistory(
        [loss / n_rows for loss in history.losses], history.converged
    )


def fit_classifier(
    train: DataFrame,
    width: int | None = None,
    penalty: float = 1.0,
    hidden: Sequence[int] = (),
    seed: int = 0,
) -> Classifier:
    """Fit logistic regression, or a multilayer perceptron with ``hidden`` layers, to predict a 0/1 ``label``.

    ``features`` is an array of ``width`` real numbers, or a variable-length array of tokens (strings or integers).
    ``penalty`` is the regression's L2 regularisation strength relative to the summed loss, so it matters less as the
    dataset grows. Training runs until the loss converges.
    """
    is_dense = _is_dense(train)
    if is_dense and width is None:
        raise ValueError("real-valued features need their width")
    samples_df = train.select("features", "label")
    n_rows, n_positive = samples_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_rows):
        # There is no finite solution when a class is missing. One blank row per class acts as a weak prior.
        blank_features = F.array_repeat(F.lit(0), width if is_dense else 0).cast(
            samples_df.schema["features"].dataType
        )
        samples_df = samples_df.union(
            train.sparkSession.range(2, numPartitions=1).select(blank_features, "id")
        )

    # Every iteration is a Spark job, so the overhead of near-empty tasks would outweigh the computation.
    n_tasks = 1 + n_rows // MIN_ROWS_PER_TASK
    samples_df = _prepare_features(samples_df.coalesce(n_tasks))
    stages = [] if is_dense else _fit_bag_of_words(samples_df)
    if (
        not (is_dense or hidden)
        and n_tasks * (n_inputs := len(stages[0].vocabulary)) > MAX_GATHERED_NUMBERS
    ):
        scoring_stages, history = _fit_logistic_in_blocks(
            PipelineModel(stages).transform(samples_df), n_inputs, penalty
        )
        return Classifier(PipelineModel([*stages, *scoring_stages]), history)
    options = {
        "featuresCol": "_vector",
        "probabilityCol": "_chances",
        "rawPredictionCol": "",
        "predictionCol": "",
    }
    options |= {"maxIter": MAX_ITERATIONS, "tol": TOLERANCE}
    if hidden:
        layers = [width if is_dense else len(stages[0].vocabulary), *hidden, 2]
        estimator = MultilayerPerceptronClassifier(layers=layers, seed=seed, **options)
    else:
        estimator = LogisticRegression(
            regParam=penalty / max(n_rows, 1), standardization=is_dense, **options
        )
    model = estimator.fit(PipelineModel(stages).transform(samples_df))
    losses = (model.summary() if hidden else model.summary).objectiveHistory
    return Classifier(
        PipelineModel([*stages, model]),
        FitHistory(list(losses), len(losses) <= MAX_ITERATIONS),
    )


def select_best_candidate(scores: DataFrame, metric: str) -> int:
    """Return the ``candidate`` with the highest ``metric``, given one row per candidate.

    Nulls rank last, and ties go to the first candidate.
    """
    best = scores.orderBy(F.desc_nulls_last(metric), "candidate").first()
    return best["candidate"] if best else 0


def grid_search(
    train: DataFrame, val: DataFrame, grid: Sequence[Mapping[str, Any]], metric: str
) -> tuple[Classifier, DataFrame]:
    """Fit a classifier for each set of ``fit_classifier`` options in ``grid``.

    Returns the classifier with the best ``metric`` on ``val``, and the validation metrics of every ``candidate``.
    """
    models = map_concurrently(
        train.sparkSession, lambda options: fit_classifier(train, **options), grid
    )
    scored_df = union_all(
        model.score(val).withColumn("candidate", F.lit(n))
        for n, model in enumerate(models)
    )
    metrics_df = binary_metrics(scored_df, by=["candidate"])
    best = select_best_candidate(metrics_df, metric)
    return models[best], metrics_df.withColumn("is_best", F.col("candidate") == best)
