"""Exact evaluation metrics over prediction tables, computed overall or grouped by the ``by`` columns.

Binary metrics take a ``score`` from 0 to 1 and a ``label`` of 0 or 1. A row is predicted positive if its
score is above 0.5. Precision, recall and F1 are 0 where their denominator is 0.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chartloom.functions.numeric import (
    class_margin,
    predict_label,
    ratio_or_zero,
    clipped_neg_log,
)
from chartloom.functions.vectors import (
    absolute_distance,
    array_sum,
    squared_distance,
    vector_literal,
)
from chartloom.operators.joins import attach_summary
from chartloom.operators.ordering import add_running_totals, add_windowed_totals
from chartloom.operators.sampling import MARGIN_SCALE
from chartloom.sources.scratch import snapshot

AUC_SKETCH_POINTS = 1_000


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def to_class_counts(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Convert each row to a ``score`` with ``positives`` and ``negatives`` counts, as the aggregates expect."""
    positive = F.col(label).cast("long")
    return df.select(
        *by,
        F.col(score).alias("score"),
        positive.alias("positives"),
        (1 - positive).alias("negatives"),
    )


def _merge_ties(class_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    sums = alias_columns(
        {"positives": F.sum("positives"), "negatives": F.sum("negatives")}
    )
    return class_counts.groupBy(*by, "score").agg(*sums)


def _cumulative_class_counts(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Return class counts per distinct score, with running totals in descending score order."""
    counts_by_score = snapshot(_merge_ties(to_class_counts(df, score, label, by), by))
    count_columns = {"positives": "positives", "negatives": "negatives"}
    return add_running_totals(
        counts_by_score, by, [F.desc("score")], count_columns, has_ties=False
    )


def _total(column: str, condition: Column | None = None) -> Column:
    return F.coalesce(
        F.sum(F.col(column) if condition is None else F.when(condition, F.col(column))),
        F.lit(0),
    )


def _row_count() -> Column:
    return _total("positives") + _total("negatives")


def confusion_aggregates() -> dict[str, Column]:
    """Build aggregate expressions over class counts for the confusion matrix and its derived metrics."""
    predicted_positive = predict_label("score") == 1
    tp = _total("positives", predicted_positive)
    fp = _total("negatives", predicted_positive)
    tn = _total("negatives", ~predicted_positive)
    fn = _total("positives", ~predicted_positive)
    return {
        "tp": tp,
        "fp": fp,
        "tn": tn,
        "fn": fn,
        "accuracy": ratio_or_zero(tp + tn, _row_count()),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def probability_aggregates() -> dict[str, Column]:
    """Build aggregate expressions over class counts for prevalence, Brier score, Brier skill and log loss."""
    score = F.col("score")

    def mean_loss(positive_loss: Column, negative_loss: Column) -> Column:
        return F.try_divide(
            F.sum(
                F.col("positives") * positive_loss + F.col("negatives") * negative_loss
            ),
            _row_count(),
        )

    prevalence = F.try_divide(_total("positives"), _row_count())
    brier = mean_loss((1 - score) * (1 - score), score * score)
    return {
        "prevalence": prevalence,
        "brier": brier,
        "brier_skill": 1 - F.try_divide(brier, prevalence * (1 - prevalence)),
        "log_loss": mean_loss(clipped_neg_log(score), clipped_neg_log(1 - score)),
    }


def _ranking_aggregates() -> dict[str, Column]:
    positives = F.col("positives").cast("double")
    cumulative_positives = F.col("positives_running")
    negatives_below = (
        F.col("negatives_total") - F.col("negatives_running") + F.col("negatives") / 2
    )
    precision = cumulative_positives / (
        cumulative_positives + F.col("negatives_running")
    )
    return {
        "roc_auc": F.try_divide(
            F.sum(positives * negatives_below), F.sum(positives) * F.sum("negatives")
        ),
        "average_precision": F.try_divide(
            F.sum(positives * precision), F.sum(positives)
        ),
    }


def confusion_metrics(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, the confusion matrix counts, accuracy, precision, recall and F1."""
    return (
        to_class_counts(df, score, label, by)
        .groupBy(*by)
        .agg(*alias_columns({"n": _row_count(), **confusion_aggregates()}))
    )


def brier_skill(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, prevalence, Brier score, Brier skill against a prevalence baseline, and log loss."""
    return (
        to_class_counts(df, score, label, by)
        .groupBy(*by)
        .agg(*alias_columns({"n": _row_count(), **probability_aggregates()}))
    )


def curve_areas(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``n_positive``, ``roc_auc`` and ``average_precision`` with one sort of the distinct scores."""
    counts = {"n": _row_count(), "n_positive": _total("positives")}
    return (
        _cumulative_class_counts(df, score, label, by)
        .groupBy(*by)
        .agg(*alias_columns(counts | _ranking_aggregates()))
    )


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the area under the ROC curve, counting ties as half. The result is null if a class is missing."""
    return curve_areas(df, score, label, by).select(*by, "roc_auc")


def average_precision(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute non-interpolated average precision. The result is null if there are no positives."""
    return curve_areas(df, score, label, by).select(*by, "average_precision")


def binary_metrics(
    df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Compute all metrics from ``confusion_metrics``, ``curve_areas`` and ``brier_skill`` in one pass."""
    counts = {"n": _row_count(), "n_positive": _total("positives")}
    aggregates = (
        counts
        | confusion_aggregates()
        | _ranking_aggregates()
        | probability_aggregates()
    )
    return (
        _cumulative_class_counts(df, score, label, by)
        .groupBy(*by)
        .agg(*alias_columns(aggregates))
    )


def estimate_roc_auc(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ``n`` and ``n_positive``, and ``approx_auc`` within 0.002 of ROC AUC, without sorting the rows.

    A mergeable sketch reduces each class to 1,000 evenly spaced quantiles, and the AUC is computed
    from those. Unlike fixed-width bins, quantiles stay accurate where scores are tightly clustered.
    """
    quantile_levels = vector_literal(
        (k + 0.5) / AUC_SKETCH_POINTS for k in range(AUC_SKETCH_POINTS)
    )

    def build_quantile_points(class_label: int) -> Column:
        scores = F.when(F.col(label) == class_label, F.col(score))
        quantiles = F.percentile_approx(scores, quantile_levels, 2 * AUC_SKETCH_POINTS)
        points = F.transform(
            quantiles,
            lambda quantile: F.struct(
                quantile.alias("score"), F.lit(class_label).alias("label")
            ),
        )
        return F.coalesce(points, F.array())

    sketches = df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count_if(F.col(label) == 1).alias("n_positive"),
        F.concat(build_quantile_points(0), build_quantile_points(1)).alias("points"),
    )
    group_keys = [*by, "n", "n_positive"]
    class_counts = _merge_ties(
        to_class_counts(
            sketches.select(*group_keys, F.inline("points")),
            "score",
            "label",
            group_keys,
        ),
        group_keys,
    )
    cumulative_counts = add_windowed_totals(
        class_counts,
        group_keys,
        [F.desc("score")],
        {"positives": "positives", "negatives": "negatives"},
    )
    return cumulative_counts.groupBy(group_keys).agg(
        _ranking_aggregates()["roc_auc"].alias("approx_auc")
    )


def calibration_bins(
    df: DataFrame, score: str, label: str, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate per non-empty score bin. A score of 1 is in the top bin."""
    score_bin = (
        F.least(F.floor(F.col(score) * n_bins), F.lit(n_bins - 1))
        .cast("int")
        .alias("bin")
    )
    return df.groupBy(*by, score_bin).agg(
        F.count("*").alias("n"),
        F.count_if(F.col(label) == 1).alias("n_positive"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("observed_rate"),
    )


def density_aware_batch_loss(
    df: DataFrame,
    score: str,
    label: str,
    batch: str,
    by: Sequence[str] = (),
    margin_scale: float = MARGIN_SCALE,
) -> DataFrame:
    """Compute ``n``, ``fp``, ``fn`` and the mean row loss ``sum_c ln(1 + S * exp(margin_c - score))`` per batch.

    ``S = e * fp + fn`` weights the batch's misclassifications. The two class margins are derived from the class
    proportions of the whole group, and the loss is null if the group is missing a class.
    """
    batch_keys = [*by, batch]
    class_counts = snapshot(to_class_counts(df, score, label, batch_keys))
    confusion = confusion_aggregates()
    error_counts = class_counts.groupBy(batch_keys).agg(
        confusion["fp"].alias("fp"), confusion["fn"].alias("fn")
    )
    group_prevalence = class_counts.groupBy(*by).agg(
        probability_aggregates()["prevalence"].alias("prevalence")
    )
    joined = attach_summary(
        class_counts, attach_summary(error_counts, group_prevalence, by), batch_keys
    )
    weight = math.e * F.col("fp") + F.col("fn")
    loss_terms = [
        F.log1p(weight * F.exp(class_margin(proportion, margin_scale) - F.col("score")))
        for proportion in (1 - F.col("prevalence"), F.col("prevalence"))
    ]
    return joined.groupBy(batch_keys).agg(
        *alias_columns(
            {
                "n": F.count("*"),
                "fp": F.max("fp"),
                "fn": F.max("fn"),
                "loss": F.avg(loss_terms[0] + loss_terms[1]),
            }
        )
    )


def _is_vector(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def cross_entropy(
    df: DataFrame,
    probability: str,
    label: str,
    by: Sequence[str] = (),
    per: str | None = None,
) -> DataFrame:
    """Compute the row count ``n``, ``n_units`` and the mean ``log_loss`` per unit, with each term capped at 100.

    The loss is binary for a scalar probability, categorical for a vector with a class index, and summed over the
    elements for a vector with 0/1 targets. A unit is a row, or all rows sharing a ``per`` value, such as a patient.
    """

    def binary_log_loss(p: Column, y: Column) -> Column:
        return clipped_neg_log(F.when(y == 1, p).otherwise(1 - p))

    if _is_vector(df, label):
        loss = array_sum(F.zip_with(probability, label, binary_log_loss))
    elif _is_vector(df, probability):
        loss = clipped_neg_log(F.get(probability, label))
    else:
        loss = binary_log_loss(F.col(probability), F.col(label))
    n_units = F.count_distinct(per) if per else F.count(loss)
    return df.groupBy(*by).agg(
        *alias_columns(
            {
                "n": F.count("*"),
                "n_units": n_units,
                "log_loss": F.try_divide(F.sum(loss), n_units),
            }
        )
    )


def regression_errors(
    df: DataFrame, prediction: str, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``mse``, ``half_mse`` and ``mae`` for scalar predictions, or over all elements of vector predictions."""
    if _is_vector(df, prediction):
        squared_error = squared_distance(prediction, target)
        absolute_error = absolute_distance(prediction, target)
        n_elements = F.sum(F.size(prediction))
    else:
        error = F.col(prediction) - F.col(target)
        squared_error = error * error
        absolute_error = F.abs(error)
        n_elements = F.count(error)
    mse = F.try_divide(F.sum(squared_error), n_elements)
    return df.groupBy(*by).agg(
        *alias_columns(
            {
                "mse": mse,
                "half_mse": mse / 2,
                "mae": F.try_divide(F.sum(absolute_error), n_elements),
            }
        )
    )
