"""Multilabel classification metrics, for samples with several true labels, such as a visit's drug classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind_once
from chartloom.functions.numeric import predict_label, ratio_or_zero
from chartloom.functions.vectors import array_sum
from chartloom.operators.joins import attach_summary
from chartloom.operators.metrics import (
    to_class_counts,
    confusion_aggregates,
    alias_columns,
)


def sample_average_precision(scores: str, targets: str) -> Column:
    """Compute a sample's average precision, using each true label's score as an inclusive threshold."""

    def count_at_least(values: Column | str, threshold: Column) -> Column:
        return F.size(F.filter(values, lambda value: value >= threshold))

    def mean_precision(positive_scores: Column) -> Column:
        precisions = F.transform(
            positive_scores,
            lambda score: count_at_least(positive_scores, score)
            / count_at_least(scores, score),
        )
        return ratio_or_zero(array_sum(precisions), F.size(positive_scores))

    return bind_once(
        F.filter(scores, lambda _, index: F.col(targets)[index] == 1), mean_precision
    )


def multilabel_scores(
    df: DataFrame, scores: str, targets: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute micro, macro, weighted and per-sample metrics of ``scores`` against 0/1 ``targets`` of equal length.

    Micro metrics pool all sample-label pairs, macro metrics average over labels, and weighted metrics weight
    each label by its support. A ratio with a zero denominator is 0.
    """
    exploded = df.select(
        *by, F.posexplode(F.arrays_zip(scores, targets)).alias("label_no", "cell")
    )
    class_counts = to_class_counts(
        exploded, f"cell.{scores}", f"cell.{targets}", [*by, "label_no"]
    )
    per_label_metrics = class_counts.groupBy(*by, "label_no").agg(
        *alias_columns(confusion_aggregates())
    )

    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))

    def ratio_of_sums(numerator: Column, denominator: Column) -> Column:
        return ratio_or_zero(F.sum(numerator), F.sum(denominator))

    label_summary = per_label_metrics.groupBy(*by).agg(
        ratio_of_sums(fp + fn, tp + fp + tn + fn).alias("hamming_loss"),
        ratio_of_sums(tp, tp + fp).alias("precision_micro"),
        ratio_of_sums(2 * tp, 2 * tp + fp + fn).alias("f1_micro"),
        ratio_of_sums(F.col("recall"), F.lit(1)).alias("recall_macro"),
        ratio_of_sums(F.col("f1") * (tp + fn), tp + fn).alias("f1_weighted"),
        ratio_of_sums(ratio_or_zero(tp, tp + fp + fn) * (tp + fn), tp + fn).alias(
            "jaccard_weighted"
        ),
    )
    is_exact_match = F.transform(scores, lambda score: predict_label(score)) == F.col(
        targets
    )
    sample_summary = df.groupBy(*by).agg(
        F.count("*").alias("n"),
        ratio_of_sums(is_exact_match.cast("int"), F.lit(1)).alias("exact_match"),
        ratio_of_sums(sample_average_precision(scores, targets), F.lit(1)).alias(
            "pr_auc_samples"
        ),
    )
    return attach_summary(sample_summary, label_summary, by).select(
        *by,
        "n",
        "hamming_loss",
        "exact_match",
        *label_summary.columns[len(by) + 1 :],
        "pr_auc_samples",
    )
