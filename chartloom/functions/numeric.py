"""Scalar arithmetic that safely handles division by zero, NaN and infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column

MAX_LOG_LOSS = 100.0


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return (as_column(value) > float("-inf")) & (as_column(value) < float("inf"))


def int_div(dividend: ColumnOrName | int, divisor: ColumnOrName | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if the denominator is 0, as is conventional for precision and recall."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(logit: ColumnOrName) -> Column:
    """Compute ``1 / (1 + exp(-logit))``."""
    return 1 / (1 + F.exp(-as_column(logit)))


def clipped_neg_log(probability: ColumnOrName) -> Column:
    """Compute ``-ln(probability)``, clipped at 100 so that a zero probability gives a finite loss."""
    probability = as_column(probability)
    return F.when(
        probability.isNotNull(), F.least(-F.log(probability), F.lit(MAX_LOG_LOSS))
    )


def predict_label(score: ColumnOrName, threshold: float = 0.5) -> Column:
    """Return 1 if the score is strictly above ``threshold``, otherwise 0."""
    return (as_column(score) > threshold).cast("int")


def class_margin(size: ColumnOrName, k: float) -> Column:
    """Compute the density-aware margin ``k / size ** (1/4)`` from a class count or proportion."""
    return F.try_divide(F.lit(k), F.pow(size, 0.25))
