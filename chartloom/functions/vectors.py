"""Vector arithmetic on ``array<double>`` columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column
from chartloom.functions.arrays import bind_once
from chartloom.functions.numeric import is_finite, sigmoid

_ELEMENTWISE_ACTIVATIONS = {
    "relu": lambda z: F.greatest(z, F.lit(0.0)),
    "sigmoid": sigmoid,
    "tanh": F.tanh,
}


def vector_literal(values: Iterable[float]) -> Column:
    """Build a vector literal with a single JVM call instead of one per element."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def vector_sum(vector: str, size: int) -> Column:
    """Sum a group's vectors element-wise. One ``sum`` per index allows partial aggregation before the shuffle."""
    return F.expr(f"array({', '.join(f'sum(`{vector}`[{i}])' for i in range(size))})")


def vector_mean(vector: str, size: int) -> Column:
    """Average a group's vectors element-wise."""
    return F.transform(vector_sum(vector, size), lambda total: total / F.count(vector))


def has_no_nulls(values: ColumnOrName) -> Column:
    """Return true if the array has no null elements."""
    return F.forall(values, lambda value: value.isNotNull())


def all_finite(vector: ColumnOrName) -> Column:
    """Return true if the vector is non-empty and has no null, NaN or infinite elements."""
    return (
        has_no_nulls(vector)
        & is_finite(F.array_min(vector))
        & is_finite(F.array_max(vector))
    )


def array_sum(values: ColumnOrName) -> Column:
    """Sum the elements of an array, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the squared Euclidean distance."""
    return array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def absolute_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Manhattan (L1) distance."""
    return array_sum(F.zip_with(left, right, lambda a, b: F.abs(a - b)))


def is_nonzero(vector: ColumnOrName) -> Column:
    """Return true if the vector has at least one nonzero element."""
    return (F.array_min(vector) != 0) | (F.array_max(vector) != 0)


def unit_vector(vector: ColumnOrName) -> Column:
    """Normalize the vector to unit L2 norm."""
    return bind_once(
        F.sqrt(dot(vector, vector)),
        lambda norm: F.transform(vector, lambda x: F.try_divide(x, norm)),
    )


def score_linear(
    vector: ColumnOrName,
    weights: Sequence[Sequence[float]],
    bias: Sequence[float],
    link: str | None = None,
) -> Column:
    """Compute ``vector @ weights + bias`` with the optional activation ``link``. ``weights`` has one row per input."""
    output_params = zip(zip(*weights), bias, strict=True)
    logits = F.array(
        [dot(vector, vector_literal(column)) + float(b) for column, b in output_params]
    )
    return apply_activation(logits, link) if link else logits


def apply_activation(logits: ColumnOrName, kind: str) -> Column:
    """Apply ``"relu"``, ``"sigmoid"``, ``"tanh"`` or ``"softmax"`` to a vector of logits."""
    if kind == "softmax":
        return bind_once(
            _shifted_exp(logits),
            lambda weights: bind_once(
                array_sum(weights),
                lambda total: F.transform(weights, lambda w: w / total),
            ),
        )
    if kind not in _ELEMENTWISE_ACTIVATIONS:
        raise ValueError(
            f"unknown activation {kind!r}; choose from softmax, {', '.join(_ELEMENTWISE_ACTIVATIONS)}"
        )
    return F.transform(logits, lambda z: _ELEMENTWISE_ACTIVATIONS[kind](z))


def softmax_loss(logits: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute the cross-entropy loss for class ``label`` from logits. Returns null if the label is out of range."""
    return F.log(array_sum(_shifted_exp(logits))) + (
        F.array_max(logits) - F.get(logits, label)
    )


def _shifted_exp(logits: ColumnOrName) -> Column:
    """Compute ``exp(logit - max_logit)``. Subtracting the maximum prevents overflow."""
    return bind_once(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda z: F.exp(z - max_logit)),
    )


def predict_class(scores: ColumnOrName) -> Column:
    """Return the zero-based argmax of ``scores``, breaking ties by lowest index."""
    scores = as_column(scores)
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
