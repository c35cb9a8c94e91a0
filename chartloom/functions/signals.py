"""Functions for uniformly sampled signals, stored as one array per recording."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column
from chartloom.functions.arrays import elements_between, bind_once
from chartloom.functions.vectors import array_sum

_POOLS = {
    "max": F.array_max,
    "sum": array_sum,
    "mean": lambda values: array_sum(values) / F.size(values),
}


def standardize(signal: ColumnOrName) -> Column:
    """Z-score the signal using its sample standard deviation. A constant signal yields nulls."""

    def divide_by_std(centred: Column) -> Column:
        sum_of_squares = F.aggregate(centred, F.lit(0.0), lambda acc, x: acc + x * x)
        sample_std = F.sqrt(F.try_divide(sum_of_squares, F.size(centred) - 1))
        return bind_once(
            sample_std, lambda std: F.transform(centred, lambda x: F.try_divide(x, std))
        )

    mean = F.try_divide(array_sum(signal), F.size(signal))
    return bind_once(
        bind_once(mean, lambda mu: F.transform(signal, lambda x: x - mu)), divide_by_std
    )


def window_starts(signal: ColumnOrName, size: int, stride: Column | int) -> Column:
    """Return the zero-based start indexes of all full windows of length ``size``, spaced ``stride`` apart."""
    last_start = F.size(signal) - size
    return F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, as_column(stride))
    ).otherwise(F.array())


def pool_series(
    signal: ColumnOrName, how: str, size: int | None = None, stride: int | None = None
) -> Column:
    """Apply ``"max"``, ``"mean"`` or ``"sum"`` pooling to each full window, or globally if ``size`` is omitted."""
    if how not in _POOLS:
        raise ValueError(f"unknown pooling {how!r}; choose from {', '.join(_POOLS)}")
    if size is None:
        return _POOLS[how](as_column(signal))
    starts = window_starts(signal, size, stride or size)
    return F.transform(
        starts,
        lambda start: bind_once(
            elements_between(signal, start, start + size - 1), _POOLS[how]
        ),
    )
