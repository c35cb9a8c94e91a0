"""Functions for building and reshaping the nested arrays used as sequence model inputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates every expression inside an array lambda for each element, even loop-invariant ones.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def elements_between(values: ColumnOrName, first: Column, last: Column) -> Column:
    """Return the elements at zero-based indexes ``first`` to ``last``, inclusive.

    Avoids ``slice``, which would copy the whole array when used inside a lambda.
    """
    return F.transform(F.sequence(first, last), lambda i: as_column(values)[i])


def sort_key(*columns: ColumnOrName) -> Column:
    """Build a struct that sorts rows by ``columns``, ascending with nulls last."""
    fields = []
    for i, column in enumerate(map(as_column, columns)):
        fields += [column.isNull().alias(f"missing{i}"), column.alias(f"key{i}")]
    return F.struct(fields)


def collect_in_order(
    value: ColumnOrName, *order_by: ColumnOrName, where: Column | None = None
) -> Column:
    """Aggregate the values of rows matching ``where`` into an array sorted by ``order_by``, then by value."""
    keys = [as_column(column).alias(f"key{i}") for i, column in enumerate(order_by)]
    entry = F.struct(*keys, as_column(value).alias("value"))
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )["value"]


def multi_hot(indexes: ColumnOrName, size: Column | int) -> Column:
    """Multi-hot encode ``indexes`` as an array of length ``size``, ignoring duplicate and out-of-range indexes."""
    size = as_column(size)
    valid_indexes = F.sort_array(
        F.array_distinct(F.filter(indexes, lambda index: (index >= 0) & (index < size)))
    )

    def build_runs(hot_indexes: Column) -> Column:
        """Emit a run of zeros ending in a one for each index, so cost scales with the index count, not ``size``."""
        previous = F.concat(F.array(F.lit(-1)), hot_indexes)
        current = F.concat(hot_indexes, F.array(size))
        return F.zip_with(
            previous,
            current,
            lambda a, b: F.array_append(F.array_repeat(F.lit(0), b - a - 1), 1),
        )

    return F.slice(F.flatten(bind_once(valid_indexes, build_runs)), 1, size)


def pad_sequences(
    steps: ColumnOrName, n_steps: ColumnOrName | int, n_codes: ColumnOrName | int
) -> Column:
    """Right-pad an array of code arrays with 0 in both dimensions. Longer arrays are not truncated."""
    return _pad(as_column(steps), as_column(n_steps), as_column(n_codes), F.lit(0))


def padding_mask(
    steps: ColumnOrName, n_steps: ColumnOrName | int, n_codes: ColumnOrName | int
) -> Column:
    """Return a mask that is true for the non-padding entries of ``pad_sequences``.

    The mask is derived from array lengths because 0 is also a valid index.
    """
    mask = F.transform(steps, lambda codes: F.array_repeat(F.lit(True), F.size(codes)))
    return _pad(mask, as_column(n_steps), as_column(n_codes), F.lit(False))


def _pad(steps: Column, n_steps: Column, n_codes: Column, pad_value: Column) -> Column:
    padded = F.transform(
        steps,
        lambda codes: F.concat(
            codes, F.array_repeat(pad_value, n_codes - F.size(codes))
        ),
    )
    return F.concat(
        padded,
        F.array_repeat(F.array_repeat(pad_value, n_codes), n_steps - F.size(steps)),
    )


def reverse_sequences(padded: ColumnOrName, length: ColumnOrName | int) -> Column:
    """Reverse the first ``length`` steps, preserving trailing padding and the order within each step."""
    length = as_column(length)
    return F.concat(
        F.reverse(F.slice(padded, 1, length)),
        F.slice(padded, length + 1, F.size(padded) - length),
    )


def flatten_with_separator(visits: ColumnOrName, gap: str | int = "<gap>") -> Column:
    """Flatten an array of visits, inserting the separator ``gap`` only between consecutive visits."""
    return F.flatten(
        F.transform(
            visits,
            lambda codes, i: F.when(i == 0, codes).otherwise(
                F.array_prepend(codes, gap)
            ),
        )
    )


def flatten_by_recency(
    visits: ColumnOrName, tag: Callable[[Column, Column], Column]
) -> Column:
    """Flatten visits into an array of ``tag(code, lag)``, where ``lag`` counts visits back from the latest (0)."""
    tagged = F.transform(
        F.reverse(visits),
        lambda codes, lag: F.transform(codes, lambda code: tag(code, lag)),
    )
    return F.flatten(tagged)
