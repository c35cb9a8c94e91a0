"""Functions for encoding measurements as tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column


def numeric_token(
    item: ColumnOrName, value: ColumnOrName, edges: ColumnOrName, n_bins: int = 10
) -> Column:
    """Build an ``<item>_<bin>`` token, where the bin is the number of the ``n_bins`` edges at or below the value.

    The last edge is the maximum, so bins range from 0 to ``n_bins`` inclusive. Returns null if edges are missing.
    """
    # Unrolled over the edges so that the build's hottest expression stays in codegen.
    bin_index = sum(
        (F.get(edges, k) <= as_column(value)).cast("int") for k in range(n_bins)
    )
    return _prefix_with_item(item, bin_index.cast("string"))


def text_token(item: ColumnOrName, value: ColumnOrName) -> Column:
    """Build an ``<item>_<text>`` token, lowercasing the text and replacing only its first space with ``_``."""
    return _prefix_with_item(item, F.array_join(F.split(F.lower(value), " ", 2), "_"))


def _prefix_with_item(item: ColumnOrName, suffix: Column) -> Column:
    return F.concat(as_column(item).cast("string"), F.lit("_"), suffix)
