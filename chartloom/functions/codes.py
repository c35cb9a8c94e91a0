"""Normalization and serialization of medical codes. Codes are never trimmed or case-folded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column

CODE_SEPARATOR = ";"


def _category_length(code: Column) -> Column:
    return F.when(code.startswith("E"), 4).otherwise(3)


def icd9_category(code: ColumnOrName) -> Column:
    """Return the ICD-9 diagnosis category: the first three characters, or four for an external cause (``E...``)."""
    return F.left(code, _category_length(as_column(code)))


def normalize_icd9(code: ColumnOrName, vocabulary: ColumnOrName) -> Column:
    """Convert to the dotted format of the ICD-9 code lists: ``4280`` to ``428.0``, procedure ``3961`` to ``39.61``.

    Codes that are already dotted, are too short to need a dot or belong to another vocabulary are unchanged.
    """
    code = as_column(code)
    vocabulary = as_column(vocabulary)
    prefix_length = F.when(vocabulary == "ICD9CM", _category_length(code)).when(
        vocabulary == "ICD9PROC", 2
    )
    dotted = F.concat(
        F.left(code, prefix_length), F.lit("."), F.substr(code, prefix_length + 1)
    )
    return F.when(
        (F.length(code) > prefix_length) & ~code.contains("."), dotted
    ).otherwise(code)


def pack_codes(indexes: ColumnOrName) -> Column:
    """Serialize an integer array as a ``;``-delimited string that fits in one CSV field."""
    return F.array_join(as_column(indexes).cast("array<string>"), CODE_SEPARATOR)


def unpack_codes(packed: ColumnOrName) -> Column:
    """Parse the output of ``pack_codes`` back into an integer array."""
    return F.array_remove(F.split(packed, CODE_SEPARATOR), "").cast("array<int>")
