"""Vocabularies as DataFrames of ``token`` and ``token_idx``. Lookups use joins, so they scale to any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from chartloom.functions.arrays import collect_in_order
from chartloom.operators.ordering import number_rows, get_top_rows
from chartloom.sources.tables import create_local_table

PAD, UNKNOWN, GAP = "<pad>", "<unk>", "<gap>"


def _get_array_depth(data_type: DataType) -> int:
    return (
        1 + _get_array_depth(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else 0
    )


def explode_tokens(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Explode ``column``, at any nesting depth, into one row of ``by`` and ``token`` per non-null value."""
    tokens = df.select(*by, F.col(column).alias("token"))
    for _ in range(_get_array_depth(df.schema[column].dataType)):
        tokens = tokens.select(*by, F.explode_outer("token").alias("token"))
    return tokens.filter(F.col("token").isNotNull())


def get_distinct_tokens(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct token in ``column``, optionally within each ``by`` group."""
    return explode_tokens(df, column, by).distinct()


def get_frequent_tokens(df: DataFrame, column: str, min_count: int) -> DataFrame:
    """Return the tokens that occur at least ``min_count`` times, with their ``n_occurrences``."""
    counts = (
        explode_tokens(df, column)
        .groupBy("token")
        .agg(F.count("*").alias("n_occurrences"))
    )
    return counts.filter(F.col("n_occurrences") >= min_count)


def get_top_tokens(df: DataFrame, column: str, k: int, min_count: int = 1) -> DataFrame:
    """Return the ``k`` most frequent tokens with their ``rank``, breaking ties by ascending token."""
    return get_top_rows(
        get_frequent_tokens(df, column, min_count),
        [F.desc("n_occurrences"), "token"],
        k,
    )


def build_vocabulary(
    df: DataFrame, column: str = "token", specials: Sequence[str] = ()
) -> DataFrame:
    """Number ``specials`` from 0, and after them the distinct tokens of ``column`` in code-point order."""
    tokens = get_distinct_tokens(df, column)
    if not specials:
        return index_tokens(tokens)
    regular_tokens = index_tokens(
        tokens.filter(~F.col("token").isin(*specials)), first=len(specials)
    )
    special_rows = [(token, index) for index, token in enumerate(specials)]
    return create_local_table(
        df.sparkSession, special_rows, "token string, token_idx int"
    ).unionByName(regular_tokens)


def index_tokens(tokens: DataFrame, first: int = 0) -> DataFrame:
    """Assign ``token_idx`` in sorted order, starting at ``first``. Expects one row per ``token``."""
    numbered = number_rows(tokens, ["token"], "token_idx").rows
    return numbered.withColumn("token_idx", (F.col("token_idx") + first).cast("int"))


def encode_tokens(
    df: DataFrame,
    vocabulary: DataFrame,
    column: str = "token",
    output_col: str = "token_idx",
    unknown: str = "drop",
    key: Sequence[str] = (),
) -> DataFrame:
    """Add each token's vocabulary index as ``output_col``.

    Out-of-vocabulary tokens are dropped, or encoded as ``<unk>`` when ``unknown="mark"``.

    For array columns, including nested arrays, ``key`` must uniquely identify each row. The result then
    contains ``key`` and the encoded arrays, with nesting and order preserved.
    """
    if unknown not in ("drop", "mark"):
        raise ValueError(f"unknown must be 'drop' or 'mark', not {unknown!r}")
    fallback = None
    if unknown == "mark":
        unknown_row = vocabulary.filter(F.col("token") == UNKNOWN).first()
        if unknown_row is None:
            raise ValueError(f"the vocabulary has no {UNKNOWN} entry")
        fallback = F.lit(unknown_row["token_idx"])
    lookup = vocabulary.select(
        F.col("token").alias("_from"), F.col("token_idx").alias("_to")
    )
    return _apply_lookup(df, lookup, column, output_col, key, fallback)


def decode_tokens(
    df: DataFrame,
    vocabulary: DataFrame,
    column: str = "token_idx",
    output_col: str = "token",
    key: Sequence[str] = (),
) -> DataFrame:
    """Map indices back to tokens, reversing ``encode_tokens``. Unknown indices decode to ``<unk>``."""
    lookup = vocabulary.select(
        F.col("token_idx").alias("_from"), F.col("token").alias("_to")
    )
    return _apply_lookup(df, lookup, column, output_col, key, F.lit(UNKNOWN))


def _apply_lookup(
    df: DataFrame,
    lookup: DataFrame,
    column: str,
    output_col: str,
    key: Sequence[str],
    fallback: Column | None,
) -> DataFrame:
    mapped_value = F.col("_to") if fallback is None else F.coalesce("_to", fallback)
    depth = _get_array_depth(df.schema[column].dataType)
    if depth == 0:
        joined = df.join(
            lookup,
            F.col(column) == F.col("_from"),
            "inner" if fallback is None else "left",
        )
        return joined.withColumn(output_col, mapped_value).drop("_from", "_to")
    if not key:
        raise ValueError(
            f"{column!r} holds lists, so key must name the columns that identify a row"
        )

    pos_cols = [f"_place{level}" for level in range(depth)]
    elements = df.select(*key, F.col(column).alias("_from"))
    for level, pos_col in enumerate(pos_cols):
        elements = elements.select(
            *key, *pos_cols[:level], F.posexplode_outer("_from").alias(pos_col, "_from")
        )
    elements = elements.join(lookup, "_from", "left").withColumn("_to", mapped_value)
    for level, pos_col in reversed(list(enumerate(pos_cols))):
        # posexplode_outer emits a null-position row for an empty array, so it is rebuilt as empty instead of lost.
        collected = collect_in_order(
            "_to", pos_col, where=F.col(pos_col).isNotNull() & F.col("_to").isNotNull()
        )
        elements = elements.groupBy(*key, *pos_cols[:level]).agg(collected.alias("_to"))
    return elements.withColumnRenamed("_to", output_col)
