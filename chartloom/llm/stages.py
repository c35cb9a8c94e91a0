"""Corpus pipeline stages. Each takes a Spark session, the previous stage's documents, and the corpus directory.

All stages except packing preserve the input columns, whatever their names, and return no rows for empty input.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.corpus import (
    train_toxicity_model,
    ensure_min_partitions,
    pack_texts,
    read_table,
)
from chartloom.llm.decontamination import MIN_LEAK_BYTES, find_leaks, is_contaminated
from chartloom.llm.distribution import unnest_columns, nest_columns
from chartloom.llm.repeats import find_repeats, remove_spans
from chartloom.llm.simhash import drop_near_duplicates
from chartloom.llm.toxicity import THRESHOLD, score_toxicity


def _repartition_and_nest(docs: DataFrame) -> DataFrame:
    return nest_columns(ensure_min_partitions(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scoring at or above the toxicity threshold, using a model trained on the labels in ``data_dir``.

    Null and empty texts and non-toxic duplicate rows are kept. Very long texts are scored in chunks, without truncation.
    """
    scored = score_toxicity(
        _repartition_and_nest(docs),
        train_toxicity_model(spark, data_dir),
        text="row.text",
    )
    return unnest_columns(scored.filter(F.col("score") < THRESHOLD))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates, duplicate rows, or null and empty texts.

    Ties on id and text are broken by the row's JSON representation. Very long texts are not truncated.
    """
    return drop_near_duplicates(ensure_min_partitions(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occurred earlier, along with any partial UTF-8 characters left, and update ``n_chars``.

    A document is dropped if its entire text is removed. Documents without repeats, including null and empty texts, are
    unchanged. Very long texts are searched in full, including for repeats within the same text.
    """
    with_spans = find_repeats(
        _repartition_and_nest(docs), key="row.doc_id", text="row.text"
    )
    text = F.col("row.text").cast("string")
    has_repeats = F.size("spans") > 0
    cleaned_text = F.when(
        has_repeats, remove_spans(text, whole_characters=True).cast("string")
    ).otherwise(text)
    updated_columns = {"text": cleaned_text}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.when(
            has_repeats, F.length(cleaned_text)
        ).otherwise(F.col("row.n_chars"))
    is_fully_removed = F.exists(
        "spans", lambda span: span["end"] - span["start"] == F.octet_length(text)
    )
    return unnest_columns(with_spans.filter(~is_fully_removed), **updated_columns)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str, min_bytes: int = MIN_LEAK_BYTES
) -> DataFrame:
    """Drop documents that overlap the benchmark in ``data_dir``, as determined by ``is_contaminated``.

    Null and empty texts and clean duplicate rows are kept. Very long texts are searched in chunks, without truncation.
    """
    with_leaks = find_leaks(
        _repartition_and_nest(docs),
        read_table(spark, data_dir, "benchmark"),
        key="row.doc_id",
        text="row.text",
    )
    return unnest_columns(with_leaks.filter(~is_contaminated("row.text", min_bytes)))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str, **options: Any
) -> DataFrame:
    """Pack the documents into training sequences, forwarding ``options`` to ``pack_texts``.

    Null and empty texts are not assigned a bin, duplicate rows are packed individually, and very long texts are split
    into full sequences plus a remainder. See ``pack_documents`` for how ties are broken.
    """
    return pack_texts(ensure_min_partitions(docs), **options)
