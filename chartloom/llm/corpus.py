"""Readers for the tables in a corpus directory, and transforms shared by corpus jobs and pipeline stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.distribution import row_identity
from chartloom.llm.packing import CAPACITY, SHARD_SIZE, pack_documents
from chartloom.llm.simhash import simhash, label_components
from chartloom.llm.token_counts import count_tokens
from chartloom.llm.toxicity import ToxicityModel, fit_toxicity
from chartloom.session import JOB_SETTINGS, apply_default_settings
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import resolve_table_path

# Text rows are large, so use smaller Arrow batches than Spark's default, which is sized for numeric data.
TEXT_SETTINGS = JOB_SETTINGS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**24)
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``data_dir/<table>.parquet``."""
    apply_default_settings(spark, TEXT_SETTINGS)
    return spark.read.parquet(resolve_table_path(spark, data_dir, table))


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table with enough partitions for parallel row-wise processing."""
    return ensure_min_partitions(read_table(spark, data_dir, table))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a materialized table if it has fewer partitions than cores. Otherwise, skip the shuffle."""
    apply_default_settings(df.sparkSession, TEXT_SETTINGS)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def is_toxicity_holdout() -> Column:
    """Return whether ``doc_id`` is in the third of the documents held out from toxicity model training."""
    return _in_fold(3, 1)


def is_language_holdout() -> Column:
    """Return whether ``doc_id`` is in the quarter of the documents held out from language identification training."""
    return _in_fold(4, 2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``documents`` and ``labels`` tables in ``data_dir``, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def pack_texts(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
    source: str | None = "source",
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Count tokens and pack the documents, treating each SimHash group of near-duplicates as a duplicate cluster.

    Documents with the same value in the ``source`` column are also kept apart. Pass None for a single-source corpus.
    """
    source_col = (
        (F.col(source) if source else F.lit(None)).cast("string").alias("source")
    )
    token_counts = count_tokens(
        docs.select("doc_id", "text", source_col), tokenizer_file
    )
    hashed = token_counts.withColumns(
        {"name": row_identity("doc_id", "text")[0], "fingerprint": simhash("text")}
    )
    clustered = label_components(snapshot(hashed.drop("text")))
    return pack_documents(
        clustered, capacity, cluster="smallest", shard_size=shard_size
    )
