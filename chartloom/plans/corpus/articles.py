"""Ingest a text corpus from a CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartloom.sources.delimited import scan_csv
from chartloom.sources.tables import scan_parquet, build_table_paths
from chartloom.sources.workspace import Workspace


def load_article_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Load ``id_col`` and ``text_col`` from ``articles.csv`` (a file or directory) into a documents table.

    Articles may contain commas, quotes and newlines. The export is often a single large file, which is read with one
    task per split. Empty text becomes null. The Parquet output, ``corpus``, can be used as ``data_dir`` for other jobs.
    """
    articles = scan_csv(
        spark,
        f"{data_dir}/articles.csv",
        StructType().add(id_col, "long").add(text_col, "string"),
    )
    corpus_dir = Workspace(spark, out_dir).new_path("corpus")
    articles.toDF("doc_id", "text").write.parquet(
        *build_table_paths(corpus_dir, "documents")
    )
    return scan_parquet(spark, corpus_dir, "documents")
