"""Filter, deduplicate, decontaminate and pack raw documents into training sequences."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chartloom.llm import stages
from chartloom.llm.corpus import read_table
from chartloom.sources.workspace import Workspace

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("simhash_near_dedup", stages.keep_one_of_near_copies),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("best_fit_packing", stages.pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    refresh: bool | Collection[str] = False,
    options: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Run the stages in order on a corpus folder's ``documents`` table and return the packing result.

    Each stage is written as Parquet and read by the next. Rerunning with the same ``out_dir`` resumes after the last
    completed stage. Without ``out_dir``, output goes to the cluster's shared folder. ``options`` maps stage names to
    extra keyword arguments. A stage and all downstream stages are rebuilt if its options change, or if ``refresh`` is
    true or contains its name.
    """
    workspace = Workspace(spark, out_dir, refresh)
    docs_df = read_table(spark, sf_dir, "documents")
    upstream = []
    for name, stage_fn in STAGES:
        stage_options = (options or {}).get(name, {})
        build = partial(stage_fn, spark, docs_df, sf_dir, **stage_options)
        upstream = [
            workspace.materialize(
                name, build, {"corpus": sf_dir, **stage_options}, after=upstream
            )
        ]
        docs_df = upstream[0].rows
    return docs_df
