"""Incrementally update a stored sequence build, recomputing only the stages affected by changed input files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.cohort import attach_labels, patient_labels
from chartloom.operators.measurements import (
    SOURCES,
    union_windowed_readings,
    add_reading_hours,
    tokenize_events,
)
from chartloom.operators.shaping import union_all
from chartloom.operators.vocabulary import build_vocabulary, encode_tokens
from chartloom.plans.icu.build import (
    DEFAULT_HOURS,
    MEASUREMENT_TABLES,
    TOKEN_COLUMNS,
    EpisodeBuild,
    RunConfig,
    collect_sequences,
)
from chartloom.session import map_concurrently
from chartloom.sources.tables import scan_parquet, create_local_table, build_table_paths
from chartloom.sources.versions import Version
from chartloom.sources.workspace import Stage, Workspace

_NO_INDEX = -1


def build_by_source(workspace: Workspace, config: RunConfig) -> list[Stage]:
    """Run the sequence build in nine stages: cohort, per-source window and tokens, vocabulary and sequences.

    Bin edges are fitted per source, so changing one measurement table does not invalidate the other sources' stages.
    """
    spark = workspace.spark
    cohort = EpisodeBuild(workspace, config).cohort
    labels = patient_labels(cohort.rows)
    tables = dict(zip(SOURCES, MEASUREMENT_TABLES))
    stays = attach_labels(cohort.rows.drop("mortality_tf"), labels)

    def materialize_window(source: str) -> Stage:
        def build_window() -> DataFrame:
            readings = scan_parquet(spark, config.data_dir, tables[source])
            passthrough_cols = ["mortality_tf"]
            patients = labels if config.chart_anchor == "first_chart" else None
            readings_with_hour = add_reading_hours(
                source, readings, stays, passthrough_cols, patients
            )
            return union_windowed_readings(
                {source: readings_with_hour}, config.time_h, passthrough_cols
            )

        settings = {"time_h": config.time_h, "chart_anchor": config.chart_anchor}
        paths = build_table_paths(config.data_dir, tables[source])
        return workspace.materialize(
            f"{source}_window", build_window, settings, after=[cohort], reads=paths
        )

    def materialize_source(source: str) -> tuple[Stage, Stage]:
        window_stage = materialize_window(source)
        return window_stage, workspace.materialize(
            f"{source}_tokens",
            lambda: tokenize_events(window_stage.rows).select(TOKEN_COLUMNS),
            after=[window_stage],
        )

    windows, tokens = zip(*map_concurrently(spark, materialize_source, SOURCES))
    all_tokens = union_all(stage.rows for stage in tokens)
    vocabulary = workspace.materialize(
        "vocabulary", lambda: build_vocabulary(all_tokens), after=tokens
    )
    sequences = workspace.materialize(
        "sequences",
        lambda: collect_sequences(encode_tokens(all_tokens, vocabulary.rows)),
        after=[*tokens, vocabulary],
    )
    return [cohort, *windows, *tokens, vocabulary, sequences]


def update_episode_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
    notice_changes: bool = False,
    refresh: bool | Collection[str] = False,
) -> DataFrame:
    """Build the patient sequences from per-source stages, or incrementally update the build in ``out_dir``.

    With ``notice_changes``, each stage tracks its input files and is rebuilt, along with its downstream stages, when
    a file is added, replaced or removed. Otherwise completed stages are reused. The result always matches a full
    rebuild from the stages' inputs. ``change`` marks each patient as inserted, updated or unchanged by comparing
    tokens with the previous version, and ``rebuilt`` lists the stages written. ``episode_stages`` reports all stages.
    """
    workspace = Workspace(spark, out_dir, refresh, notice_changes)
    previous_version = workspace.current("sequences")
    *_, vocabulary, sequences = stages = build_by_source(
        workspace, RunConfig(data_dir, time_h)
    )
    report_rows = [
        (stage_no, stage.name, stage.reused, stage.n_rows)
        for stage_no, stage in enumerate(stages, start=1)
    ]
    report = create_local_table(
        spark, report_rows, "stage_no int, stage string, reused boolean, n_rows bigint"
    )
    workspace.report("episode_stages", report.coalesce(1))

    if previous_version is None or sequences.reused:
        changes_df = sequences.rows.withColumn(
            "change", F.lit("unchanged" if previous_version else "inserted")
        )
    else:
        changes_df = _add_change_type(
            sequences.rows,
            _reindex_sequences(workspace, previous_version, vocabulary.rows),
        )
    rebuilt_stages = [stage.name for stage in stages if not stage.reused]
    return changes_df.withColumn("rebuilt", F.lit(rebuilt_stages).cast("array<string>"))


def _reindex_sequences(
    workspace: Workspace, version: Version, vocabulary: DataFrame
) -> DataFrame:
    """Remap stored sequences to ``vocabulary`` indexes as ``before``. Both vocabularies use the same token order."""
    old_vocab = (
        workspace.built_from(version, "vocabulary")
        .read(workspace.spark)
        .withColumnRenamed("token_idx", "own")
    )
    index_map = (
        old_vocab.join(vocabulary, "token", "left")
        .select(F.col("own").alias("token"), "token_idx")
        .fillna(_NO_INDEX)
    )
    return encode_tokens(
        version.read(workspace.spark),
        index_map,
        "itemidx",
        "before",
        key=["subject_id"],
    )


def _add_change_type(sequences: DataFrame, previous_df: DataFrame) -> DataFrame:
    before = F.col("before")
    change = (
        F.when(before.isNull(), "inserted")
        .when(before == F.col("itemidx"), "unchanged")
        .otherwise("updated")
    )
    return sequences.join(previous_df, "subject_id", "left").select(
        *sequences.columns, change.alias("change")
    )
