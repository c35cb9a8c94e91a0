"""Jobs that build hourly token sequences for ICU patients and expose the intermediate tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.measurements import (
    fit_bin_edges,
    roll_up_hours,
    classify_value_kind,
    tokenize_events,
    window_measurements,
)
from chartloom.operators.sampling import (
    DEFAULT_SEED,
    TRAIN,
    TRAIN_VAL_TEST,
    split_by_patient,
)
from chartloom.operators.sequences import build_hourly_sequences, pad_batches
from chartloom.operators.shaping import union_all
from chartloom.operators.vocabulary import (
    PAD,
    UNKNOWN,
    build_vocabulary,
    decode_tokens,
    encode_tokens,
)
from chartloom.plans.icu.build import (
    DEFAULT_HOURS,
    MEASUREMENT_TABLES,
    EpisodeBuild,
    RunConfig,
)
from chartloom.session import map_concurrently
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import scan_tables
from chartloom.sources.workspace import Workspace

STUDY_HORIZONS = (24, 48, 60)


def open_build(
    spark: SparkSession, data_dir: str, out_dir: str | None, time_h: int
) -> EpisodeBuild:
    """Open the build in ``out_dir``. Jobs that use the same directory share its completed stages."""
    return EpisodeBuild(Workspace(spark, out_dir), RunConfig(data_dir, time_h))


def episode_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
    refresh: bool | Collection[str] = False,
    chart_anchor: str = "first_chart",
    notice_changes: bool = False,
) -> DataFrame:
    """Build one labelled sequence of hourly token sets per adult patient from the six raw tables.

    ``itemidx`` holds the sorted token indexes for each non-empty hour up to ``time_h``.
    Every stage is materialized and reused by later runs, unless ``refresh`` is true or lists the stage, or
    ``notice_changes`` is set and the stage's input files have changed.
    """
    workspace = Workspace(spark, out_dir, refresh, notice_changes)
    return EpisodeBuild(
        workspace, RunConfig(data_dir, time_h, chart_anchor)
    ).sequences.rows


def episode_build_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
    refresh: bool | Collection[str] = False,
) -> DataFrame:
    """Run or resume the sequence build in ``out_dir`` and report which stages were reused."""
    return EpisodeBuild(
        Workspace(spark, out_dir, refresh), RunConfig(data_dir, time_h)
    ).report()


def windowed_measurements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
) -> DataFrame:
    """Return the cohort's chart, lab and output readings within the observation window, in a common schema."""
    return open_build(spark, data_dir, out_dir, time_h).window.rows


def hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
) -> DataFrame:
    """Aggregate the windowed readings to one row per patient, hour and item."""
    return roll_up_hours(windowed_measurements(spark, data_dir, out_dir, time_h))


def measurement_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
) -> DataFrame:
    """Return the decile or text token and its vocabulary index for each windowed reading."""
    tokens = open_build(spark, data_dir, out_dir, time_h).indexed_tokens()
    return tokens.select(
        "source", "row_id", "subject_id", "hour", "token", "token_idx", "mortality_tf"
    )


def episode_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
) -> DataFrame:
    """Return each token's index, reading count and patient count, to identify tokens too rare to learn from."""
    build = open_build(spark, data_dir, out_dir, time_h)
    token_counts = build.tokens.rows.groupBy("token").agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("subject_id").alias("n_patients"),
    )
    return build.vocabulary.rows.join(token_counts, "token")


def episode_sequences_by_horizon(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizons: Sequence[int] = STUDY_HORIZONS,
) -> DataFrame:
    """Build sequences for several window lengths, each with its own bin edges and vocabulary."""
    return build_horizons(
        Workspace(spark, out_dir),
        [{"data_dir": data_dir, "time_h": hours} for hours in horizons],
    )


def build_horizons(
    workspace: Workspace, raw_configs: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Run one build per configuration, each in its own ``<time_h>h`` subdirectory, and union their sequences.

    Configurations that differ only in ``time_h`` share one read of the raw tables: shorter windows are derived
    by filtering the longest one.
    """
    configs = sorted(
        map(RunConfig.from_mapping, raw_configs), key=lambda config: -config.time_h
    )
    if not configs or len({config.time_h for config in configs}) < len(configs):
        raise ValueError("give at least one configuration, and each time_h only once")
    parent_builds: dict[tuple[str, str], EpisodeBuild] = {}
    builds = []
    for config in configs:
        input_key = (config.data_dir, config.chart_anchor)
        builds.append(
            EpisodeBuild(
                workspace.subfolder(f"{config.time_h}h"),
                config,
                parent_builds.get(input_key),
            )
        )
        if input_key not in parent_builds:
            parent_builds[input_key] = builds[-1]
            builds[-1].run(until="window")

    def build_horizon_sequences(build: EpisodeBuild) -> DataFrame:
        return build.sequences.rows.select(
            F.lit(build.config.time_h).alias("time_h"),
            "subject_id",
            "itemidx",
            F.size("itemidx").alias("n_hours"),
            F.lit(build.vocabulary.n_rows).alias("vocabulary_size"),
            "mortality_tf",
        )

    return union_all(map_concurrently(workspace.spark, build_horizon_sequences, builds))


def stay_token_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
) -> DataFrame:
    """Build one human-readable token sequence per stay, with hours relative to ICU admission for all sources.

    Unlike ``episode_sequences``, this does not merge a readmitted patient's stays into the same hourly buckets.
    """
    cohort = open_build(spark, data_dir, out_dir, time_h).cohort.rows
    readings = scan_tables(spark, data_dir, *MEASUREMENT_TABLES)
    windowed_df = window_measurements(
        *readings, cohort, time_h, carry=["icustay_id", "mortality_tf"]
    )
    tokens = tokenize_events(snapshot(windowed_df.drop("row_id", "charttime")))
    sequences = build_hourly_sequences(
        tokens, ["icustay_id", "subject_id", "mortality_tf"], "token", "tokens"
    )
    return sequences.select(
        "icustay_id", "subject_id", "hours", "tokens", "mortality_tf"
    )


def train_fitted_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split by patient, then encode all readings with bin edges and a vocabulary fitted on the training split only.

    Items and tokens not seen during training map to ``<unk>``. Writes ``train_edges`` and ``train_vocabulary`` for
    use on new data, and ``encoded_tokens`` partitioned by split.
    """
    build = open_build(spark, data_dir, out_dir, time_h)
    workspace = build.workspace
    is_train = F.col("split") == TRAIN
    readings = split_by_patient(
        classify_value_kind(build.window.rows), "subject_id", TRAIN_VAL_TEST, seed
    )
    edges = workspace.write("train_edges", fit_bin_edges(readings.filter(is_train)))
    columns = ["source", "row_id", "subject_id", "hour", "split", "token"]
    tokens = snapshot(tokenize_events(readings, edges).select(columns))
    vocabulary = workspace.write(
        "train_vocabulary",
        build_vocabulary(tokens.filter(is_train), specials=[PAD, UNKNOWN]),
    )
    return workspace.write(
        "encoded_tokens",
        encode_tokens(tokens, vocabulary, unknown="mark"),
        partition_by="split",
    )


def decode_episode_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
) -> DataFrame:
    """Decode the stored index sequences into human-readable tokens using the stored vocabulary."""
    build = open_build(spark, data_dir, out_dir, time_h)
    decoded_df = decode_tokens(
        build.sequences.rows,
        build.vocabulary.rows,
        "itemidx",
        "tokens",
        key=["subject_id"],
    )
    return decoded_df.select(
        "subject_id",
        "tokens",
        F.element_at("tokens", -1).alias("last_tokens"),
        F.size(F.array_distinct(F.flatten("tokens"))).alias("n_distinct"),
    )


def padded_episode_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
    batch_size: int = 64,
) -> DataFrame:
    """Group the sequences, ordered by patient, into padded and masked batches for a bidirectional sequence model."""
    batches = pad_batches(
        episode_sequences(spark, data_dir, out_dir, time_h),
        "subject_id",
        "itemidx",
        batch_size,
    )
    label = F.col("mortality_tf").cast("int").alias("label")
    return batches.select(
        "subject_id", "batch_no", "n_steps", "x", "mask", "rev_x", "rev_mask", label
    )
