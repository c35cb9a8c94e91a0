"""Resumable multi-stage pipeline that builds hourly token sequences from the six raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import MISSING, dataclass, fields
from functools import cached_property
from os import PathLike
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.cohort import attach_labels, patient_labels
from chartloom.operators.measurements import (
    SOURCES,
    filter_observation_window,
    tokenize_events,
    window_measurements,
)
from chartloom.operators.sequences import build_hourly_sequences
from chartloom.operators.shaping import union_all
from chartloom.operators.vocabulary import build_vocabulary, encode_tokens
from chartloom.plans.icu.cohort import STAY_TABLES, read_cohort
from chartloom.sources.tables import scan_tables, build_table_paths
from chartloom.sources.workspace import Stage, Workspace

DEFAULT_HOURS = 48
MEASUREMENT_TABLES = ("chartevents", "labevents", "outputevents")
STAGE_NAMES = ("cohort", "labels", "window", "tokens", "vocabulary", "sequences")
CHART_ANCHORS = ("first_chart", "intime")
TOKEN_COLUMNS = ["source", "row_id", "subject_id", "hour", "token", "mortality_tf"]


@dataclass(frozen=True)
class RunConfig:
    """Build configuration: the raw data directory and the last hour of the observation window.

    Lab and output hours are relative to ICU admission. Chart hours are relative to the patient's earliest
    chart event, or to ICU admission if ``chart_anchor="intime"``.
    """

    data_dir: str
    time_h: int
    chart_anchor: str = "first_chart"

    def __post_init__(self) -> None:
        if not isinstance(self.data_dir, (str, PathLike)) or not self.data_dir:
            raise ValueError(
                f"data_dir must be the path of a folder, got {self.data_dir!r}"
            )
        if type(self.time_h) is not int or self.time_h < 0:
            raise ValueError(
                f"time_h must be a whole number of hours, got {self.time_h!r}"
            )
        if self.chart_anchor not in CHART_ANCHORS:
            raise ValueError(
                f"chart_anchor must be one of {CHART_ANCHORS}, got {self.chart_anchor!r}"
            )

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> RunConfig:
        """Create a config from parsed JSON or YAML. Raises ``ValueError`` listing any missing or unknown keys."""
        missing = [
            field.name
            for field in fields(cls)
            if field.default is MISSING and field.name not in values
        ]
        unknown = sorted(set(values) - {field.name for field in fields(cls)})
        if missing or unknown:
            raise ValueError(
                f"bad run configuration: missing {missing}, unknown {unknown}"
            )
        return cls(**values)


class EpisodeBuild:
    """Pipeline of six stages, each materialized on first access or reused if a previous run completed it.

    A stage is rebuilt when its settings change, when the workspace requests a refresh or detects changed
    input files, or when an upstream stage was rebuilt. ``parent_build`` is a build of the same data with an
    equal or longer window; if provided, its stages are read instead of the raw tables.
    """

    def __init__(
        self,
        workspace: Workspace,
        config: RunConfig,
        parent_build: EpisodeBuild | None = None,
    ):
        self.workspace = workspace
        self.config = config
        self._longer = parent_build

    @cached_property
    def cohort(self) -> Stage:
        """The study cohort, with one row per ICU stay."""
        if self._longer:
            return self._longer.cohort
        data_dir = self.config.data_dir
        return self.workspace.materialize(
            "cohort",
            lambda: read_cohort(self.workspace.spark, data_dir),
            settings={"data_dir": data_dir},
            reads=build_table_paths(data_dir, *STAY_TABLES),
        )

    @cached_property
    def labels(self) -> Stage:
        """Mortality labels, with one row per cohort patient."""
        if self._longer:
            return self._longer.labels
        return self.workspace.materialize(
            "labels", lambda: patient_labels(self.cohort.rows), after=[self.cohort]
        )

    @cached_property
    def window(self) -> Stage:
        """Windowed measurements, with one row per reading in the observation window."""
        settings = {
            "time_h": self.config.time_h,
            "chart_anchor": self.config.chart_anchor,
        }
        paths = build_table_paths(self.config.data_dir, *MEASUREMENT_TABLES)
        return self._by_source(
            "window",
            self._cut_window,
            settings,
            after=[self.cohort, self.labels],
            reads=paths,
        )

    @cached_property
    def tokens(self) -> Stage:
        """Tokenized measurements, with one row per reading that has a token."""
        window = self.window
        return self._by_source(
            "tokens",
            lambda: tokenize_events(window.rows).select(TOKEN_COLUMNS),
            after=[window],
        )

    @cached_property
    def vocabulary(self) -> Stage:
        """The token-to-index mapping, with one row per distinct token."""
        return self.workspace.materialize(
            "vocabulary",
            lambda: build_vocabulary(self.tokens.rows),
            after=[self.tokens],
        )

    @cached_property
    def sequences(self) -> Stage:
        """Hourly token sequences, with one row per patient who has at least one token."""
        deps = [self.tokens, self.vocabulary]
        return self.workspace.materialize(
            "sequences", lambda: collect_sequences(self.indexed_tokens()), after=deps
        )

    def indexed_tokens(self) -> DataFrame:
        """Return the materialized tokens with their vocabulary index in ``token_idx``."""
        return encode_tokens(self.tokens.rows, self.vocabulary.rows)

    def run(self, until: str = STAGE_NAMES[-1]) -> list[Stage]:
        """Materialize all stages up to and including ``until``."""
        return [
            getattr(self, name) for name in STAGE_NAMES[: STAGE_NAMES.index(until) + 1]
        ]

    def report(self) -> DataFrame:
        """Run the build and return each stage's reuse status, row count and patient count."""
        return union_all(
            _summarise_stage(stage, stage_no)
            for stage_no, stage in enumerate(self.run(), start=1)
        )

    def _by_source(self, name, build_fn, settings=None, after=(), reads=()) -> Stage:
        source_counts = {
            source: F.count_if(F.col("source") == source) for source in SOURCES
        }
        return self.workspace.materialize(
            name, build_fn, settings, after, "source", source_counts, reads
        )

    def _cut_window(self) -> DataFrame:
        if self._longer:
            return filter_observation_window(
                self._longer.window.rows, self.config.time_h
            )
        labels = self.labels.rows
        return window_measurements(
            *scan_tables(
                self.workspace.spark, self.config.data_dir, *MEASUREMENT_TABLES
            ),
            stays=attach_labels(self.cohort.rows.drop("mortality_tf"), labels),
            time_h=self.config.time_h,
            carry=["mortality_tf"],
            chart_patients=(
                labels if self.config.chart_anchor == "first_chart" else None
            ),
        )


def collect_sequences(indexed_tokens: DataFrame) -> DataFrame:
    """Aggregate to one row per patient, with the sorted token indexes of each non-empty hour in ``itemidx``."""
    sequences = build_hourly_sequences(
        indexed_tokens, ["subject_id", "mortality_tf"], "token_idx", "itemidx"
    )
    return sequences.select("subject_id", "itemidx", "mortality_tf")


def _summarise_stage(stage: Stage, stage_no: int) -> DataFrame:
    n_patients = (
        F.count_distinct("subject_id")
        if "subject_id" in stage.rows.columns
        else F.lit(None).cast("long")
    )
    return stage.rows.agg(
        F.lit(stage.name).alias("stage"),
        F.lit(stage_no).alias("stage_no"),
        F.lit(stage.reused).alias("reused"),
        F.count("*").alias("n_rows"),
        n_patients.alias("n_patients"),
    )
