from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chartloom.plans import icu
from chartloom.plans.icu import build as build_module
from chartloom.plans.icu.build import STAGE_NAMES, EpisodeBuild, RunConfig
from chartloom.sources.workspace import Workspace
from chartloom.statements import load_statement
from tests.support import (
    assert_same_rows,
    group_rows,
    only,
    collect_rows,
    run_sql,
    runs,
)


def run_and_list_rebuilt_stages(spark, data_dir, out_dir, time_h=48, refresh=False):
    stages = EpisodeBuild(
        Workspace(spark, str(out_dir), refresh), RunConfig(str(data_dir), time_h)
    ).run()
    return [stage.name for stage in stages if not stage.reused]


def get_modification_times(directory: Path):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_build_resumes_after_failure_and_rebuilds_only_invalidated_stages(
    spark, awkward, tmp_path, monkeypatch
):
    def tokenize_with_error(events_df):
        token = F.when(
            F.col("source") == "lab", F.raise_error("made to fail")
        ).otherwise("")
        return events_df.withColumn("token", token)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(build_module, "tokenize_events", tokenize_with_error)
        icu.episode_sequences(spark, str(awkward), str(tmp_path))
    window_mtimes = get_modification_times(tmp_path / "window")

    assert run_and_list_rebuilt_stages(spark, awkward, tmp_path) == [
        "tokens",
        "vocabulary",
        "sequences",
    ]
    assert get_modification_times(tmp_path / "window") == window_mtimes
    sequences_df = Workspace(spark, str(tmp_path)).read("sequences")
    assert_same_rows(
        sequences_df, run_sql(awkward, load_statement("episode_sequences"))
    )

    assert run_and_list_rebuilt_stages(spark, awkward, tmp_path) == []
    assert run_and_list_rebuilt_stages(
        spark, awkward, tmp_path, refresh=["vocabulary"]
    ) == ["vocabulary", "sequences"]
    assert run_and_list_rebuilt_stages(spark, awkward, tmp_path, time_h=24) == list(
        STAGE_NAMES[2:]
    )
    assert run_and_list_rebuilt_stages(
        spark, awkward, tmp_path, time_h=24, refresh=True
    ) == list(STAGE_NAMES)


def test_chart_events_can_be_anchored_to_icu_intime(spark, awkward, tmp_path):
    window_df = EpisodeBuild(
        Workspace(spark, str(tmp_path)), RunConfig(str(awkward), 24, "intime")
    ).window.rows
    expected = [
        row
        for row in collect_rows(run_sql(awkward, load_statement("stay_measurements")))
        if row["hour"] <= 24
    ]
    assert_same_rows(
        window_df.select("source", "row_id", "hour"),
        only(expected, "source", "row_id", "hour"),
    )


@runs(icu.windowed_measurements, "awkward")
def test_stage_records_row_counts_per_source_and_schema(run):
    metadata = run.workspace.current("window")
    counts_by_source = {
        source: len(rows) for source, rows in group_rows(run.rows, "source").items()
    }
    assert metadata.counts == {"rows": len(run.rows), **counts_by_source}
    assert metadata.schema.fieldNames() == run.table.column_names


@pytest.mark.parametrize(
    "values, complaint",
    [
        ({"data_dir": "d"}, "time_h"),
        ({"data_dir": "d", "time_h": "48"}, "time_h"),
        ({"data_dir": "d", "time_h": True}, "time_h"),
        ({"data_dir": None, "time_h": 48}, "data_dir"),
        ({"data_dir": "d", "time_h": 48, "hours": 1}, "hours"),
        ({"data_dir": "d", "time_h": 48, "chart_anchor": "noon"}, "chart_anchor"),
    ],
)
def test_invalid_config_error_includes_key(values, complaint):
    with pytest.raises(ValueError, match=complaint):
        RunConfig.from_mapping(values)
